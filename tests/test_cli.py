import uuid
from pathlib import Path

import pytest

from tests.rows import (
    make_response_body,
    to_multiset,
    make_df,
    make_listing,
    make_request,
    write_table,
)
from timbreline import schemas
from timbreline.cli import LISTING_STREAMS, LOG_STREAMS, main
from timbreline.sources.store import Store


@pytest.fixture
def folders(tmp_path):
    """Return CLI arguments for a snapshot containing only a catalog and a corpus, and for a new store."""
    listings = [
        make_listing(1, releases=[("1999", "US", "Official")]),
        make_listing(2, "r2"),
    ]
    write_table(
        tmp_path / "instrument_catalog.parquet", schemas.CATALOG, [(1, "p", "piano")]
    )
    write_table(tmp_path / "recording_corpus.parquet", schemas.CORPUS, listings)
    return ["--input", str(tmp_path)], ["--store", str(tmp_path / "store")]


def test_build_stream_load_and_query(spark, folders, tmp_path, monkeypatch, capsys):
    snapshot_args, store_args = folders
    monkeypatch.setenv("OFFICIAL_ONLY", "yes")
    main(
        [
            "build",
            *snapshot_args,
            *store_args,
            "--set",
            "COUNTRY_SAMPLE_RATIO=1",
            "--retry-delay",
            "0",
        ],
        spark,
    )
    assert "kept=1, staged=1, loaded=1" in capsys.readouterr().out

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    write_table(
        inbox / "0.parquet",
        schemas.SEARCH_LOG,
        [make_request(1, 0, make_response_body(("r3", "Fresh", "2001", "US")))],
    )
    main(["stream", "staging", *store_args, "--inbox", str(inbox)], spark)
    main(["load", *store_args, "--changed-only"], spark)
    trends_df = Store(spark, store_args[1]).trends.read()
    assert to_multiset(trends_df) == to_multiset(
        [("piano", "Tune", 1999, "US"), ("piano", "Fresh", 2001, "US")]
    )

    main(["sql", "SELECT max(release_year) FROM instrument_trends", *store_args], spark)
    assert "2001" in capsys.readouterr().out
    main(["storage", *store_args], spark)
    assert "stored_bytes" in capsys.readouterr().out


def test_invalid_settings_fail_build_before_any_write(spark, folders, tmp_path):
    with pytest.raises(SystemExit):
        main(
            ["build", *folders[0], *folders[1], "--set", "INSTRUMENT_COUNT=many"], spark
        )
    assert not (tmp_path / "store").exists()


def test_schema_mismatch_is_not_treated_as_empty_corpus(spark, folders, tmp_path):
    write_table(
        tmp_path / "recording_corpus.parquet", schemas.CATALOG, [(1, "p", "piano")]
    )
    with pytest.raises(ValueError, match="releases"):
        main(["merge", *folders[0], *folders[1]], spark)


def test_queries_are_listed_and_run_by_name(spark, folders, tmp_path, capsys):
    main(["queries"])
    assert "top_countries" in capsys.readouterr().out
    main(
        ["query", "count_recordings", *folders[0], "--output", str(tmp_path / "out")],
        spark,
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "out"))) == to_multiset(
        [(1, 2), (2, 0), (3, 0), (4, 0)]
    )


def test_harvest_merge_and_export(spark, folders, tmp_path, capsys):
    snapshot_args, store_args = folders
    Store(spark, store_args[1]).instruments.replace(
        make_df(spark, schemas.INSTRUMENTS, [("piano", "p", 1)])
    )
    main(["harvest", "US", "GB", *snapshot_args, *store_args], spark)
    assert "kept_by_country={'US': 1}" in capsys.readouterr().out
    for command in (
        ["resume", "US", *snapshot_args],
        ["merge", *snapshot_args],
        ["load"],
        ["export", "--snapshot", snapshot_args[1]],
    ):
        main([*command, *store_args], spark)
    main(
        [
            "query",
            "instrument_year_counts",
            *snapshot_args,
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [
        ("piano", 1999, 2, 1)
    ]


@pytest.mark.parametrize("job", LISTING_STREAMS + LOG_STREAMS)
def test_every_stream_starts_on_an_empty_inbox(spark, store, tmp_path, job):
    (tmp_path / "inbox").mkdir()
    main(
        ["stream", job, "--store", store.root, "--inbox", str(tmp_path / "inbox")],
        spark,
    )
    assert len(list(Path(store.root, "_streams").iterdir())) == 1
