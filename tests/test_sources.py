import uuid

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from timbreline.sources import json_lines, lists
from timbreline.sources.snapshot import Snapshot

READ_ERRORS = (Py4JJavaError, PySparkException)
PARTITION_PREDICATES = (
    '"release_year" < 2000',
    '"release_year" >= 2000 OR "release_year" IS NULL',
)


def test_corpus_json_round_trip(odd_data, tmp_path):
    folder = tmp_path / "lines"
    json_lines.write_corpus_json(odd_data.corpus, str(folder))
    reloaded_df = json_lines.read_corpus_json(odd_data.spark, str(folder))
    assert sorted(reloaded_df.collect()) == sorted(odd_data.corpus.collect())
    text = "".join(path.read_text() for path in folder.glob("*.json"))
    assert '"release-list"' in text and '":null' not in text


def test_catalog_json_allows_missing_fields(spark, tmp_path):
    (tmp_path / "part.json").write_text(
        '{"source_rank": 1, "name": "harp", "type": "string"}\n'
    )
    assert json_lines.read_catalog_json(spark, str(tmp_path)).collect() == [
        (1, None, "harp")
    ]


def test_malformed_json_line_raises(spark, tmp_path):
    # The second line is intentionally truncated.
    (tmp_path / "part.json").write_text('{"source_rank": 1}\n{"source_rank": 2, "ti\n')
    with pytest.raises(READ_ERRORS):
        json_lines.read_corpus_json(spark, str(tmp_path)).collect()


def test_corrupt_file_raises_even_with_ignore_corrupt_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    (tmp_path / "recording_corpus.parquet").write_text("made up to be unreadable")
    with pytest.raises(READ_ERRORS):
        Snapshot(session, str(tmp_path)).corpus.collect()


def test_collect_list_entries_rejects_oversized_table(spark):
    with pytest.raises(ValueError):
        lists.collect_list_entries(spark.range(lists.MAX_LIST_ENTRIES + 1))
