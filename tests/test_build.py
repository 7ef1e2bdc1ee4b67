from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.rows import (
    SETTINGS,
    to_multiset,
    make_df,
    make_listing,
    write_snapshot,
    write_table,
)
from timbreline import schemas
from timbreline.plans.build import BuildInputs, BuildReport, TrendBuild, build_trends
from timbreline.queries import builds
from timbreline.sources.lists import country_list, term_list
from timbreline.sources.store import Store

FULL_SAMPLE_SETTINGS = replace(SETTINGS, sample_ratio=10)
OLD_FACT = ("harp", "Old", 1950, "GB")
FACTS = [
    ("piano", "Tune", 1999, "US"),
    ("piano", "Tune", 1999, "US"),
    ("harp", "Unknown", 1975, "US"),
]


class Interrupted(Exception):
    pass


@pytest.fixture
def inputs(spark):
    corpus_rows = [
        make_listing(1, "r1"),
        make_listing(2, "r2"),
        make_listing(3, "r3", ["harp"], [("1980", "US"), ("1975", "GB")], title=None),
        make_listing(4, None),
    ]
    catalog_df = make_df(spark, schemas.CATALOG, [(1, "h", "harp"), (2, "p", "piano")])
    return BuildInputs(
        catalog_df,
        make_df(spark, schemas.CORPUS, corpus_rows),
        term_list(spark),
        country_list(spark),
    )


def test_build_overwrites_previous_build(spark, store, inputs):
    store.staging.append(
        make_df(spark, schemas.STAGING, [("r1", "piano", "Stale", 1950, "GB")])
    )
    store.trends.append(make_df(spark, schemas.TRENDS, [OLD_FACT]))
    store.progress.append(spark.sql("SELECT 'harp' AS instrument_name"))
    report = build_trends(store, inputs, FULL_SAMPLE_SETTINGS)
    assert report == BuildReport(instruments=2, countries=2, kept=4, staged=3, loaded=3)
    assert to_multiset(store.trends.read()) == to_multiset(FACTS)
    assert store.progress.read().isEmpty() and not store.unused_folders()


def test_empty_catalog_falls_back_to_saved_instruments(spark, store, inputs):
    store.instruments.append(make_df(spark, schemas.INSTRUMENTS, [("harp", None, 1)]))
    build_trends(
        store, replace(inputs, catalog=inputs.catalog.limit(0)), FULL_SAMPLE_SETTINGS
    )
    assert store.trends.read().collect() == FACTS[2:]


def test_unreadable_input_preserves_previous_build(spark, store, inputs, tmp_path):
    store.trends.append(make_df(spark, schemas.TRENDS, [OLD_FACT]))
    (tmp_path / "corpus.parquet").write_text("made up to be unreadable")
    corpus_df = spark.read.schema(schemas.CORPUS.schema).parquet(
        str(tmp_path / "corpus.parquet")
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        TrendBuild(
            store, replace(inputs, corpus=corpus_df), FULL_SAMPLE_SETTINGS, retries=0
        ).run()
    assert store.trends.read().collect() == [OLD_FACT]


def test_corpus_schema_mismatch_fails_build_before_any_write(
    spark, tmp_path, monkeypatch
):
    folder = write_snapshot(tmp_path, {})
    write_table(
        tmp_path / "recording_corpus.parquet", schemas.CATALOG, [(1, "p", "piano")]
    )
    monkeypatch.setattr(Store, "working_copy", None)
    with pytest.raises(ValueError, match="lacks the columns"):
        builds.build_trends(spark, folder)


def test_restart_reruns_only_interrupted_task(spark, store, inputs):
    class FailsAfterStaging(TrendBuild):
        def harvest(self):
            super().harvest()
            raise Interrupted

    with pytest.raises(Interrupted):
        FailsAfterStaging(
            store, inputs, FULL_SAMPLE_SETTINGS, "nightly", retries=0
        ).run()
    staged_parts = store.staging.parts()
    instruments_version = store.instruments.version()
    with pytest.raises(ValueError, match="other settings"):
        build_trends(store, inputs, SETTINGS, "nightly")

    report = build_trends(
        Store(spark, store.root), inputs, FULL_SAMPLE_SETTINGS, "nightly"
    )
    assert (report.kept, report.staged) == (4, 3)
    assert [part for part in store.staging.parts() if part.count] == staged_parts
    assert store.instruments.version() == instruments_version
    assert to_multiset(store.trends.read()) == to_multiset(FACTS)


@pytest.mark.parametrize("failures, recovers", [(3, True), (4, False)])
def test_task_is_retried_three_times(store, inputs, failures, recovers):
    attempts = []

    class FlakyBuild(TrendBuild):
        def choose_instruments(self):
            attempts.append("attempt")
            if len(attempts) <= failures:
                raise OSError
            return {}

        def choose_countries(self):
            raise Interrupted

    with pytest.raises(Interrupted if recovers else OSError):
        FlakyBuild(store, inputs, FULL_SAMPLE_SETTINGS).run()
    assert len(attempts) == 4
