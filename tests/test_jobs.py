"""Tests for job output tables and idempotent reruns."""

import pyarrow.parquet as pq
import pytest

from tests.rows import YEARS, to_multiset, make_df
from timbreline.plans import corpus, tables
from timbreline.queries import builds
from timbreline.schemas import (
    CORPUS,
    INSTRUMENTS,
    PROGRESS,
    SEARCH_LOG,
    STAGING,
    TRENDS,
)
from timbreline.sources.store import Store

PIANO = ("piano", "p", 1)
STORED_ROW = ("r1", "piano", None, None, None)


def test_save_instruments_skips_write_for_empty_input(spark, store):
    assert (
        tables.save_instruments(
            store, make_df(spark, INSTRUMENTS, [("piano", "later", 2), PIANO])
        )
        == 1
    )
    version = store.instruments.version()
    assert tables.save_instruments(store, make_df(spark, INSTRUMENTS, [])) == 0
    assert (store.instruments.version(), store.instruments.read().collect()) == (
        version,
        [PIANO],
    )


def test_merge_applies_changes_and_is_idempotent(data):
    store = Store.working_copy(data, STAGING)
    changes_df = corpus.merge_corpus_changes(store, data.corpus, YEARS)
    assert to_multiset(store.staging.read()) == to_multiset(
        changes_df.filter("action <> 'deleted'").drop("action")
    )
    assert len(store.staging.parts()) == 1
    version = store.staging.version()
    assert (
        corpus.merge_corpus_changes(store, data.corpus, YEARS)
        .filter("action <> 'unchanged'")
        .isEmpty()
    )
    assert store.staging.version() == version


def test_validation_writes_every_listing_unmodified(odd_data):
    store = Store.working_copy(odd_data)
    corpus.validate_recordings(store, odd_data.corpus, odd_data.candidates, YEARS)
    accepted_df = store.table(corpus.ACCEPTED_LISTINGS).read()
    rejected_df = store.table(corpus.REJECTED_LISTINGS).read()
    assert sorted(accepted_df.union(rejected_df.drop("verdict")).collect()) == sorted(
        odd_data.corpus.collect()
    )
    assert {row.verdict for row in rejected_df.collect()} == {
        "no_instrument",
        "no_country",
        "no_id",
        "no_year",
    }


def test_reloads_and_resets_reclaim_superseded_storage(odd_data):
    usage = {
        row[:2]: row[2:]
        for row in builds.reclaim_storage(odd_data.spark, odd_data.folder).collect()
    }
    assert len(usage) == 12 and all(
        live == stored and bool(live) == bool(size)
        for live, stored, size in usage.values()
    )
    assert (
        usage[1, STAGING.name] == usage[2, STAGING.name]
        and usage[1, STAGING.name][0] == odd_data.staging.count()
    )
    assert (
        usage[1, TRENDS.name][0] == odd_data.trends.count() != usage[2, TRENDS.name][0]
    )
    assert {
        name: metrics
        for (step, name), metrics in usage.items()
        if step == 3 and any(metrics)
    } == {INSTRUMENTS.name: usage[1, INSTRUMENTS.name]}
