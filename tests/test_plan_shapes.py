"""Tests for the physical plan properties that determine how queries scale."""

import pytest

from tests.rows import count_shuffles_above_scans
from timbreline.operators.recordings import filter_unstaged
from timbreline.queries import corpus, estimates, recordings, sampling, trends


@pytest.fixture
def plan_of(data, capsys):
    def explain_query(query):
        query(data.spark, data.folder).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def test_top_countries_prunes_schema_to_instruments_and_countries(plan_of):
    schema = "ReadSchema: struct<instruments:array<string>,releases:array<struct<country:string>>>"
    assert schema in plan_of(sampling.top_countries)


@pytest.mark.parametrize(
    "query",
    [
        sampling.sample_allocation,
        sampling.stratum_counts,
        corpus.instrument_shares,
        corpus.adoption_lags,
        corpus.release_flows,
        corpus.local_year_shift,
        corpus.release_date_audit,
        corpus.top_instruments_by_decade,
        corpus.country_overlap,
        corpus.match_credit_names,
    ],
)
def test_reports_scan_corpus_once_with_column_pruning(plan_of, query):
    plan = plan_of(query)
    assert plan.count("recording_corpus.parquet") == 1
    assert "status:string" not in plan and "title:string" not in plan
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "EvalPython"))


def test_earliest_release_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of(recordings.earliest_release)


def test_top_titles_applies_partial_limit_before_shuffle(plan_of):
    assert ", 10, Partial" in plan_of(trends.top_titles)


def test_paginate_hits_shuffles_corpus_once(data):
    assert count_shuffles_above_scans(
        sampling.paginate_hits(data.spark, data.folder), "recording_corpus"
    ) == [1]


def test_approx_staged_keys_shuffles_corpus_once(odd_data):
    assert count_shuffles_above_scans(
        estimates.approx_staged_keys(odd_data.spark, odd_data.folder), "corpus"
    ) == [1]


def test_small_batch_does_not_shuffle_staging(odd_data):
    batch_df = odd_data.corpus.selectExpr(
        "id AS recording_id", "'piano' AS instrument_name"
    )
    assert count_shuffles_above_scans(
        filter_unstaged(batch_df, odd_data.staging, 5000), "staged"
    ) == [0]


def test_release_dates_are_aggregated_before_sorting(plan_of):
    plan = plan_of(estimates.approx_release_date_quantiles)
    tree = plan[: plan.index("Scan parquet")]
    assert "ObjectHashAggregate" not in plan and tree.rindex("Sort") < tree.rindex(
        "HashAggregate"
    )
