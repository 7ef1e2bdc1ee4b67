import hashlib
import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests import odd_rows
from tests.rows import SETTINGS, to_multiset, make_df, make_listing, reference_year
from timbreline import schemas
from timbreline.operators import allocation, sampling
from timbreline.operators.census import top_countries
from timbreline.operators.recordings import dedup_recordings
from timbreline.session import GROUP_ROWS_SETTING
from timbreline.sources.lists import country_list, create_small_dataframe

THREE_INSTRUMENTS = [("a", None, 1), ("b", None, 2), ("c", None, 3)]


def _reference_sample(countries, settings):
    """Yield the expected (country, country_seq, instrument, source_rank) rows by fully sorting each stratum."""
    tables = odd_rows.generate_tables()
    names = [name for name, _, _ in tables["saved_instruments"]]
    for country, total, _ in countries:
        target = max(
            1, min(math.floor(total * settings.sample_ratio), settings.country_cap)
        )
        country_rows = sorted(
            (
                row
                for row in tables["recording_corpus"]
                if any(r and r["country"] == country for r in row[5] or ())
            ),
            key=lambda row: row[0],
        )
        sampled_hits = []
        for name in names:
            ordered_hits = sorted(
                (
                    hashlib.md5(
                        f"{country}:{total}:{name}:{position // settings.page_size}".encode()
                    ).digest(),
                    row[0],
                )
                for position, row in enumerate(
                    row for row in country_rows if name in (row[4] or ())
                )
                if row[1] and reference_year(row[5])
            )
            sampled_hits += [
                (name, rank)
                for _, rank in ordered_hits[: math.ceil(target / len(names))]
            ]
        yield from (
            (country, country_seq, *hit)
            for country_seq, hit in enumerate(sampled_hits[:target], 1)
        )


def _assert_sample_is_exact(snapshot, settings):
    countries = top_countries(snapshot.corpus, snapshot.candidates, 10)
    sample_df = sampling.stratified_sample(
        snapshot.corpus.repartition(5), countries, snapshot.instruments, settings
    )
    actual_df = sample_df.select(
        "country_code", "country_seq", "instrument_name", "source_rank"
    )
    assert to_multiset(actual_df) == to_multiset(
        _reference_sample(countries.collect(), settings)
    )


@pytest.mark.parametrize(
    "page_size, ratio, cap",
    [(1, 0.1, 30), (7, 0.29, 5000), (100, 2.0, 10**6), (3, 0.0, 0)],
)
def test_sample_matches_full_sort_reference(odd_data, page_size, ratio, cap):
    _assert_sample_is_exact(
        odd_data,
        replace(SETTINGS, page_size=page_size, sample_ratio=ratio, country_cap=cap),
    )


def test_sample_is_exact_when_initial_page_limit_is_too_low(odd_data, monkeypatch):
    monkeypatch.setattr(sampling, "SPARE_PAGES", 0)
    _assert_sample_is_exact(odd_data, replace(SETTINGS, page_size=20, country_cap=7))


def test_uncapped_stratum_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    corpus = make_df(
        session,
        schemas.CORPUS,
        [make_listing(rank, instruments=["a"]) for rank in range(6000)],
    )
    countries = top_countries(corpus, country_list(session), 1)
    instruments = make_df(session, schemas.INSTRUMENTS, THREE_INSTRUMENTS)
    uncapped_settings = replace(
        SETTINGS, page_size=10, sample_ratio=3, country_cap=10**9
    )
    sample_df = sampling.stratified_sample(
        corpus, countries, instruments, uncapped_settings
    )
    partition_sizes = [
        count
        for _, count in sample_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 2000


@pytest.mark.parametrize(
    "total, ratio, expected",
    [
        (0, 0.1, []),
        (9, 0.1, [(1, 1)]),
        (309, 0.1, [(30, 1)]),
        (310, 0.1, [(31, 2)]),
        (100, 0.29, [(28, 1)]),
    ]
    + [(10**12, 0.1, [(5000, 167)])],
)
def test_target_and_quota(spark, total, ratio, expected):
    totals_df = create_small_dataframe(
        spark, [(total,)], schemas.columns(total=schemas.BIGINT)
    )
    quotas_df = allocation.with_quota(
        allocation.with_target(totals_df, ratio, 5000), 30
    )
    assert quotas_df.select("target", "quota").collect() == expected


@pytest.mark.parametrize(
    "target, hits, kept, dealt",
    [
        (5, (9, 9, 9), [2, 2, 1], [2, 2, 1]),
        (5, (1, 9, 9), [1, 2, 2], [1, 2, 2]),
        (5, (0, 0, 9), [0, 0, 2], [0, 0, 5]),
        (1, (9, 9, 9), [1, 0, 0], [1, 0, 0]),
        (9, (1, 0, 4), [1, 0, 3], [1, 0, 4]),
    ],
)
def test_unused_quota_is_lost_unless_redistributed(spark, target, hits, kept, dealt):
    names = [
        name for name, count in zip("abc", hits, strict=True) for _ in range(count)
    ]
    corpus = make_df(
        spark,
        schemas.CORPUS,
        [make_listing(rank, instruments=[name]) for rank, name in enumerate(names)],
    )
    inputs = (
        corpus,
        country_list(spark),
        make_df(spark, schemas.INSTRUMENTS, THREE_INSTRUMENTS),
    )
    settings = replace(SETTINGS, sample_ratio=10, country_cap=target)
    assert [
        row.kept
        for row in sorted(allocation.sample_allocation(*inputs, settings).collect())
    ] == kept
    assert [
        row.allocated
        for row in sorted(allocation.redistribute_quotas(*inputs, settings).collect())
    ] == dealt


def test_sweep_without_instruments_still_has_targets(spark):
    corpus = make_df(spark, schemas.CORPUS, [make_listing(rank) for rank in range(10)])
    empty_instruments = make_df(spark, schemas.INSTRUMENTS, [])
    sweep_df = allocation.sample_size_sweep(
        corpus, country_list(spark), empty_instruments, SETTINGS, [0.5], [100]
    )
    assert to_multiset(sweep_df) == to_multiset(
        [(0.5, 100, False, 5, 0, 0), (0.5, 100, True, 0, 0, 0)]
    )


def test_dedup_keeps_top_ranked_country_for_duplicate_key(spark):
    releases = [("1999", "GB"), ("1999", "US")]
    corpus = make_df(
        spark,
        schemas.CORPUS,
        [
            make_listing(1, "r1", ["a"], releases),
            make_listing(2, "r1", ["b"], releases[:1]),
        ],
    )
    countries = spark.sql("VALUES ('US', 99, 1), ('GB', 99, 2)").toDF(
        "country_code", "total", "country_rank"
    )
    sample_df = sampling.stratified_sample(
        corpus,
        countries,
        make_df(spark, schemas.INSTRUMENTS, THREE_INSTRUMENTS),
        SETTINGS,
    )
    deduped_df = dedup_recordings(sample_df, sampling.SAMPLE_ORDER).select(
        "instrument_name", "country_code"
    )
    assert to_multiset(deduped_df) == to_multiset([("a", "US"), ("b", "GB")])
    assert sampling.harvest_totals(sample_df).filter("level = 'all'").first()[-3:] == (
        3,
        2,
        1,
    )


def test_proportional_sample_selects_by_id_and_preserves_proportions(data):
    rows = [row for row in data.corpus.collect() if row.id]
    sample = sampling.proportional_sample(data.corpus, 0.1).collect()
    sampled_ids = {row.id for row in sample}
    assert sorted(sample) == sorted(row for row in rows if row.id in sampled_ids)
    groups = {"everything": {row.id for row in rows}}
    for row in rows:
        for group in [
            *(row.instruments or ()),
            *(release.country for release in row.releases or () if release),
        ]:
            groups.setdefault(group, set()).add(row.id)
    for ids in groups.values():
        assert abs(len(ids & sampled_ids) - len(ids) / 10) <= 3 + 1.5 * math.sqrt(
            len(ids)
        )


def test_proportional_sample_does_not_depend_on_other_rows(data):
    prefiltered_df = sampling.proportional_sample(
        data.corpus.filter("artist_id > 50").repartition(3), 0.1
    )
    postfiltered_df = sampling.proportional_sample(data.corpus, 0.1).filter(
        "artist_id > 50"
    )
    assert to_multiset(prefiltered_df.select("source_rank")) == to_multiset(
        postfiltered_df.select("source_rank")
    )
