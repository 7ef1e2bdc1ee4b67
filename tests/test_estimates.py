"""Compare approximate results with exact results computed by brute force."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tests.compare import connect_duckdb
from tests.rows import make_df, make_listing
from timbreline import schemas
from timbreline.analytics.near_titles import similar_titles
from timbreline.analytics.quality import match_credit_names
from timbreline.analytics.sketches import frequent_titles
from timbreline.queries import corpus, estimates, trends
from timbreline.queries.directory import expand_sql


@pytest.fixture(params=["data", "odd_data"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def _run_exact_sql(snapshot, statement):
    return connect_duckdb(snapshot.folder).sql(expand_sql(statement)).fetchall()


def _run_query(query, snapshot):
    return query(snapshot.spark, snapshot.folder).collect()


def test_census_estimates(snapshot):
    exact = _run_exact_sql(
        snapshot,
        """SELECT ['stratum', 'country', 'instrument', 'all'][grouping(country_code, instrument_name) + 1],
                  country_code, instrument_name, count(DISTINCT id)
           FROM (${stratum_hits}) JOIN recording_corpus USING (source_rank) WHERE id <> ''
           GROUP BY CUBE (country_code, instrument_name)""",
    )
    estimated = {
        row[:3]: row.recordings for row in _run_query(estimates.approx_census, snapshot)
    }
    assert estimated.keys() == {row[:3] for row in exact}
    assert all(
        abs(estimated[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact
    )


def test_release_date_quantiles(snapshot):
    exact = _run_exact_sql(
        snapshot,
        """SELECT instrument, list(TRY_CAST(date AS DATE))
           FROM (${parts/releases}) JOIN (${parts/credits}) USING (source_rank)
           WHERE year IS NOT NULL AND CAST(TRY_CAST(date AS DATE) AS VARCHAR) = date GROUP BY instrument""",
    )
    estimated = {
        row.instrument: row
        for row in _run_query(estimates.approx_release_date_quantiles, snapshot)
    }
    assert estimated.keys() == dict(exact).keys()
    for instrument, dates in exact:
        assert estimated[instrument].release_count == len(dates)
        for quantile, estimate in zip(
            (0.1, 0.5, 0.9), estimated[instrument][2:], strict=True
        ):
            assert estimate in dates
            assert (
                sum(date < estimate for date in dates)
                <= (quantile + 0.01) * len(dates) + 1
            )
            assert (
                sum(date <= estimate for date in dates)
                >= (quantile - 0.01) * len(dates) - 1
            )


def _assert_heavy_hitters(estimated, exact):
    total_count = sum(exact.values())
    assert {
        title for title, count in exact.items() if count >= total_count / 1000
    } <= estimated.keys()
    for title, count in estimated.items():
        assert exact[title] >= total_count / 2000
        assert abs(count - exact[title]) <= math.ceil(total_count / 2000)


def test_frequent_titles(snapshot):
    exact = _run_exact_sql(
        snapshot,
        "SELECT clean_title, count(*) FROM (${parts/listings}) WHERE clean_title <> '' GROUP BY 1",
    )
    _assert_heavy_hitters(
        dict(_run_query(estimates.approx_frequent_titles, snapshot)), dict(exact)
    )


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    titles_df = spark.range(240_000, numPartitions=3).selectExpr(
        "CASE WHEN id % 5 = 0 THEN 'ö🎵' || int(sqrt(id) / 2) ELSE 'tune ' || id END AS title"
    )
    _assert_heavy_hitters(
        dict(frequent_titles(titles_df).collect()),
        dict(titles_df.groupBy("title").count().collect()),
    )


def test_approx_staged_keys_has_no_false_negatives(snapshot):
    pairs = _run_exact_sql(
        snapshot,
        """SELECT DISTINCT id, instrument
           FROM recording_corpus JOIN (${parts/credits}) USING (source_rank) WHERE id <> ''""",
    )
    staged_keys = set(
        _run_exact_sql(
            snapshot, "SELECT recording_id, instrument_name FROM staged_recordings"
        )
    ) & set(pairs)
    rows = _run_query(estimates.approx_staged_keys, snapshot)
    assert sorted(row[:2] for row in rows) == sorted(pairs)
    flagged_keys = {row[:2] for row in rows if row.maybe_staged}
    assert staged_keys <= flagged_keys
    assert (
        len(flagged_keys - staged_keys) <= 0.01 * (len(pairs) - len(staged_keys)) + 10
    )


def _reference_similar_titles(titles_by_artist):
    for artist, titles in titles_by_artist:
        trigrams = {
            title: {title[start : start + 3] for start in range(len(title) - 2)}
            for title in titles
        }
        for first, second in itertools.combinations(sorted(trigrams), 2):
            similarity = len(trigrams[first] & trigrams[second]) / len(
                trigrams[first] | trigrams[second]
            )
            if similarity >= 0.7:
                yield artist, first, second, similarity


def _assert_high_recall(actual, exact):
    assert len(set(actual)) == len(actual) and set(actual) <= exact
    assert len(exact) - len(actual) <= math.ceil(0.05 * len(exact))


def test_similar_titles(snapshot):
    titles = _run_exact_sql(
        snapshot,
        """SELECT artist_id, list(clean_title) FROM (${parts/listings})
           WHERE artist_id IS NOT NULL AND length(clean_title) >= 3 GROUP BY artist_id""",
    )
    _assert_high_recall(
        _run_query(corpus.similar_titles, snapshot),
        set(_reference_similar_titles(titles)),
    )


def test_tiling_large_group_of_similar_titles_preserves_all_pairs(spark):
    titles = [
        f"a rather long made-up song title, take {number}" for number in range(90)
    ]
    corpus_df = make_df(
        spark,
        schemas.CORPUS,
        [
            make_listing(rank, title=title, artist=1)
            for rank, title in enumerate(titles)
        ],
    )
    tiled_pairs = similar_titles(corpus_df, tile_titles=8).collect()
    assert sorted(tiled_pairs) == sorted(similar_titles(corpus_df).collect())
    _assert_high_recall(tiled_pairs, set(_reference_similar_titles([(1, titles)])))


def test_unrelated_titles_do_not_affect_matched_pairs(spark):
    rng = random.Random(5)
    unrelated = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=16)) for _ in range(5200)
    ]
    near_duplicates = [
        title + suffix for title in unrelated[:200] for suffix in ("", " live")
    ]

    def find_pairs(titles):
        corpus_df = make_df(
            spark,
            schemas.CORPUS,
            [
                make_listing(rank, title=title, artist=1)
                for rank, title in enumerate(titles)
            ],
        )
        return set(similar_titles(corpus_df, miss_rate=0.3).collect())

    baseline_pairs = find_pairs(near_duplicates)
    assert (
        100 < len(baseline_pairs) < 200
        and find_pairs(near_duplicates + unrelated[200:]) == baseline_pairs
    )


def _edit_distance(source, target):
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def test_credit_matching_agrees_with_brute_force(spark):
    rng = random.Random(3)
    words = list(
        dict.fromkeys(
            "".join(rng.choices("abЯ🎵 ", k=rng.randint(1, 9))) for _ in range(700)
        )
    )
    names, credits = words[:40], words[40:]
    catalog_df = make_df(
        spark, schemas.CATALOG, [(rank, "id", name) for rank, name in enumerate(names)]
    )
    matches = match_credit_names(
        make_df(spark, schemas.CORPUS, [make_listing(1, instruments=words)]), catalog_df
    ).collect()
    expected = {}
    for credit in credits:
        distances = [
            _edit_distance(credit.lower().strip(" "), name.lower().strip(" "))
            for name in names
        ]
        min_distance = min(distances)
        expected[credit] = (
            (names[distances.index(min_distance)], min_distance)
            if min_distance <= 2
            else (None, None)
        )
    assert {row.credit_name: row[2:] for row in matches} == expected


def test_eras_minimize_squared_error_over_all_splits(snapshot):
    series = defaultdict(lambda: np.zeros(77))
    for instrument, country, year, count in _run_exact_sql(
        snapshot, "FROM (${parts/yearly_trends}) WHERE country_code <> ''"
    ):
        series[instrument, country][year - 1950] = count
    counts = np.array([series[key] for key in sorted(series)])
    splits = [
        split
        for split in itertools.combinations(range(5, 73), 2)
        if split[1] - split[0] >= 5
    ]
    errors = [
        sum(era.var(axis=1) * era.shape[1] for era in np.split(counts, split, axis=1))
        for split in splits
    ]
    min_errors = np.min(errors, axis=0)
    rows = sorted(_run_query(trends.trend_eras, snapshot))
    assert [row[:3] for row in rows] == [
        (*key, era_number) for key in sorted(series) for era_number in (1, 2, 3)
    ]
    for index, values in enumerate(counts):
        fitted = rows[3 * index : 3 * index + 3]
        assert [era.first_year for era in fitted] + [2027] == [1950] + [
            era.last_year + 1 for era in fitted
        ]
        eras = [values[era.first_year - 1950 : era.last_year - 1949] for era in fitted]
        assert min(map(len, eras)) >= 5
        assert [era.mean_recordings for era in fitted] == pytest.approx(
            [era.mean() for era in eras]
        )
        assert sum(era.var() * len(era) for era in eras) == pytest.approx(
            min_errors[index]
        )
