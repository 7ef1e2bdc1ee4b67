"""Tests for model accuracy on the held-out set and for label leakage."""

import hashlib
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.rows import YEARS, make_df, make_listing, reference_year
from timbreline import YearRange, schemas
from timbreline.models import embeddings, forecast, imputation, suggestions
from timbreline.models.ensembles import EnsembleTypes
from timbreline.models.holdout import is_held_out, eligible_listings
from timbreline.settings import CANDIDATE_COUNTRIES


def _md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def _get_credited_names(row):
    return {name for name in row.instruments or () if name}


def _first_candidate_country(row):
    countries = (release.country for release in row.releases or () if release)
    return next((code for code in countries if code in CANDIDATE_COUNTRIES), None)


def _overwrite_held_out_field(corpus, field, value):
    modified_releases = F.transform(
        "releases", lambda release: release.withField(field, F.lit(value))
    )
    return corpus.withColumn(
        "releases",
        F.when(is_held_out(), modified_releases).otherwise(F.col("releases")),
    )


@pytest.fixture(scope="module")
def split(data):
    """Split the eligible listings into (training, held-out) lists."""
    eligible = [
        row for row in data.corpus.collect() if row.id and _get_credited_names(row)
    ]
    return [row for row in eligible if _md5(row.id)[0] > "2"], [
        row for row in eligible if _md5(row.id)[0] <= "2"
    ]


def _collect_labels(split, get_label):
    """Return the training labels and the actual label of each listing to predict, keyed by source rank."""
    training, held_out = split
    to_predict = held_out + [row for row in training if get_label(row) is None]
    return [get_label(row) for row in training if get_label(row)], {
        row.source_rank: get_label(row) for row in to_predict
    }


def test_year_prediction_beats_median_baseline_without_leakage(data, split):
    training_labels, actual_labels = _collect_labels(
        split, lambda row: reference_year(row.releases)
    )
    rows = sorted(imputation.predict_release_year(data.corpus, YEARS).collect())
    assert [row[:2] for row in rows] == sorted(actual_labels.items())
    assert all(YEARS.first <= row.predicted_year <= YEARS.last for row in rows)
    labelled = [row for row in rows if row.actual_year]
    median = statistics.median(training_labels)
    error = sum(abs(row.predicted_year - row.actual_year) for row in labelled)
    assert error < 0.5 * sum(abs(median - row.actual_year) for row in labelled)

    masked_rows = sorted(
        imputation.predict_release_year(
            _overwrite_held_out_field(data.corpus, "date", "1950"), YEARS
        ).collect()
    )
    assert [row.predicted_year for row in masked_rows] == pytest.approx(
        [row.predicted_year for row in rows]
    )


def test_country_prediction_beats_majority_baseline_without_leakage(data, split):
    training_labels, actual_labels = _collect_labels(split, _first_candidate_country)
    rows = sorted(
        imputation.predict_release_country(
            data.corpus, data.candidates, YEARS
        ).collect()
    )
    assert [row[:2] for row in rows] == sorted(actual_labels.items())
    assert all(row.predicted_country in CANDIDATE_COUNTRIES for row in rows)
    labelled = [row for row in rows if row.actual_country]
    majority_class = statistics.mode(training_labels)
    accuracy = statistics.mean(
        row.predicted_country == row.actual_country for row in labelled
    )
    assert (
        accuracy
        > statistics.mean(majority_class == row.actual_country for row in labelled)
        + 0.3
    )

    masked_corpus = _overwrite_held_out_field(data.corpus, "country", "NZ")
    masked_rows = sorted(
        imputation.predict_release_country(
            masked_corpus, data.candidates, YEARS
        ).collect()
    )
    assert [row.predicted_country for row in masked_rows] == [
        row.predicted_country for row in rows
    ]


def test_predictions_fall_back_to_defaults_without_training_data(spark, data):
    corpus = make_df(spark, schemas.CORPUS, [make_listing(1, releases=None)])
    assert imputation.predict_release_year(corpus, YEARS).collect() == [
        (1, None, 1988.0)
    ]
    assert imputation.predict_release_country(
        corpus, data.candidates, YEARS
    ).collect() == [(1, None, "US")]


def test_suggestions_beat_popularity_baseline(data, split):
    training, held_out = split
    popular = [
        name
        for name, _ in Counter(
            name for row in training for name in _get_credited_names(row)
        ).most_common()
    ]
    suggestions_by_listing = defaultdict(list)
    for row in sorted(suggestions.suggest_instruments(data.corpus).collect()):
        suggestions_by_listing[row.source_rank].append(row)
    eval_rows = [row for row in held_out if len(_get_credited_names(row)) > 1]
    assert suggestions_by_listing.keys() == {row.source_rank for row in eval_rows}
    model_hits = baseline_hits = 0
    for row in eval_rows:
        _, hidden = min(
            (_md5(f"{row.id}:{name}"), name) for name in _get_credited_names(row)
        )
        candidates = [
            name for name in popular if name == hidden or name not in row.instruments
        ]
        top_suggestions = suggestions_by_listing[row.source_rank]
        assert [suggestion.suggestion_rank for suggestion in top_suggestions] == [
            1,
            2,
            3,
            4,
            5,
        ]
        assert {suggestion.hidden_instrument for suggestion in top_suggestions} == {
            hidden
        }
        names = {suggestion.instrument for suggestion in top_suggestions}
        assert len(names) == 5 and names <= set(candidates)
        model_hits += hidden in names
        baseline_hits += hidden in candidates[:5]
    assert model_hits > 1.05 * baseline_hits


def test_ensemble_clusters_explain_sufficient_variance(data):
    model = EnsembleTypes.fit(data.corpus, data.instruments)
    features = {
        row.source_rank: [name in _get_credited_names(row) for name in model.names]
        for row in data.corpus.collect()
    }
    rows = model.assign(data.corpus).collect()
    assert {row[:2] for row in rows} == {
        (rank, sum(flags)) for rank, flags in features.items() if any(flags)
    }
    points = np.array([features[row.source_rank] for row in rows])
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) <= set(range(16))
    assert len(np.unique(np.column_stack([points, clusters]), axis=0)) == len(
        np.unique(points, axis=0)
    )
    groups = [points[clusters == cluster] for cluster in set(clusters)]
    within_cluster_sse = sum(group.var(axis=0).sum() * len(group) for group in groups)
    assert within_cluster_sse <= 0.65 * points.var(axis=0).sum() * len(points)
    for profile in model.profiles().collect():
        members = points[clusters == profile.cluster]
        assert profile.recordings == len(members)
        assert [
            profile.instrument_shares[name] for name in model.names
        ] == pytest.approx(members.mean(axis=0))


def test_forecast_beats_historical_share_baseline_without_leakage(data):
    year_credits = [
        (reference_year(row.releases), _get_credited_names(row))
        for row in data.corpus.collect()
        if _get_credited_names(row)
    ]

    def compute_share(name, years):
        return statistics.mean(
            name in credits for year, credits in year_credits if year in years
        )

    rows = sorted(
        forecast.forecast_instrument_shares(
            data.corpus, data.instruments, YEARS, 2021
        ).collect()
    )
    assert len(rows) == 5 * data.instruments.count()
    assert [row.actual_share for row in rows] == pytest.approx(
        [compute_share(row[0], [row.release_year]) for row in rows]
    )
    baseline_error = sum(
        abs(compute_share(row.instrument_name, range(1950, 2022)) - row.actual_share)
        for row in rows
    )
    assert (
        sum(abs(row.forecast_share - row.actual_share) for row in rows)
        < 0.8 * baseline_error
    )

    training_years = YearRange(YEARS.first, 2021)
    masked_rows = sorted(
        forecast.forecast_instrument_shares(
            data.corpus, data.instruments, training_years, 2021
        ).collect()
    )
    assert [row.forecast_share for row in masked_rows] == pytest.approx(
        [row.forecast_share for row in rows]
    )
    assert {row.actual_share for row in masked_rows} == {None}


def test_embeddings_find_substitutes_with_shared_context_but_no_cooccurrence(spark):
    rng = random.Random(4)
    styles = [[f"{style}{index}" for index in range(6)] for style in "abcd"]
    rows = []
    for rank in range(1200):
        style = styles[rank % 4]
        lineup = [rng.choice(style[:2]), *rng.sample(style[2:], 2)]
        rows.append(
            make_listing(
                rank,
                instruments=lineup,
                releases=[(str(rng.randint(1950, 2026)), rng.choice("XYZ"))],
            )
        )
    catalog = make_df(
        spark,
        schemas.CATALOG,
        [(rank, "id", name) for rank, name in enumerate(sum(styles, []))],
    )
    embeddings_df = embeddings.instrument_embeddings(
        make_df(spark, schemas.CORPUS, rows), catalog, YEARS, families=4
    )
    embedding_rows = embeddings_df.collect()
    assert (
        len({(row.instrument_name[0], row.family) for row in embedding_rows})
        == len({row.family for row in embedding_rows})
        == 4
    )
    assert [np.linalg.norm(row.vector) for row in embedding_rows] == pytest.approx(
        [1.0] * 24
    )
    assert (
        embeddings.find_substitutes(embeddings_df, "a0", 1).first().instrument_name
        == "a1"
    )


def test_embedding_similarity_is_higher_for_cooccurring_held_out_pairs(data, split):
    embedding_rows = embeddings.instrument_embeddings(
        data.corpus.filter(~is_held_out()), data.catalog, YEARS
    ).collect()
    vectors = {row.instrument_name: np.array(row.vector) for row in embedding_rows}
    lineups = [
        sorted(_get_credited_names(row) & vectors.keys(), key=_md5) for row in split[1]
    ]
    pairs = np.array([lineup[:2] for lineup in lineups if len(lineup) > 1])
    left_vectors, right_vectors = (
        np.array([vectors[name] for name in side]) for side in pairs.T
    )
    similarity = left_vectors @ right_vectors.T
    assert (
        similarity.diagonal().mean()
        > similarity[pairs[:, :1] != pairs[:, 1]].mean() + 0.1
    )


def test_rare_instrument_embeddings_are_reliable_only_with_split_half_agreement(spark):
    rng = random.Random(6)
    styles = [[f"{style}{index}" for index in range(4)] for style in "abcdefghijkl"]
    lineups = [rng.sample(style, 3) for style in styles for _ in range(100)]
    lineups += [
        [f"{style[0][0]} rare", *rng.sample(style, 3)]
        for style in styles
        for _ in range(16)
    ]
    lineups += [
        [f"stray {index}", *rng.sample(style, 3)]
        for index in range(12)
        for style in styles
    ]
    corpus = make_df(
        spark,
        schemas.CORPUS,
        [make_listing(rank, instruments=lineup) for rank, lineup in enumerate(lineups)],
    )
    catalog = make_df(
        spark, schemas.CATALOG, [(1, "id", name) for name in set(sum(lineups, []))]
    )
    embedding_rows = embeddings.instrument_embeddings(corpus, catalog, YEARS).collect()
    rare_rows, noise_rows = (
        [row for row in embedding_rows if kind in row.instrument_name]
        for kind in ("rare", "stray")
    )
    assert len(rare_rows) == 12 and all(
        row.reliable and row.substitute[0] == row.instrument_name[0]
        for row in rare_rows
    )
    assert len(noise_rows) == 12 and not any(row.reliable for row in noise_rows)


def test_suggestions_handle_low_confidence_rules_and_large_lineups(spark):
    lineups = [["lute", f"companion {index % 60:02}"] for index in range(1200)] + [
        ["lute", "zither"]
    ] * 22
    lineups += [[f"solo {index % 500}"] for index in range(15_000)]
    training_df = eligible_listings(
        make_df(
            spark, schemas.CORPUS, [make_listing(1, "r", lineup) for lineup in lineups]
        )
    )
    rules = suggestions.CreditRules.fit(training_df)
    large_lineup = [
        *{name for lineup in lineups for name in lineup} - {"solo 0"},
        "unheard of",
    ]
    test_df = eligible_listings(
        make_df(
            spark,
            schemas.CORPUS,
            [make_listing(1, "r", ["lute"]), make_listing(2, "r", large_lineup)],
        )
    )
    top_suggestions_df = rules.suggest(
        test_df.select("source_rank", "lineup"), 1
    ).select("source_rank", "instrument")
    assert dict(top_suggestions_df.collect()) == {1: "zither", 2: "solo 0"}
