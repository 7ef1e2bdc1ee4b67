"""Impute missing release years and countries for recordings.

Both models compute summary statistics per feature: an artist, instrument, country or decade. Artist
cardinality is too high for an in-memory model, so the statistics are stored in a table and joined
at prediction time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from timbreline.functions.arrays import tagged_hashes
from timbreline.functions.releases import (
    decade_of,
    earliest_year,
    listed_countries,
    named_countries,
)
from timbreline.models.holdout import is_held_out, eligible_listings
from timbreline.operators.groups import skew_safe_lookup
from timbreline.settings import YearRange
from timbreline.sources.lists import collect_list_entries
from timbreline.sources.scratch import materialize

# Smoothing pseudo-count of uninformative recordings, added to every feature to down-weight rare ones.
_PRIOR_RECORDINGS = 1.0


def _build_examples(
    listings: DataFrame, label: Column, **extra_features: Column
) -> DataFrame:
    """Build (source_rank, label, trains, clues) from ``eligible_listings`` output and materialize it for reuse.

    ``clues`` holds the features: the artist, the instruments and ``extra_features``, each hashed with its type.
    """
    examples = listings.withColumn("label", label).select(
        "source_rank",
        "label",
        (F.col("label").isNotNull() & ~is_held_out()).alias("trains"),
        tagged_hashes(
            artist=F.array("artist_id"), instrument=F.col("lineup"), **extra_features
        ).alias("clues"),
    )
    return materialize(examples, "examples")


def _explode_features(examples: DataFrame) -> DataFrame:
    return examples.select("source_rank", "label", F.explode("clues").alias("clue"))


def _evidence(examples: DataFrame, summaries: DataFrame) -> GroupedData:
    """Join each example's features to their training statistics, where available, and group by example."""
    return skew_safe_lookup(
        _explode_features(examples), summaries, ["clue"], F.col("source_rank")
    ).groupBy("source_rank", "label")


@dataclass(frozen=True)
class YearModel:
    """Predicts the release year as an average of per-feature mean years, weighted by variance reduction."""

    summaries: DataFrame
    fallback: float

    @classmethod
    def fit(cls, examples: DataFrame, default: float) -> YearModel:
        """Fit on examples labelled with a year. With no examples, the model always predicts ``default``."""
        mean, variance = examples.select(F.avg("label"), F.var_pop("label")).first()
        variance = variance or 1.0
        count = F.count("*")
        smoothed_variance = (
            F.var_pop("label") * count + variance * _PRIOR_RECORDINGS
        ) / (count + _PRIOR_RECORDINGS)
        weight = F.pow(F.greatest(variance / smoothed_variance - 1, F.lit(0.0)), 2)
        summaries = (
            _explode_features(examples)
            .groupBy("clue")
            .agg(F.avg("label").alias("mean"), weight.alias("weight"))
        )
        return cls(
            materialize(summaries, "year-model"), default if mean is None else mean
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return (source_rank, label, prediction). The label is passed through and not used for prediction."""
        estimate = F.try_divide(F.sum(F.col("weight") * F.col("mean")), F.sum("weight"))
        prediction = F.round(F.coalesce(estimate, F.lit(self.fallback)), 3)
        return _evidence(examples, self.summaries).agg(prediction.alias("prediction"))


@dataclass(frozen=True)
class CountryModel:
    """A decision list that predicts the most frequent country for a recording's most reliable feature."""

    summaries: DataFrame
    fallback: str

    @classmethod
    def fit(cls, examples: DataFrame, default: str) -> CountryModel:
        """Fit on examples labelled with a country. With no examples, the model always predicts ``default``."""
        majority_class = (
            examples.groupBy("label").count().orderBy(F.desc("count"), "label").first()
        )
        summaries = (
            _explode_features(examples)
            .groupBy("clue", "label")
            .count()
            .groupBy("clue")
            .agg(
                (F.max("count") / (F.sum("count") + _PRIOR_RECORDINGS)).alias(
                    "reliability"
                ),
                F.min_by("label", F.struct(-F.col("count"), "label")).alias("country"),
            )
        )
        return cls(
            materialize(summaries, "country-model"),
            majority_class.label if majority_class else default,
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return (source_rank, label, prediction). The label is passed through and not used for prediction."""
        best_country = F.max(F.struct("reliability", "country"))["country"]
        return _evidence(examples, self.summaries).agg(
            F.coalesce(best_country, F.lit(self.fallback)).alias("prediction")
        )


def predict_release_year(corpus: DataFrame, years: YearRange) -> DataFrame:
    """Predict the year of undated listings and, for evaluation, held-out ones. Dates are not used as features."""
    examples = _build_examples(
        eligible_listings(corpus), earliest_year(years), country=named_countries()
    )
    model = YearModel.fit(
        examples.filter("trains"), default=(years.first + years.last) / 2
    )
    return model.predict(examples.filter("NOT trains")).toDF(
        "source_rank", "actual_year", "predicted_year"
    )


def predict_release_country(
    corpus: DataFrame, candidates: DataFrame, years: YearRange
) -> DataFrame:
    """Predict the first candidate country of unlabelled and held-out listings. Countries are not used as features."""
    codes = [
        code
        for _, code in sorted(
            collect_list_entries(candidates.select("candidate_pos", "country_code"))
        )
    ]
    if not codes:
        raise ValueError("there is no candidate country to predict")
    first_candidate = F.get(
        F.filter(listed_countries(), lambda code: code.isin(codes)), 0
    )
    listings = eligible_listings(corpus).withColumn(
        "release_year", earliest_year(years)
    )
    examples = _build_examples(
        listings, first_candidate, decade=F.array(decade_of("release_year"))
    )
    model = CountryModel.fit(examples.filter("trains"), default=codes[0])
    return model.predict(examples.filter("NOT trains")).toDF(
        "source_rank", "actual_country", "predicted_country"
    )
