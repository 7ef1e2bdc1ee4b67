"""Forecast each instrument's share of recordings."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbreline import schemas
from timbreline.analytics.popularity import yearly_credits
from timbreline.functions.arrays import literal_struct_array
from timbreline.settings import YearRange
from timbreline.sources.lists import collect_list_entries, create_small_dataframe
from timbreline.sources.scratch import checkpoint

# Hyperparameter grid for the backtest: half-lives in years, and damping factors applied to the slope.
HALF_LIVES = (1.0, 2.0, 4.0, 8.0, 16.0)
DAMPINGS = (0.0, 0.25, 0.5, 0.75, 1.0)

_FUTURE_YEAR_SCHEMA = schemas.columns(
    release_year=schemas.INT, has_rows=schemas.BOOLEAN, damping=schemas.DOUBLE
)
_YEAR_WEIGHT_SCHEMA = schemas.columns(
    half_life=schemas.DOUBLE,
    release_year=schemas.INT,
    in_level=schemas.DOUBLE,
    in_slope=schemas.DOUBLE,
)
_CENTRE_SCHEMA = schemas.columns(half_life=schemas.DOUBLE, centre=schemas.DOUBLE)


def _regression_weights(
    yearly_totals: Mapping[int, int], half_life: float
) -> tuple[float, list[tuple]]:
    """Return the weighted mean year, and each year's least-squares coefficients for the level and the slope."""
    weights = {
        year: total * 0.5 ** ((max(yearly_totals) - year) / half_life)
        for year, total in yearly_totals.items()
    }
    total_weight = sum(weights.values()) or 1.0
    centre = sum(weight * year for year, weight in weights.items()) / total_weight
    sum_of_squares = (
        sum(weight * (year - centre) ** 2 for year, weight in weights.items())
        if len(yearly_totals) > 1
        else math.inf
    )
    rows = [
        (
            half_life,
            year,
            weight / total_weight,
            weight * (year - centre) / sum_of_squares,
        )
        for year, weight in weights.items()
    ]
    return centre, rows


def _forecast_grid(
    shares: DataFrame,
    yearly_totals: Mapping[int, int],
    instruments: DataFrame,
    last_known_year: int,
    horizon: int,
) -> DataFrame:
    """Compute a forecast for every combination of instrument, future year, half-life and damping factor."""
    training_totals = {
        year: total for year, total in yearly_totals.items() if year <= last_known_year
    }
    centres, weights = zip(
        *[_regression_weights(training_totals, half_life) for half_life in HALF_LIVES],
        strict=True,
    )
    trends = (
        shares.join(
            F.broadcast(
                create_small_dataframe(
                    shares.sparkSession, chain(*weights), _YEAR_WEIGHT_SCHEMA
                )
            ),
            "release_year",
        )
        .groupBy("instrument_name", "half_life")
        .agg(
            *[
                F.sum(F.col("share") * F.col(f"in_{name}")).alias(name)
                for name in ("level", "slope")
            ]
        )
    )
    forecast_years = range(last_known_year + 1, last_known_year + horizon + 1)
    future_rows = [
        (year, year in yearly_totals, damping)
        for year in forecast_years
        for damping in DAMPINGS
    ]
    forecast = F.col("level") + F.col("damping") * F.col("slope") * (
        F.col("release_year") - F.col("centre")
    )
    return (
        instruments.select(
            "instrument_name",
            F.inline(
                literal_struct_array(
                    zip(HALF_LIVES, centres, strict=True), _CENTRE_SCHEMA
                )
            ),
        )
        .join(trends, ["instrument_name", "half_life"], "left")
        .select("*", F.inline(literal_struct_array(future_rows, _FUTURE_YEAR_SCHEMA)))
        .join(shares, ["instrument_name", "release_year"], "left")
        .fillna(0.0, ["level", "slope", "share"])
        .withColumn("actual_share", F.when(F.col("has_rows"), F.col("share")))
        .withColumn(
            "forecast_share", F.least(F.greatest(forecast, F.lit(0.0)), F.lit(1.0))
        )
    )


def forecast_instrument_shares(
    corpus: DataFrame,
    instruments: DataFrame,
    years: YearRange,
    last_known_year: int,
    horizon: int = 5,
) -> DataFrame:
    """Forecast shares for the years after ``last_known_year``, including actual shares where available.

    A linear trend is fitted to each instrument's historical shares and extrapolated with a damped slope.
    Years are weighted by recording count, with exponential decay by age. The half-life and damping
    factor are selected by backtesting on the most recent known years.
    """
    shares = checkpoint(
        yearly_credits(corpus, years).withColumnRenamed("instrument", "instrument_name")
    )
    yearly_totals = dict(
        collect_list_entries(
            shares.filter(F.col("instrument_name").isNull()).select(
                "release_year", "recordings"
            )
        )
    )
    mae = F.round(
        F.avg(F.abs(F.col("forecast_share") - F.col("actual_share"))), 12
    ).alias("error")
    backtest = _forecast_grid(
        shares, yearly_totals, instruments, last_known_year - horizon, horizon
    )
    best_params = (
        backtest.groupBy("half_life", "damping")
        .agg(mae)
        .orderBy("error", "damping", "half_life")
        .limit(1)
    )
    return (
        _forecast_grid(shares, yearly_totals, instruments, last_known_year, horizon)
        .join(best_params, ["half_life", "damping"], "left_semi")
        .select("instrument_name", "release_year", "actual_share", "forecast_share")
    )
