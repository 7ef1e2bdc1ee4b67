"""Country-level reports on instrument usage, country similarity and cross-country release patterns."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbreline.functions.arrays import distinct_non_empty, prepend_null_for_total
from timbreline.functions.credits import credited_names, has_instrument, listed_names
from timbreline.functions.releases import (
    decade_of,
    earliest_year,
    listed_countries,
    release_timeline,
    in_year_range,
)
from timbreline.operators.census import candidate_recordings, dedup_countries
from timbreline.operators.cooccurrence import cooccurrence_counts, dot_products
from timbreline.operators.groups import quantile, with_cumulative_weight
from timbreline.operators.recordings import drop_release_status
from timbreline.settings import YearRange
from timbreline.sources.lists import collect_list_entries
from timbreline.sources.scratch import checkpoint

# An instrument counts as adopted once this fraction of its recordings has been released.
ADOPTION_THRESHOLD = Fraction(1, 10)


def _with_timeline(corpus: DataFrame, years: YearRange) -> DataFrame:
    """Add the years and countries of dated releases as parallel arrays, earliest first."""
    timeline_df = drop_release_status(corpus).withColumn(
        "timeline", release_timeline(years)
    )
    return timeline_df.withColumns(
        {
            "dated_years": F.col("timeline.year"),
            "dated_countries": F.col("timeline.country"),
        }
    )


def _first_year() -> Column:
    return F.get("dated_years", 0)


def _first_year_in(country: Column) -> Column:
    return F.get(
        "dated_years", (F.array_position("dated_countries", country) - 1).cast("int")
    )


def top_instruments_by_decade(
    corpus: DataFrame, candidates: DataFrame, years: YearRange, top_n: int = 5
) -> DataFrame:
    """Return the most recorded instruments per candidate country and decade, with their previous-decade rank."""
    rank_window = Window.partitionBy("country_code", "decade").orderBy(
        F.desc("recordings"), "instrument"
    )
    history_window = Window.partitionBy("country_code", "instrument").orderBy("decade")
    has_previous_decade = F.lag("decade").over(history_window) == F.col("decade") - 10
    dated_df = drop_release_status(corpus).withColumn(
        "release_year", earliest_year(years)
    )
    dated_df = dated_df.withColumn(
        "credits", F.when(F.col("release_year").isNotNull(), credited_names())
    )
    return (
        candidate_recordings(dated_df, candidates)
        .withColumn("instrument", F.explode_outer("credits"))
        .dropna(subset="instrument")
        .groupBy(
            "country_code", decade_of("release_year").alias("decade"), "instrument"
        )
        .agg(F.count("*").alias("recordings"))
        .select(
            "country_code",
            "decade",
            F.row_number().over(rank_window).alias("decade_rank"),
            "instrument",
            "recordings",
        )
        .withColumn(
            "previous_rank",
            F.when(has_previous_decade, F.lag("decade_rank").over(history_window)),
        )
        .filter(F.col("decade_rank") <= top_n)
    )


def country_specialties(corpus: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute location quotients: an instrument's share of a country's credits over its share across all candidates."""
    counts = checkpoint(
        candidate_recordings(corpus, candidates)
        .select("country_code", F.explode(credited_names()).alias("instrument"))
        .groupBy("country_code", "instrument")
        .agg(F.count("*").alias("hits"))
    )
    total_hits = F.sum("hits")
    return counts.withColumns(
        {
            "country_share": F.col("hits")
            / total_hits.over(Window.partitionBy("country_code")),
            "world_share": total_hits.over(Window.partitionBy("instrument"))
            / counts.select(total_hits).scalar(),
        }
    ).withColumn("quotient", F.col("country_share") / F.col("world_share"))


def country_similarity(trends: DataFrame, years: YearRange) -> DataFrame:
    """Compute the cosine similarity between countries' published counts per instrument and decade."""
    cells = (
        trends.filter(
            in_year_range("release_year", years) & (F.col("country_code") != "")
        )
        .groupBy(
            "instrument",
            decade_of("release_year").alias("decade"),
            F.col("country_code").alias("item"),
        )
        .agg(F.count("*").alias("value"))
        .groupBy("instrument", "decade")
        .agg(F.collect_list(F.struct("item", "value")).alias("countries"))
    )
    return dot_products(cells, F.col("countries")).select(
        F.col("item_a").alias("country_a"),
        F.col("item_b").alias("country_b"),
        F.col("rows").alias("shared_cells"),
        F.least(
            F.col("together") / F.sqrt(F.col("own_a") * F.col("own_b")), F.lit(1.0)
        ).alias("similarity"),
    )


def country_overlap(corpus: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the shared recording count and Jaccard index for pairs of candidate countries."""
    candidate_codes = [entry.country_code for entry in collect_list_entries(candidates)]
    listed_candidates = F.filter(
        listed_countries(), lambda code: code.isin(candidate_codes)
    )
    pairs = cooccurrence_counts(corpus.filter(has_instrument()), listed_candidates)
    country_positions = dedup_countries(candidates)
    sides = []
    for side in ("a", "b"):
        pairs = pairs.join(
            country_positions.toDF(f"item_{side}", f"pos_{side}"), f"item_{side}"
        )
        sides.append(
            F.struct(
                *[
                    F.col(f"{name}_{side}").alias(name)
                    for name in ("pos", "item", "own")
                ]
            )
        )
    first = F.least(*sides)
    second = F.greatest(*sides)
    shared_count = F.col("together")
    return pairs.select(
        first["item"].alias("country_a"),
        second["item"].alias("country_b"),
        shared_count.alias("shared"),
        first["own"].alias("total_a"),
        second["own"].alias("total_b"),
        (shared_count / (F.col("own_a") + F.col("own_b") - shared_count)).alias(
            "jaccard"
        ),
    )


def adoption_lags(
    corpus: DataFrame, candidates: DataFrame, instruments: DataFrame, years: YearRange
) -> DataFrame:
    """Return each instrument's adoption year per candidate country and its lag in years behind global adoption."""
    group_keys = ["instrument_name", "country_code"]
    # A null country marks the global aggregate.
    country = F.col("country_code")
    year = F.when(country.isNull(), _first_year()).otherwise(_first_year_in(country))
    histogram = (
        _with_timeline(corpus, years)
        .withColumn(
            "country_code",
            F.explode(
                prepend_null_for_total(F.array_except("dated_countries", F.lit([None])))
            ),
        )
        .select("country_code", year.alias("year"), "instruments")
        .dropna(subset="year")
        .withColumn("instrument_name", F.explode(listed_names()))
        .join(instruments, "instrument_name", "left_semi")
        .groupBy(*group_keys, "year")
        .count()
    )
    global_adoption_year = F.max(F.when(country.isNull(), F.col("takeoff_year"))).over(
        Window.partitionBy("instrument_name")
    )
    return (
        with_cumulative_weight(histogram, group_keys, "year", "count")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("recordings"),
            F.min("year").alias("first_year"),
            quantile("year", ADOPTION_THRESHOLD).alias("takeoff_year"),
        )
        .withColumn("lag_years", F.col("takeoff_year") - global_adoption_year)
        .join(candidates, "country_code", "left_semi")
        .select(*group_keys, "recordings", "first_year", "takeoff_year", "lag_years")
    )


def release_flows(corpus: DataFrame, years: YearRange) -> DataFrame:
    """Aggregate counts and release lags from each recording's first release country to its other countries."""
    lag = F.col("lag")
    return (
        _with_timeline(corpus, years)
        .withColumn("route", distinct_non_empty("dated_countries"))
        .withColumn("origin", F.get("route", 0))
        .withColumn("destination", F.explode(F.array_remove("route", F.col("origin"))))
        .withColumn(
            "lag",
            _first_year_in(F.col("destination")) - _first_year_in(F.col("origin")),
        )
        .groupBy("origin", "destination")
        .agg(
            F.count("*").alias("recordings"),
            F.count_if(lag == 0).alias("same_year"),
            F.avg(lag).alias("mean_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def local_year_shift(
    corpus: DataFrame, candidates: DataFrame, years: YearRange
) -> DataFrame:
    """Summarize the lag in years from first release anywhere to first local release, per candidate country."""
    shift = F.col("shift")
    return (
        candidate_recordings(_with_timeline(corpus, years), candidates)
        .withColumns(
            {
                "year": _first_year(),
                "shift": _first_year_in(F.col("country_code")) - _first_year(),
            }
        )
        .groupBy("country_code")
        .agg(
            F.count("year").alias("recordings"),
            (F.count("year") - F.count(shift)).alias("no_local_year"),
            F.count_if(shift > 0).alias("shifted"),
            F.avg(shift).alias("mean_shift"),
            F.max(shift).alias("max_shift"),
        )
        .filter(F.col("recordings") > 0)
    )
