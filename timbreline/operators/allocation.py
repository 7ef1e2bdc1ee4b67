"""Compute sample sizes per country and instrument from aggregate counts alone."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbreline import schemas
from timbreline.functions.arrays import literal_struct_array
from timbreline.functions.credits import listed_names
from timbreline.functions.releases import is_official
from timbreline.operators.census import explode_countries, dedup_countries
from timbreline.operators.numbering import exclusive_running_sum
from timbreline.operators.recordings import with_staging_columns, is_valid
from timbreline.operators.search import filter_searchable
from timbreline.operators.strata import STRATUM
from timbreline.settings import Settings, YearRange
from timbreline.sources.lists import collect_list_entries, create_small_dataframe

_HARVEST_ORDER = ("instrument_order", "instrument_name")
_SCENARIO_SCHEMA = schemas.columns(
    ratio=schemas.DOUBLE, cap=schemas.BIGINT, official_only=schemas.BOOLEAN
)


def with_target(
    totals: DataFrame, ratio: Column | float, cap: Column | int
) -> DataFrame:
    """Add each non-empty country's ``target``: ``total`` times ``ratio``, floored and capped, but at least 1."""
    uncapped = F.floor(F.col("total") * F.lit(ratio).cast("double"))
    return totals.filter(F.col("total") > 0).withColumn(
        "target", F.greatest(F.least(uncapped, F.lit(cap)), F.lit(1))
    )


def with_quota(targets: DataFrame, instrument_count: Column | int) -> DataFrame:
    """Add ``quota``: the target divided evenly among all instruments, including those without hits, rounded up."""
    return targets.withColumn(
        "quota", F.ceil(F.try_divide("target", F.lit(instrument_count)))
    )


def with_allocation(
    strata: DataFrame, country_key: Sequence[str] = ("country_code",)
) -> DataFrame:
    """Add each stratum's sample size (``kept``) and the total of its country's preceding strata (``kept_before``).

    Instruments are allocated in harvest order. Each gets the smaller of its quota and its valid hits
    until the country's target is met. Unused quota is not redistributed.
    """
    capped_hits = F.least("quota", "valid_hits")
    cumulative = strata.withColumn(
        "kept_before",
        F.least(
            exclusive_running_sum(capped_hits, country_key, _HARVEST_ORDER), "target"
        ),
    )
    return cumulative.withColumn(
        "kept", F.least(capped_hits, F.col("target") - F.col("kept_before"))
    )


class _CountryAvailability:
    """Counts each country's available hits for a list of instruments in a single corpus scan."""

    def __init__(self, instruments: DataFrame) -> None:
        projected = instruments.select(*_HARVEST_ORDER)
        entries = collect_list_entries(projected)
        self._names = [entry.instrument_name for entry in entries]
        self._instruments = literal_struct_array(entries, projected.schema)

    def counts(
        self, corpus: DataFrame, years: YearRange, *group_cols: str
    ) -> DataFrame:
        """Count valid ``hits`` per country and instrument ``name``. ``listings`` sums to the country's total."""
        listings = with_staging_columns(corpus, years).withColumn(
            "usable", F.when(is_valid(), listed_names())
        )
        # Count each listing once: it has exactly one first row after exploding, even with no usable names.
        is_first = F.coalesce("place", F.lit(0)) == 0
        return (
            explode_countries(listings)
            .select(
                *group_cols,
                "country_code",
                F.posexplode_outer("usable").alias("place", "name"),
            )
            .groupBy(
                *group_cols,
                "country_code",
                F.when(F.col("name").isin(self._names), F.col("name")).alias("name"),
            )
            .agg(F.count("*").alias("hits"), F.count_if(is_first).alias("listings"))
        )

    def per_country(
        self, counts: DataFrame, candidates: DataFrame, *group_cols: str
    ) -> DataFrame:
        """Return each candidate's ``total`` and a ``supply`` array of valid hits per instrument, including zeros."""
        named_hits = F.when(F.col("name").isNotNull(), F.struct("name", "hits"))

        def with_hits(instrument: Column) -> Column:
            hits = F.try_element_at("hits_by_name", instrument["instrument_name"])
            return instrument.withField("valid_hits", F.coalesce(hits, F.lit(0)))

        return (
            counts.groupBy(*group_cols, "country_code")
            .agg(
                F.sum("listings").alias("total"),
                F.map_from_entries(F.collect_list(named_hits)).alias("hits_by_name"),
            )
            .join(dedup_countries(candidates), "country_code")
            .withColumn("supply", F.transform(self._instruments, with_hits))
        )


def _build_strata(
    corpus: DataFrame, candidates: DataFrame, instruments: DataFrame, settings: Settings
) -> DataFrame:
    availability = _CountryAvailability(instruments)
    counts = availability.counts(
        filter_searchable(corpus, settings.official_only), settings.years
    )
    targets = with_target(
        availability.per_country(counts, candidates),
        settings.sample_ratio,
        settings.country_cap,
    )
    return with_quota(targets, F.size("supply")).select("*", F.inline("supply"))


def sample_allocation(
    corpus: DataFrame, candidates: DataFrame, instruments: DataFrame, settings: Settings
) -> DataFrame:
    """Return the target, quota, valid hits and sample size per instrument for each candidate with recordings."""
    strata = _build_strata(corpus, candidates, instruments, settings)
    return with_allocation(strata).select(
        *STRATUM, "total", "target", "quota", "valid_hits", "kept"
    )


def redistribute_quotas(
    corpus: DataFrame, candidates: DataFrame, instruments: DataFrame, settings: Settings
) -> DataFrame:
    """Allocate each country's target round-robin across instruments, skipping those with no hits left.

    Uses water-filling rather than iteration. Every instrument is filled to the highest common level
    that the target allows, and the remainder goes to the first instruments with hits above that level.
    """
    strata = _build_strata(corpus, candidates, instruments, settings)
    country_key = ["country_code"]
    hits_order = ["valid_hits", *_HARVEST_ORDER]
    country_window = Window.partitionBy(*country_key)
    # The level if all instruments with fewer hits are exhausted and the rest, including this one, split what is left.
    remaining_target = F.col("target") - exclusive_running_sum(
        "valid_hits", country_key, hits_order
    )
    remaining_strata = F.count("*").over(country_window) - exclusive_running_sum(
        F.lit(1), country_key, hits_order
    )
    base_allocation = F.least("valid_hits", "level")
    has_surplus = F.col("valid_hits") > F.col("level")
    gets_extra_row = has_surplus & (
        exclusive_running_sum(has_surplus.cast("int"), country_key, _HARVEST_ORDER)
        < F.col("remainder")
    )
    return (
        strata.withColumn("level", F.floor(remaining_target / remaining_strata))
        .withColumn("level", F.max("level").over(country_window))
        .withColumn(
            "remainder", F.col("target") - F.sum(base_allocation).over(country_window)
        )
        .select(
            *STRATUM,
            "target",
            "valid_hits",
            (base_allocation + gets_extra_row.cast("int")).alias("allocated"),
        )
    )


def sample_size_sweep(
    corpus: DataFrame,
    candidates: DataFrame,
    instruments: DataFrame,
    settings: Settings,
    ratios: Sequence[float],
    caps: Sequence[int],
) -> DataFrame:
    """Compute the harvest size for every ratio and cap, with and without ``official_only``, in a single scan."""
    scenarios = list(itertools.product(ratios, caps, (False, True)))
    availability = _CountryAvailability(instruments)
    official_only_flags = F.when(F.col("official"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    counts = (
        availability.counts(
            corpus.withColumn("official", is_official()), settings.years, "official"
        )
        .withColumn("official_only", F.explode(official_only_flags))
        .groupBy("official_only", "country_code", "name")
        .agg(F.sum("hits").alias("hits"), F.sum("listings").alias("listings"))
    )
    rank = F.row_number().over(
        Window.partitionBy("official_only").orderBy(F.desc("total"), "candidate_pos")
    )
    matching_scenarios = F.filter(
        literal_struct_array(scenarios, _SCENARIO_SCHEMA),
        lambda scenario: scenario["official_only"] == F.col("official_only"),
    )
    top_countries = (
        availability.per_country(counts, candidates, "official_only")
        .withColumn("country_rank", rank)
        .filter(F.col("country_rank") <= settings.country_count)
        .select("country_code", "total", "supply", F.inline(matching_scenarios))
    )
    strata = with_quota(
        with_target(top_countries, F.col("ratio"), F.col("cap")), F.size("supply")
    )
    country_key = [*_SCENARIO_SCHEMA.names, "country_code"]
    sample_size = F.when(F.col("instrument_name").isNotNull(), F.col("kept"))
    per_country = (
        with_allocation(strata.select("*", F.inline_outer("supply")), country_key)
        .groupBy(*country_key)
        .agg(
            F.max("target").alias("target_rows"),
            F.sum(sample_size).alias("kept_rows"),
            F.count_if(sample_size == 0).alias("empty_strata"),
        )
    )
    return (
        create_small_dataframe(corpus.sparkSession, scenarios, _SCENARIO_SCHEMA)
        .unionByName(per_country, allowMissingColumns=True)
        .groupBy(*_SCENARIO_SCHEMA.names)
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("target_rows", "kept_rows", "empty_strata")
            ]
        )
    )
