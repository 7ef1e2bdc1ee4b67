"""Count recordings with instrument credits per country, and rank countries by that count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbreline.functions.credits import has_instrument
from timbreline.functions.releases import is_official, listed_countries
from timbreline.operators.recordings import with_staging_columns, is_valid
from timbreline.settings import YearRange


def _ranking_order() -> list[Column]:
    return [F.desc("total"), F.asc("candidate_pos")]


def dedup_countries(countries: DataFrame) -> DataFrame:
    """Deduplicate a country list by code, keeping the earliest position."""
    return countries.groupBy("country_code").agg(
        F.min("candidate_pos").alias("candidate_pos")
    )


def explode_countries(corpus: DataFrame) -> DataFrame:
    """Explode each listing that has an instrument into one row per release ``country_code``."""
    return corpus.filter(has_instrument()).withColumn(
        "country_code", F.explode(listed_countries())
    )


def candidate_recordings(corpus: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the output of ``explode_countries``, filtered to the given countries."""
    return explode_countries(corpus).join(
        countries.select("country_code"), "country_code", "left_semi"
    )


def country_totals(
    corpus: DataFrame, candidates: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute the ``total`` and any extra aggregates for each candidate country with recordings."""
    totals = (
        explode_countries(corpus)
        .groupBy("country_code")
        .agg(F.count("*").alias("total"), *extra_aggs)
    )
    return totals.join(dedup_countries(candidates), "country_code")


def country_census(
    corpus: DataFrame, candidates: DataFrame, years: YearRange
) -> DataFrame:
    """Count each candidate country's recordings: total, official and valid for staging."""
    flagged = with_staging_columns(corpus, years).withColumns(
        {"official": is_official(), "valid": is_valid()}
    )
    extra_aggs = F.count_if("official").alias("official_total"), F.count_if(
        "valid"
    ).alias("valid_total")
    return country_totals(flagged, candidates, *extra_aggs).drop("candidate_pos")


def rank_countries(totals: DataFrame) -> DataFrame:
    """Rank candidates from 1 by descending total, as (country_code, total, country_rank). List order breaks ties."""
    rank = F.row_number().over(Window.orderBy(*_ranking_order()))
    return totals.select("country_code", "total", rank.alias("country_rank"))


def top_countries(corpus: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` candidate countries by total recordings."""
    return rank_countries(
        country_totals(corpus, candidates).orderBy(*_ranking_order()).limit(count)
    )


def countries_in_list_order(corpus: DataFrame, countries: DataFrame) -> DataFrame:
    """Like ``top_countries``, but return every listed country with recordings, ranked by list position."""
    totals = country_totals(corpus, countries)
    return totals.select(
        "country_code", "total", F.col("candidate_pos").alias("country_rank")
    )
