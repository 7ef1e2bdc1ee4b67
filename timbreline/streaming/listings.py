"""Streaming jobs that process incoming corpus listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbreline import schemas
from timbreline.operators.census import country_totals, rank_countries
from timbreline.operators.changes import explode_valid_credits
from timbreline.operators.numbering import range_offsets, with_position
from timbreline.operators.recordings import with_staging_columns, is_valid
from timbreline.operators.strata import STRATUM, stratum_hits
from timbreline.schemas import BIGINT, BOOLEAN, INT, TEXT, Table, columns
from timbreline.settings import YearRange
from timbreline.sources.store import Store
from timbreline.streaming.runner import StreamJob, batch_number

COUNTRY_RANKING = Table(
    "country_ranking",
    columns(country_code=TEXT, total=BIGINT, country_rank=INT, selected=BOOLEAN),
)

YEARLY_COUNTS = Table(
    "yearly_counts", columns(instrument=TEXT, release_year=INT, recordings=BIGINT)
)

STRATUM_SAMPLE = Table(
    "stratum_sample",
    columns(country_code=TEXT, instrument_name=TEXT, sample_pos=INT, recording_id=TEXT),
)

# Length of the hex hash prefix used to distribute a stratum's sample candidates across tasks.
_HASH_RANGE_DIGITS = 2


def track_country_ranking(
    listings: DataFrame, store: Store, candidates: DataFrame, selected: int
) -> StreamJob:
    """Maintain ``COUNTRY_RANKING``. The streaming state is one counter per country."""
    ranking = store.table(COUNTRY_RANKING)
    ranking.create()

    def overwrite_ranking(totals: DataFrame, label: str) -> None:
        ranking.replace(
            rank_countries(totals).withColumn(
                "selected", F.col("country_rank") <= selected
            ),
            label=label,
        )

    country_counts = country_totals(listings, candidates)
    return StreamJob(
        COUNTRY_RANKING.name,
        country_counts,
        store,
        overwrite_ranking,
        mode="complete",
        state_partitions=1,
    )


def track_yearly_counts(
    listings: DataFrame, store: Store, instruments: DataFrame, years: YearRange
) -> StreamJob:
    """Maintain ``YEARLY_COUNTS``, counting each recording once per instrument, in its earliest release year.

    Each (recording, instrument) key has fixed-size state: the first batch in which each year appeared.
    From this, a batch derives both the previously counted year and the current earliest year.
    """
    counts = store.table(YEARLY_COUNTS)
    counts.create()
    first_batch_exprs = [
        f"min(if(release_year = {year}, batch, NULL))"
        for year in range(years.first, years.last + 1)
    ]

    def get_earliest_year(before_batch: Column) -> Column:
        position = F.array_position(
            F.transform("first_batches", lambda batch_id: batch_id < before_batch), True
        )
        return (F.nullifzero(position) + years.first - 1).cast("int")

    year_changes = (
        explode_valid_credits(listings, years, instruments)
        .select(*schemas.STAGING.key, "release_year", batch_number().alias("batch"))
        .groupBy(*schemas.STAGING.key)
        .agg(
            F.expr(f"array({', '.join(first_batch_exprs)}) AS first_batches"),
            F.max("batch").alias("batch"),
        )
        .select(
            "instrument_name",
            get_earliest_year(F.col("batch") + 1).alias("to_year"),
            get_earliest_year(F.col("batch")).alias("from_year"),
        )
    )

    def apply_year_changes(batch: DataFrame, label: str) -> None:
        deltas = batch.select(
            "instrument_name",
            F.stack(F.lit(2), "to_year", F.lit(1), "from_year", F.lit(-1)),
        )
        totals = (
            counts.read()
            .union(deltas)
            .groupBy("instrument", "release_year")
            .agg(F.sum("recordings").alias("recordings"))
        )
        counts.replace(totals.filter(F.col("recordings") > 0), label=label)

    return StreamJob(
        YEARLY_COUNTS.name,
        year_changes,
        store,
        apply_year_changes,
        mode="update",
        growing_state=True,
    )


def track_stratum_sample(
    listings: DataFrame,
    store: Store,
    candidates: DataFrame,
    instruments: DataFrame,
    years: YearRange,
    size: int,
) -> StreamJob:
    """Maintain ``STRATUM_SAMPLE`` as a bottom-k sample: the ``size`` recordings with the lowest hashes per stratum.

    The sample itself is the only state. Once a stratum is full, incoming rows that exceed its highest
    hash are filtered out before any shuffle, which soon eliminates nearly all input.
    """
    sample = store.table(STRATUM_SAMPLE)
    sample.create()
    key_columns = [*STRATUM, "recording_id"]
    key_hash = F.md5(F.concat_ws(":", *key_columns))

    def merge_into_sample(batch: DataFrame, label: str) -> None:
        existing = sample.read()
        thresholds = existing.filter(F.col("sample_pos") == size).select(
            *STRATUM, key_hash.alias("bar")
        )
        eligible = batch.join(thresholds, list(STRATUM), "left").filter(
            F.col("bar").isNull() | (key_hash <= F.col("bar"))
        )
        merged = (
            existing.select(*key_columns)
            .union(eligible.select(*key_columns))
            .distinct()
        )
        hashed = merged.withColumns(
            {"lot": key_hash, "lot_range": F.substring(key_hash, 1, _HASH_RANGE_DIGITS)}
        )
        offsets = range_offsets(hashed, STRATUM, "lot_range").filter(
            F.col("range_start") < size
        )
        ranked = with_position(
            hashed, offsets, STRATUM, "lot_range", ["lot", "recording_id"], "place"
        )
        sample.replace(
            ranked.filter(F.col("place") < size).withColumn(
                "sample_pos", F.col("place") + 1
            ),
            label=label,
        )

    hits = stratum_hits(
        with_staging_columns(listings, years).filter(is_valid()),
        candidates,
        instruments,
    )
    return StreamJob(
        STRATUM_SAMPLE.name, hits.select(*key_columns), store, merge_into_sample
    )
