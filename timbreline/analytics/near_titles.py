"""Near-duplicate title detection per artist, using MinHash LSH followed by exact verification.

Two titles are compared only if all hashes in at least one band match (Leskovec et al., "Mining of
Massive Datasets", ch. 3). All titles use the same bands (by default 22, with five hashes each), so whether
a pair is found depends only on its two titles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbreline.functions.arrays import pushdown_barrier
from timbreline.functions.text import clean_title, trigrams
from timbreline.session import task_count
from timbreline.sources.scratch import materialize

# Approximate number of titles per tile side. A bucket's comparisons are tiled to spread them across tasks.
TILE_TITLES = 256


def _band_keys(
    gram_hashes: Column, hashes_per_band: int, threshold: float, miss_rate: float
) -> Column:
    """Return one key per LSH band, using enough bands to limit false negatives at the threshold to ``miss_rate``."""
    num_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-(min(threshold, 0.999) ** hashes_per_band))
    )
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (num_bands, hashes_per_band), dtype=np.uint64
    ) | np.uint64(1)

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(grams: pa.Array) -> pa.Array:
        values = grams.flatten().to_numpy().view(np.uint64)
        starts = grams.offsets.to_numpy()[:-1]
        keys = [
            sum(np.minimum.reduceat(values * multiplier, starts) for multiplier in band)
            for band in multipliers
        ]
        offsets = num_bands * np.arange(len(grams) + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.column_stack(keys).ravel().view(np.int64)
        )

    return compute_band_keys(gram_hashes)


def _generate_candidate_pairs(
    bucketed_titles: DataFrame, tile_titles: int, num_partitions: int
) -> DataFrame:
    """Return distinct (no_a, no_b) pairs of titles that share a bucket. Large buckets are tiled, never truncated."""
    num_stripes = F.col("stripes")
    stripe = F.col("stripe")
    # Each title is in one bucket per band, so no single bucket holds a large fraction of these rows.
    collisions = materialize(
        bucketed_titles.withColumn(
            "count", F.count("*").over(Window.partitionBy("bucket"))
        )
        .filter(F.col("count") > 1)
        .select(
            "bucket", "title_no", F.ceil(F.col("count") / tile_titles).alias("stripes")
        )
        .withColumn("stripe", F.pmod(F.xxhash64("title_no"), num_stripes)),
        "buckets",
    )
    join_keys = ["bucket", "tile_row", "tile_column"]
    left = collisions.select(
        "bucket",
        stripe.alias("tile_row"),
        F.explode(F.sequence(stripe, num_stripes - 1)).alias("tile_column"),
        F.col("title_no").alias("left"),
    )
    right = collisions.select(
        "bucket",
        F.explode(F.sequence(F.lit(0), stripe)).alias("tile_row"),
        stripe.alias("tile_column"),
        F.col("title_no").alias("right"),
    )
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .filter(
            (F.col("tile_row") < F.col("tile_column"))
            | (F.col("left") < F.col("right"))
        )
        .select(
            F.least("left", "right").alias("no_a"),
            F.greatest("left", "right").alias("no_b"),
        )
        .distinct()
    )


def similar_titles(
    corpus: DataFrame,
    threshold: float = 0.7,
    miss_rate: float = 0.02,
    hashes_per_band: int = 5,
    tile_titles: int = TILE_TITLES,
) -> DataFrame:
    """Find pairs of cleaned titles by the same artist with a trigram Jaccard index of at least ``threshold``.

    Increasing ``hashes_per_band`` reduces chance collisions but requires more bands for the same ``miss_rate``.
    """
    distinct_titles = (
        corpus.select("artist_id", clean_title("title").alias("title"))
        .filter(F.col("artist_id").isNotNull() & (F.length("title") >= 3))
        .distinct()
    )
    title = F.col("title")
    titles = materialize(
        distinct_titles.withColumn("title_no", F.monotonically_increasing_id()),
        "titles",
    )
    # Hashing and comparison are CPU-heavy for the data size, so fix the partition count to prevent coalescing.
    num_partitions = task_count(corpus.sparkSession)
    band_keys = _band_keys(
        F.transform(trigrams(title), lambda gram: F.xxhash64(gram)),
        hashes_per_band,
        threshold,
        miss_rate,
    )
    bucketed_titles = (
        titles.repartition(num_partitions, "title_no")
        .withColumn("key", F.explode_outer(band_keys))
        .select(F.xxhash64("artist_id", "key").alias("bucket"), "title_no")
    )
    left_titles = titles.select(
        F.col("title_no").alias("no_a"), "artist_id", title.alias("first")
    )
    right_titles = titles.select(
        F.col("title_no").alias("no_b"), "artist_id", title.alias("second")
    )
    intersection_size = F.col("shared")
    similarity = intersection_size / (
        F.size("first_grams") + F.size("second_grams") - intersection_size
    )
    return (
        _generate_candidate_pairs(bucketed_titles, tile_titles, num_partitions)
        .join(left_titles, "no_a")
        .join(right_titles, ["no_b", "artist_id"])
        .withColumns(
            {"first_grams": trigrams("first"), "second_grams": trigrams("second")}
        )
        .withColumn(
            "shared",
            pushdown_barrier(F.size(F.array_intersect("first_grams", "second_grams"))),
        )
        .filter(similarity >= threshold)
        .select(
            "artist_id",
            F.least("first", "second").alias("title_a"),
            F.greatest("first", "second").alias("title_b"),
            similarity.alias("similarity"),
        )
    )
