"""Weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each key is assigned to the shard with the highest score. A score depends only on the key, the shard
number and the shard weight. So adding a shard or increasing its weight moves records only into that
shard, and removing a shard reassigns only its own records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbreline import schemas
from timbreline.functions.arrays import literal_struct_array
from timbreline.llm.rows import (
    hash_range,
    pack_rows,
    row_hash,
    unpack_rows,
    with_offset,
)
from timbreline.llm.text import let

_SHARD_SCHEMA = schemas.columns(number=schemas.INT, weight=schemas.DOUBLE)

_RANDOM_BITS = 52


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Return a key's shard as an index into ``weights``. Keys are distributed in proportion to the weights.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so widening
    an integer column does not change assignments. Null is treated like any other key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("shard weights must be finite, not negative and not all zero")
    shards = literal_struct_array(
        [(number, float(weight)) for number, weight in enumerate(weights) if weight],
        _SHARD_SCHEMA,
    )

    def score_shard(key_hash: Column, shard: Column) -> Column:
        random_bits = F.shiftrightunsigned(
            F.xxhash64(key_hash, shard.number), 64 - _RANDOM_BITS
        )
        uniform = (random_bits + 0.5) / (1 << _RANDOM_BITS)
        return F.struct(
            (-shard.weight / F.log(uniform)).alias("bid"), shard.number.alias("number")
        )

    def select_shard(key_hash: Column) -> Column:
        return F.array_max(
            F.transform(shards, lambda shard: score_shard(key_hash, shard))
        ).number

    return let(F.xxhash64(key.cast("string")), select_shard)


def assign_shards(
    df: DataFrame, weights: Sequence[float], key_col: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a consecutive zero-based index within the shard.

    Slots are ordered by a hash of the whole record. This shuffles each shard deterministically and
    distributes the numbering across all tasks even with skewed keys. Records with equal or null keys share
    a shard, duplicate records get adjacent slots, and empty input produces empty output.
    """
    sharded = pack_rows(df, shard=shard_of(F.col(key_col), weights), turn=row_hash(df))
    sharded = sharded.withColumn("range", hash_range(df.sparkSession, "turn"))
    return unpack_rows(
        with_offset(sharded, ["shard"], "range", ["turn"], F.lit(1), "slot"),
        "shard",
        "slot",
    )
