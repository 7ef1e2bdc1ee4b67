"""Mix sources to target weights, in fixed-length blocks of words or token ids.

1. The documents of each source are concatenated in hash order and split into blocks.
2. Every slot of every output shard samples a source, so a shard's source counts are multinomial.
3. The n-th draw of a source reads the n-th block of a pseudorandom permutation, reshuffled each epoch.
4. Blocks are joined to their slots by index.

The first three steps use only sizes and indexes. Text is shuffled only when blocks or documents are requested.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from timbreline import schemas
from timbreline.functions.arrays import literal_struct_array, pushdown_barrier
from timbreline.llm.rows import (
    document_key,
    hash_range,
    deduplicate_by_key,
    unpack_rows,
    with_offset,
)
from timbreline.llm.text import words
from timbreline.operators.numbering import RangePartitioner
from timbreline.session import task_count
from timbreline.sources.lists import collect_list_entries, create_small_dataframe
from timbreline.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float]

_SHUFFLE_ROUNDS = 32

_QUOTA_SCHEMA = schemas.columns(
    source=schemas.TEXT,
    source_size=schemas.BIGINT,
    target=schemas.DOUBLE,
    goal=schemas.BIGINT,
)
_DRAW_RANGE_SCHEMA = schemas.columns(
    source_no=schemas.INT, ticket_to_draw=schemas.BIGINT
)
_LIMIT_SCHEMA = schemas.columns(draws=schemas.BIGINT, overruns_before=schemas.BIGINT)


@dataclass(frozen=True)
class MixSettings:
    """Size and layout settings for a mix.

    The mix contains ``total_share`` times the corpus word count, with each source capped at ``max_epochs`` epochs.
    """

    total_share: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.total_share < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(f"not a possible mix: {self}")


def compute_source_targets(
    sizes: Mapping[Source, int], weights: Weights, settings: MixSettings
) -> dict[Source, Fraction]:
    """Allocate the word budget by weight, redistributing what a source cannot supply among the others."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("source weights must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    words_left = Fraction(settings.total_share) * sum(sizes.values())
    weight_left = sum(active_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            words_left * active_weights[source] / weight_left,
            Fraction(settings.max_epochs * sizes[source]),
        )
        words_left = words_left - targets[source]
        weight_left = weight_left - active_weights[source]
    return targets


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of [0, size) seeded by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table and works for any size.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _div(dividend: Column | str, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _as_words(content: str, data_type: DataType) -> Column:
    """Split a text column into words, or pass an array column through. Null becomes an empty array."""
    return (
        F.coalesce(content, F.array())
        if isinstance(data_type, ArrayType)
        else words(content)
    )


@dataclass(frozen=True)
class _Quota:
    """The available and target word counts of one source."""

    source: Source
    size: int
    target: Fraction

    @property
    def goal(self) -> int:
        return round(self.target)

    def draws(self, block_words: int) -> int:
        epochs, remainder = divmod(self.goal, max(self.size, 1))
        return epochs * math.ceil(Fraction(self.size, block_words)) + math.ceil(
            Fraction(remainder, block_words)
        )


def _resolve_source_draws(slots: DataFrame, draw_ranges: Sequence[range]) -> DataFrame:
    """Map each slot's ``ticket``, an index into the concatenated draw ranges, to ``source_no`` and ``draw``."""
    non_empty = [
        (source_no, draws) for source_no, draws in enumerate(draw_ranges) if draws
    ]
    offsets = [0, *accumulate(len(draws) for _, draws in non_empty)][:-1]
    entries = [
        (source_no, draws.start - offset)
        for (source_no, draws), offset in zip(non_empty, offsets, strict=True)
    ]
    range_index = RangePartitioner(
        schemas.columns(ticket=schemas.BIGINT), [(offset,) for offset in offsets[1:]]
    ).number()
    assigned = slots.withColumn(
        "claim", F.get(literal_struct_array(entries, _DRAW_RANGE_SCHEMA), range_index)
    )
    return assigned.select(
        "place",
        "claim.source_no",
        (F.col("claim.ticket_to_draw") + F.col("ticket")).alias("draw"),
    )


def _draw_sources(
    spark: SparkSession, target_draws: Sequence[int], settings: MixSettings
) -> DataFrame:
    """Sample a source for every slot and return (place, source_no, draw), numbering each source's draws from 0.

    Independent sampling exceeds some sources' targets by about the square root of the target. The excess slots
    are reassigned to undersampled sources, so every total is exact and no source exceeds its epoch limit.
    """
    slot_count = sum(target_draws)
    num_partitions = task_count(spark)
    slots = spark.range(slot_count, numPartitions=num_partitions).toDF("place")
    sample_index = F.pmod(
        F.xxhash64(F.lit(settings.seed), "place"), F.lit(max(slot_count, 1))
    )
    sampled = _resolve_source_draws(
        slots.withColumn("ticket", sample_index),
        [range(count) for count in target_draws],
    )
    sampled = sampled.select(
        "place", "source_no", _div("place", settings.shard_blocks).alias("shard")
    )
    counts = dict(collect_list_entries(sampled.groupBy("source_no").count()))
    sampled = with_offset(
        sampled, ["source_no"], "shard", ["place"], F.lit(1), "draw"
    ).drop("shard")

    excess_offsets = [
        0,
        *accumulate(
            max(0, counts.get(source_no, 0) - limit)
            for source_no, limit in enumerate(target_draws)
        ),
    ]
    limit = literal_struct_array(
        zip(target_draws, excess_offsets, strict=False), _LIMIT_SCHEMA
    )[F.col("source_no")]
    sampled = sampled.withColumn("excess", F.col("draw") - limit.draws)
    excess_slots = sampled.filter("excess >= 0").select(
        "place", (limit.overruns_before + F.col("excess")).alias("ticket")
    )
    shortfalls = [
        range(counts.get(source_no, 0), count)
        for source_no, count in enumerate(target_draws)
    ]
    return (
        sampled.filter("excess < 0")
        .drop("excess")
        .unionByName(_resolve_source_draws(excess_slots, shortfalls))
    )


def _fill_slots(
    draws: DataFrame, quotas: DataFrame, settings: MixSettings
) -> DataFrame:
    """Assign a block to each draw. A source's partial block ends each epoch; its last draw is truncated to ``goal``."""
    size = F.col("source_size")
    block_size = settings.block_words
    num_blocks = _div(size + block_size - 1, block_size)
    num_full_blocks = _div(size, block_size)
    epoch = _div("draw", num_blocks)
    draw_in_epoch = F.col("draw") % num_blocks
    permuted_index = permute_index(
        draw_in_epoch,
        num_full_blocks,
        F.xxhash64(F.lit(settings.seed), "source", epoch),
    )
    return draws.join(quotas, "source_no").select(
        _div("place", settings.shard_blocks).alias("shard"),
        (F.col("place") % settings.shard_blocks).alias("slot"),
        "source_no",
        "source",
        F.when(draw_in_epoch < num_full_blocks, permuted_index)
        .otherwise(draw_in_epoch)
        .alias("block"),
        F.least(
            F.lit(block_size),
            F.least(size, F.col("goal") - epoch * size) - draw_in_epoch * block_size,
        ).alias("n_words"),
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix.

    ``slots`` has a row (shard, slot, source_no, source, block, n_words) per output block, ``layout`` has each
    document's word ``offset`` within its source, and ``quotas`` has a row per source.
    """

    docs: DataFrame
    content: str
    recipe: MixSettings
    quotas: DataFrame
    layout: DataFrame
    slots: DataFrame

    def _segments(self, layout: DataFrame) -> DataFrame:
        """Explode each document into one row per block it spans, with its word range [start, end) in that block."""
        block_size = self.recipe.block_words
        doc_start = F.col("offset")
        doc_end = F.col("offset") + F.col("size")
        block_index = F.explode(
            F.sequence(_div(doc_start, block_size), _div(doc_end - 1, block_size))
        )
        block_start = F.col("block") * block_size
        bounds = {
            "start": F.greatest(doc_start - block_start, F.lit(0)),
            "end": F.least(doc_end - block_start, F.lit(block_size)),
        }
        return (
            layout.filter("size > 0")
            .withColumn("block", block_index)
            .withColumns(bounds)
        )

    def usage(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source) per document; ``taken`` includes repeats."""
        words_used = F.when(
            F.col("n_words") > F.col("start"),
            F.least("end", "n_words") - F.col("start"),
        ).otherwise(0)
        doc_usage = (
            self._segments(self.layout)
            .join(
                self.slots.select("source_no", "block", "n_words"),
                ["source_no", "block"],
                "left",
            )
            .groupBy(*self.layout.columns)
            .agg(F.sum(words_used).alias("taken"))
        )
        empty_docs = self.layout.filter("size = 0").withColumn("taken", F.lit(0))
        all_usage = doc_usage.unionByName(empty_docs).join(self.quotas, "source_no")
        return all_usage.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the mix as (shard, slot, source, words). Only a block ending an epoch or a source's quota can be partial."""
        texts = self.docs.select("doc_id", F.col(self.content).alias("text"), "source")
        doc_words = pushdown_barrier(
            _as_words("row.text", texts.schema["text"].dataType)
        )
        tokenized = (
            deduplicate_by_key(texts, document_key("source"))
            .join(self.layout, "key")
            .withColumn("words", doc_words)
        )
        offset_in_doc = (
            F.col("block") * self.recipe.block_words + F.col("start") - F.col("offset")
        )
        segment_words = F.slice(
            "words",
            (offset_in_doc + 1).cast("int"),
            (F.col("end") - F.col("start")).cast("int"),
        )
        packed_blocks = (
            self._segments(tokenized)
            .withColumn("piece", segment_words)
            .groupBy("source_no", "block")
            .agg(
                F.flatten(
                    F.sort_array(F.collect_list(F.struct("start", "piece"))).piece
                ).alias("words")
            )
        )
        slot_words = F.slice("words", 1, F.col("n_words").cast("int")).alias("words")
        return self.slots.join(packed_blocks, ["source_no", "block"]).select(
            "shard", "slot", "source", slot_words
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents, with one copy for every slot that contains the document's middle word."""
        midpoint = F.col("offset") + _div("size", 2)
        block_size = self.recipe.block_words
        midpoints = self.layout.filter("size > 0").withColumns(
            {"block": _div(midpoint, block_size), "word": midpoint % block_size}
        )
        sampled_keys = (
            midpoints.join(self.slots, ["source_no", "block"])
            .filter("word < n_words")
            .select("key")
        )
        return unpack_rows(
            deduplicate_by_key(
                self.docs, document_key("source", content=self.content)
            ).join(sampled_keys, "key")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    settings: MixSettings,
    content: str = "text",
) -> MixPlan:
    """Plan a mix of (doc_id, text, source) in which every source supplies its target, rounded to whole words.

    ``weights`` may be a callable that receives the distinct sources, sorted by code point with null last. Null
    is a valid source, and sources without a weight are excluded. Sources are collected as a configuration list,
    so more than 50,000 are rejected. Null or blank texts have no words and are never sampled, long texts
    span multiple blocks, duplicate rows each count, and empty input gives an empty mix. The result is
    deterministic regardless of input partitioning.

    ``content`` may name an array column, such as token ids, instead of the text. Its elements are treated as words.
    """
    spark = docs.sparkSession
    key = document_key("source", content=content)
    size = F.size(_as_words(content, docs.select(content).schema[0].dataType)).cast(
        "long"
    )
    doc_sizes = materialize(
        docs.select(key.alias("key"), size.alias("size")), "document-sizes"
    )
    source_sizes = dict(
        collect_list_entries(doc_sizes.groupBy("key.source").sum("size"))
    )
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = compute_source_targets(
        source_sizes, weights(sources) if callable(weights) else weights, settings
    )
    source_quotas = [
        _Quota(source, source_sizes[source], targets[source]) for source in sources
    ]

    quota_rows = [
        (quota.source, quota.size, float(quota.target), quota.goal, i)
        for i, quota in enumerate(source_quotas)
    ]
    quotas = F.broadcast(
        create_small_dataframe(
            spark, quota_rows, schemas.columns(_QUOTA_SCHEMA, source_no=schemas.INT)
        )
    )
    with_quotas = doc_sizes.join(
        quotas, F.col("key.source").eqNullSafe(F.col("source"))
    )
    sort_hash = F.xxhash64(F.lit(settings.seed), "key")
    bucketed = with_quotas.select(
        "key",
        "size",
        "source_no",
        sort_hash.alias("turn"),
        hash_range(spark, sort_hash).alias("range"),
    )
    layout = with_offset(
        bucketed, ["source_no"], "range", ["turn", "key"], F.col("size"), "offset"
    )

    draws = _draw_sources(
        spark, [quota.draws(settings.block_words) for quota in source_quotas], settings
    )
    slots = materialize(_fill_slots(draws, quotas, settings), "mix-slots")
    return MixPlan(
        docs,
        content,
        settings,
        quotas,
        materialize(layout.drop("turn", "range"), "mix-layout"),
        slots,
    )
