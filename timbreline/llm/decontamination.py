"""Detect benchmark contamination in training texts using spaced seeds (Ma, Tromp and Li, 2002).

A seed is a hash of the words selected by a mask, so it tolerates substitutions at the positions the mask
skips. Documents and benchmark items are joined on their seeds, and each candidate match is verified
against the surrounding words.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbreline.llm.rows import document_key, pack_rows, unpack_rows, exclude_documents
from timbreline.llm.text import extract_words, let, total
from timbreline.sources.scratch import materialize_for_join

# Maximum number of 64-bit rows in the bitmap filter, regardless of benchmark size.
_FILTER_ROWS = 1 << 20


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for finding overlaps of ``window`` aligned words with at most ``substitutions`` mismatches.

    In a mask, 1 marks a position that is hashed. The masks must be lossless: for any set of substituted
    positions, at least one mask must fit in the window without hashing any of them.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1011111", "1110001101")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substituted}"
                )

    @property
    def shortest(self) -> int:
        """The minimum number of words needed to produce a seed."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """The maximum number of words by which an overlap can start before its seed."""
        return self.window - self.shortest

    def of(self, df: DataFrame, id_col: Column) -> DataFrame:
        """Return an (owner, words, at, seed) row for each mask at each word position in ``text`` where it fits."""
        words, position = F.col("words"), F.col("at")

        def compute_seed(mask_index: int, mask: str) -> Column:
            selected_words = [
                words[position + offset]
                for offset, bit in enumerate(mask)
                if bit == "1"
            ]
            return F.when(
                position + len(mask) <= F.size(words),
                F.xxhash64(F.lit(mask_index), *selected_words),
            )

        # Use a generator (inline) so that both columns are evaluated once per text rather than once per seed.
        words_df = df.select(
            F.inline(
                F.array(
                    F.struct(
                        id_col.alias("owner"), extract_words("text").alias("words")
                    )
                )
            )
        )
        positions = F.when(
            F.size(words) >= self.shortest,
            F.sequence(F.lit(0), F.size(words) - self.shortest),
        )
        seeds = F.array(
            *[
                compute_seed(mask_index, mask)
                for mask_index, mask in enumerate(self.masks)
            ]
        )
        return (
            words_df.withColumn("at", F.explode(positions))
            .withColumn("seed", F.explode(seeds))
            .filter("seed IS NOT NULL")
        )

    def context(self) -> Column:
        """For a row from ``of``, return the words of all windows that can contain its seed, null-padded outside the text."""
        return F.array(
            *[
                F.get("words", F.col("at") + offset)
                for offset in range(-self.lead, self.window)
            ]
        )

    def verified_span(self) -> Column:
        """Return the first and last word positions of the overlaps around a candidate match, or null if there are none."""
        length = F.least("item_words", F.lit(self.window))
        max_mismatches = F.when(length == self.window, self.substitutions).otherwise(0)
        mismatches = F.zip_with(
            "context",
            "item_context",
            lambda doc_word, item_word: (doc_word != item_word).cast("int"),
        )

        def find_matching_shifts(mismatch_flags: Column) -> Column:
            shifts = F.sequence(F.lit(0), F.lit(self.lead))
            return F.filter(
                shifts,
                lambda shift: total(F.slice(mismatch_flags, shift + 1, length))
                <= max_mismatches,
            )

        def build_span(shifts: Column) -> Column:
            first, last = (
                F.col("at") - self.lead + agg_fn(shifts)
                for agg_fn in (F.array_min, F.array_max)
            )
            return F.when(
                F.size(shifts) > 0,
                F.struct(first.alias("first"), (last + length - 1).alias("last")),
            )

        return let(let(mismatches, find_matching_shifts), build_span)


def _prefilter_seeds(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Drop nearly all seeds absent from the benchmark before the shuffle, using a broadcast bitmap of bounded size."""
    row = F.col("seed").bitwiseAND(_FILTER_ROWS - 1)
    bit = F.shiftrightunsigned("seed", 58).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap_df = item_seeds.groupBy(row.alias("filter_row")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_set = (row == F.col("filter_row")) & (F.getbit("bits", bit) == 1)
    return doc_seeds.join(F.broadcast(bitmap_df), is_set, "left_semi")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return (key, overlap_words, first_item) for each document that overlaps the benchmark."""
    item_words = F.least(F.size("words"), F.lit(seeds.window)).alias("item_words")
    # Deduplicate passages shared by multiple benchmark items to avoid join fan-out.
    item_seeds = (
        seeds.of(benchmark, F.col("item_id"))
        .groupBy("seed", seeds.context().alias("item_context"), item_words)
        .agg(F.min("owner").alias("item_id"))
    )
    item_seeds = materialize_for_join(item_seeds, "benchmark-seeds")
    doc_seeds = _prefilter_seeds(seeds.of(docs, document_key()), item_seeds)
    candidates = doc_seeds.select(
        "owner", "at", "seed", seeds.context().alias("context")
    ).join(item_seeds, "seed")
    verified = candidates.select(
        "owner",
        "item_id",
        F.explode(F.array_compact(F.array(seeds.verified_span()))).alias("span"),
    )
    overlap_positions = F.flatten(
        F.transform(
            F.collect_set("span"), lambda span: F.sequence(span.first, span.last)
        )
    )
    return verified.groupBy(F.col("owner").alias("key")).agg(
        F.size(F.array_distinct(overlap_positions)).cast("long").alias("overlap_words"),
        F.min("item_id").alias("first_item"),
    )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add a ``contaminated`` flag, an ``overlap_words`` count, and the lowest overlapping item id as ``first_item``.

    ``benchmark`` has columns (item_id, text). Matching ignores case and punctuation, and finds every overlap
    regardless of text length. Items shorter than the window must match exactly and in full; items shorter than
    every mask are ignored. Null and empty texts never match, on either side. Null ids and duplicate rows
    are handled like any other rows, and an empty benchmark flags no documents.
    """
    overlaps = materialize_for_join(
        _find_overlaps(docs, benchmark, seeds), "benchmark-overlaps"
    )
    marked = (
        pack_rows(docs, key=document_key())
        .join(overlaps, "key", "left")
        .fillna(0, ["overlap_words"])
    )
    marked = marked.withColumn("contaminated", F.col("overlap_words") > 0)
    return unpack_rows(marked, "contaminated", "overlap_words", "first_item")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents that ``mark_contamination`` would flag, leaving the columns unchanged."""
    return exclude_documents(docs, _find_overlaps(docs, benchmark, seeds))
