from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_edge_case_documents, generate_text, split_words, table
from tests.rows import to_multiset, count_shuffles_above_scans
from timbreline.llm.defaults import source_weights
from timbreline.llm.mixing import (
    MixSettings,
    mix_sources,
    permute_index,
    compute_source_targets,
)

MIX_SETTINGS = MixSettings(
    total_share=1.5, max_epochs=2, block_words=32, shard_blocks=400
)
ROWS = [
    (doc_id, generate_text(doc_id, 20 + 7 * doc_id), "bbcd"[doc_id % 4])
    for doc_id in range(120)
] + make_edge_case_documents()


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(table(spark, ROWS), source_weights, MIX_SETTINGS)


def test_targets_are_redistributed_until_no_source_exceeds_max_epochs():
    sizes = {"a": 10, "b": 1000, "c": 400, "d": 90}
    weights = {"a": 3, "b": 1, "c": 2, "absent": 5}
    assert compute_source_targets(sizes, weights, MIX_SETTINGS) == {
        "a": 20,
        "b": 1430,
        "c": 800,
        "d": 0,
    }
    assert compute_source_targets(
        {"a": 5, None: 5}, {"a": 1, None: 1}, MIX_SETTINGS
    ) == dict.fromkeys(("a", None), Fraction(15, 2))


def test_permute_index_is_bijective_and_key_dependent(spark):
    indices_df = spark.range(1, 70).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1)).alias("index")
    )
    rows = indices_df.select(
        "*", *[permute_index(F.col("index"), F.col("id"), F.lit(key)) for key in (1, 2)]
    ).collect()
    assert {(size, permuted) for size, _, permuted, _ in rows} == {
        (size, index) for size, index, _, _ in rows
    }
    assert (
        sum(
            permuted_1 in (permuted_2, index)
            for _, index, permuted_1, permuted_2 in rows
        )
        < len(rows) / 10
    )


def test_sampling_meets_source_targets_within_epoch_bounds(mix):
    usage = mix.usage().collect()
    source_sizes = Counter()
    sampled_counts = Counter()
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in usage
    ) == to_multiset(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in ROWS
    )
    for row in usage:
        source_sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = compute_source_targets(
        source_sizes,
        dict(zip(["Z", "a", "b", "c", "d", "é", None], [3, 1, 2] * 3)),
        MIX_SETTINGS,
    )
    assert dict(sampled_counts) == {
        source: round(target) for source, target in targets.items()
    }
    for row in usage:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            float(targets[row.source]),
        )
        assert row.size * (row.target // row.source_size) <= row.taken <= 2 * row.size


def test_block_contents_match_reported_usage(spark):
    rows = [
        (
            size,
            " ".join(f"{size}:{position}" for position in range(size)),
            "aab"[size % 3],
        )
        for size in range(90)
    ]
    small_mix = mix_sources(
        table(spark, rows),
        {"a": 1, "b": 1},
        MixSettings(1.1, 2, block_words=16, shard_blocks=50),
    )
    blocks = small_mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == +Counter({row.doc_id: row.taken for row in small_mix.usage().collect()})
    assert max(word_counts.values()) == 2
    assert sorted(block.shard * 50 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 3


def test_packs_token_ids_without_text_column(spark):
    schema = pa.schema(
        {"doc_id": pa.int64(), "ids": pa.list_(pa.int32()), "source": pa.string()}
    )
    rows = [
        (size, list(range(100 * size, 101 * size)), "ab"[size % 2])
        for size in range(40)
    ] + [(40, None, None)]
    two_epoch_mix = mix_sources(
        table(spark, rows, schema),
        {"a": 1, "b": 1},
        MixSettings(2, 2, block_words=16),
        content="ids",
    )
    blocks = [block.words for block in two_epoch_mix.blocks().collect()]
    assert Counter(token for block in blocks for token in block) == {
        token: 2 for row in rows for token in row[1] or ()
    }
    assert sum(len(block) != 16 for block in blocks) == 2
    assert to_multiset(two_epoch_mix.documents().select("doc_id")) == {
        (size,): 2 for size in range(1, 40)
    }


def test_source_counts_per_shard_have_multinomial_variance(mix):
    slots = mix.slots.collect()
    share = sum(slot.source == "b" for slot in slots) / len(slots)
    num_shards = len(slots) // MIX_SETTINGS.shard_blocks - 1
    counts = Counter(slot.shard for slot in slots if slot.source == "b")
    chi_squared = sum(
        (counts[shard] - share * 400) ** 2 / (400 * share * (1 - share))
        for shard in range(num_shards)
    )
    assert num_shards / 5 < chi_squared < 3 * num_shards


def test_mix_is_independent_of_input_order_and_partitioning(mix, strained_spark):
    repartitioned_mix = mix_sources(
        table(strained_spark, ROWS[::-1]).repartition(5), source_weights, MIX_SETTINGS
    )
    assert to_multiset(repartitioned_mix.usage()) == to_multiset(
        mix.usage()
    ) and to_multiset(repartitioned_mix.slots) == to_multiset(mix.slots)
    # The repartition above accounts for one shuffle; mixing adds only one more.
    assert count_shuffles_above_scans(
        repartitioned_mix.documents(), "timbreline-texts"
    ) == [2]


def test_document_copy_counts_match_sampled_word_counts(mix):
    mixed_df = mix.documents()
    copy_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert (
        mixed_df.columns == mix.docs.columns
        and copy_counts[905] == 4
        and not copy_counts[901]
    )
    for row in mix.usage().filter("doc_id BETWEEN 0 AND 900").collect():
        assert (
            row.taken // row.size
            <= copy_counts[row.doc_id]
            <= -(-row.taken // row.size)
        )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    empty_mix = mix_sources(table(spark, rows), source_weights, MIX_SETTINGS)
    assert empty_mix.blocks().isEmpty() and to_multiset(
        empty_mix.usage()
    ) == to_multiset([(1, 0, 0, 0.0, 0, None)] * len(rows))
