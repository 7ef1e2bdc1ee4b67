import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_edge_case_documents, generate_text, table
from tests.rows import to_multiset
from timbreline.llm import defaults, queries
from timbreline.llm.sharding import assign_shards, shard_of

ROWS = (
    [(i % 200, generate_text(i, 5)) for i in range(300)]
    + [(7, "hot")] * 150
    + make_edge_case_documents()
)


def test_shard_sizes_follow_weights_and_rebalancing_moves_minimal_keys(spark):
    weight_configs = [1, 2, 1, 4], [1, 2, 1, 4, 2], [1, 0, 1, 4]
    assignments = (
        spark.range(20_000)
        .select(*[shard_of(F.col("id"), weights) for weights in weight_configs])
        .collect()
    )
    shard_sizes = Counter(before for before, _, _ in assignments)
    assert [shard_sizes[shard] for shard in range(4)] == pytest.approx(
        [2500, 5000, 2500, 10_000], rel=0.06
    )
    reassignments = [
        after_add for before, after_add, _ in assignments if after_add != before
    ]
    assert set(reassignments) == {4} and len(reassignments) == pytest.approx(
        4000, rel=0.06
    )
    assert all(
        (after_remove != before) == (before == 1)
        for before, _, after_remove in assignments
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark, strained_spark):
    docs = table(spark, ROWS)
    columns = ("doc_id", "text", "shard", "slot")
    sharded_df = assign_shards(docs, [1] * 5)
    assert sharded_df.columns == [
        name for name in docs.columns if name not in ("shard", "Slot")
    ] + ["shard", "slot"]
    rows = sharded_df.select(*columns).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(row[:2] for row in ROWS)
    shard_sizes = Counter(row.shard for row in rows)
    assert {row[2:] for row in rows} == {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert to_multiset(
        assign_shards(table(strained_spark, ROWS[::-1]).repartition(6), [1] * 5).select(
            *columns
        )
    ) == to_multiset(rows)


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_of(F.lit(1), weights)


def test_empty_input_produces_empty_output(spark):
    assert assign_shards(table(spark, []), [1, 1]).isEmpty()


def test_query_reports_sizes_and_checksums_and_reassigns_only_to_new_shard(data):
    assignments = queries.shard_assignment(data.spark, data.folder).collect()
    docs = defaults.table(data.spark, data.folder, "documents").collect()
    assert to_multiset(row[:4] for row in assignments) == to_multiset(
        (doc.doc_id, len(doc.text.encode()) + 1, zlib.crc32(doc.text.encode()), "key")
        for doc in docs
    )
    assert {row.shard for row in assignments} == set(range(16))
    assert {row.grown_shard for row in assignments if row.grown_shard != row.shard} == {
        16
    }
