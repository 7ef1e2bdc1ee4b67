"""Graph algorithms implemented as iterative joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timbreline.session import task_count
from timbreline.sources.scratch import checkpoint, checkpoint_with_metrics

_CHECKPOINT_INTERVAL = 5

# Enough salt buckets that the edges of a typical node rarely collide.
_MIN_SALT_BUCKETS = 128


def _with_min_neighbour(edges: DataFrame, salt_col: str) -> DataFrame:
    """Add a minimum neighbour (``least``) to each (node, other) edge, salting to avoid skew on high-degree nodes.

    A node's edges, distinguished by ``salt_col``, are hashed into at least one bucket per task. The first
    edge in each bucket gets the node's overall minimum neighbour, and the rest get their bucket's minimum.
    """
    num_buckets = max(task_count(edges.sparkSession), _MIN_SALT_BUCKETS)
    bucket_window = Window.partitionBy("node", "bundle")
    ordered_window = bucket_window.orderBy("other")
    return (
        edges.select(
            "node",
            "other",
            F.pmod(F.hash(salt_col), F.lit(num_buckets)).alias("bundle"),
        )
        .withColumns(
            {
                "least": F.first("other").over(ordered_window),
                "turn": F.row_number().over(ordered_window),
            }
        )
        .withColumn("bundle", F.when(F.col("turn") > 1, F.col("bundle")))
        .select("node", "other", F.min("least").over(bucket_window).alias("least"))
    )


def _build_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each distinct non-loop edge in both directions, with a minimum neighbour (``least``) of its source."""
    src, dst = edges.columns
    directed_edges = edges.select(
        F.stack(F.lit(2), src, dst, dst, src).alias("node", "other")
    )
    return _with_min_neighbour(
        directed_edges.filter("node <> other").distinct(), "other"
    )


def _contract(neighbourhoods: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step."""
    neighbour = F.col("other")
    min_neighbour = F.col("least")
    # Large-star: connect each node's larger neighbours to the smaller of the node and its minimum neighbour.
    large_star = neighbourhoods.filter("other > node").select(
        "other", F.least("least", "node"), "node"
    )
    # Small-star: connect each node and its other parents to its minimum parent.
    parents = _with_min_neighbour(large_star.toDF("node", "other", "giver"), "giver")
    return parents.select(
        F.when(neighbour == min_neighbour, F.col("node"))
        .otherwise(neighbour)
        .alias("node"),
        min_neighbour,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column edge list. A component's id is its minimum node, which gets no row.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). Long chains collapse in few iterations, the edge count never grows, and the edges of a
    high-degree node stay distributed across tasks. It converges when every component is a star: a node
    with a smaller neighbour has no other neighbours.
    """
    unconverged_count = F.count_if(F.col("least") < F.least("node", "other"))
    while True:
        neighbourhoods, metrics = checkpoint_with_metrics(
            _build_neighbourhoods(edges), unsettled=unconverged_count
        )
        if not metrics["unsettled"]:
            return neighbourhoods.filter("least < node").select(
                "node", F.col("least").alias("component")
            )
        edges = _contract(neighbourhoods)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank for an undirected graph (node_a, node_b, weight), as (node, degree, strength, score)."""
    arcs = edges.select(
        F.stack(F.lit(2), "node_a", "node_b", "node_b", "node_a").alias(
            "node", "target"
        ),
        "weight",
    )
    arcs = checkpoint(arcs)
    # Arcs are symmetric, so grouping by target gives the same degree and strength as grouping by source.
    degree_aggs = F.count("*").alias("degree"), F.sum("weight").alias("strength")
    scores = checkpoint(arcs.groupBy("node").agg(*degree_aggs))
    uniform_score = 1 / max(scores.count(), 1)
    scores = scores.withColumn("score", F.lit(uniform_score))
    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("strength"))
    new_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "score"
    )
    for iteration in range(1, iterations + 1):
        scores = (
            arcs.join(scores, "node")
            .groupBy(F.col("target").alias("node"))
            .agg(*degree_aggs, new_score)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores = checkpoint(scores)
    return scores
