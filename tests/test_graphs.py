import random

import pytest

from tests.rows import make_df, make_listing
from timbreline import schemas
from timbreline.analytics.lineups import cover_instruments
from timbreline.analytics.quality import duplicate_recording_groups
from timbreline.operators.graphs import (
    _build_neighbourhoods,
    connected_components,
    page_rank,
)
from timbreline.sources.lists import create_small_dataframe
from timbreline.sources.scratch import checkpoint


def test_connected_components_on_long_chain_and_large_star(strained_spark):
    chain = random.Random(1).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
    ]
    edges_df = create_small_dataframe(
        strained_spark, edges, schemas.columns(a=schemas.BIGINT, b=schemas.BIGINT)
    )
    expected = {
        **dict.fromkeys(range(1, 120), 0),
        **dict.fromkeys([*range(1001, 1400), 5000], 1000),
    }
    assert dict(connected_components(edges_df).collect()) == expected


def test_connected_components_on_hubs_with_shared_neighbours(spark):
    rng = random.Random(3)
    edges = [
        (hub, leaf) for hub in (0, 700, 1999) for leaf in rng.sample(range(2000), 300)
    ]
    edges += [(rng.randrange(2000), rng.randrange(2000)) for _ in range(500)]
    labels = list(range(2000))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    edges_df = create_small_dataframe(
        spark,
        [*edges, *edges, (None, 3)],
        schemas.columns(a=schemas.BIGINT, b=schemas.BIGINT),
    )
    expected = [
        (node, component) for node, component in enumerate(labels) if component < node
    ]
    assert sorted(connected_components(edges_df).collect()) == expected


def test_hub_edges_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    neighbourhoods_df = checkpoint(
        _build_neighbourhoods(session.range(1, 8001).selectExpr("0L AS hub", "id"))
    )
    assert (
        max(map(len, neighbourhoods_df.filter("node = 0").rdd.glom().collect()))
        < 8000 / 3
    )


def test_duplicates_are_grouped_transitively_by_id_and_title(spark):
    rows = [
        make_listing(5, "a", title="One", artist=1),
        make_listing(4, "b", title=" ONE ", artist=1),
        make_listing(3, "b", title="Two", artist=2),
        make_listing(9, "c", title="two", artist=2),
        make_listing(1, "", title="One", artist=None),
        make_listing(2, "", title="One", artist=None),
        make_listing(6, None, title=" ", artist=1),
        make_listing(7, None, title=" ", artist=1),
    ]
    groups = {
        row[0]: row[1:]
        for row in duplicate_recording_groups(
            make_df(spark, schemas.CORPUS, rows)
        ).collect()
    }
    assert groups == {
        **dict.fromkeys([5, 4, 3, 9], (3, 4)),
        **{rank: (rank, 1) for rank in (1, 2, 6, 7)},
    }


def test_page_rank_on_path_graph(spark):
    edges_df = spark.sql("VALUES ('a', 'b', 3), ('b', 'c', 1)").toDF(
        "node_a", "node_b", "weight"
    )
    scores = {
        row.node: row.score
        for row in page_rank(edges_df, iterations=1, damping=0.85).collect()
    }
    assert scores == pytest.approx(
        {"a": 0.05 + 0.85 / 4, "b": 0.05 + 0.85 * 2 / 3, "c": 0.05 + 0.85 / 12}
    )


@pytest.mark.parametrize("shortlist", [2, 18])
def test_cover_instruments_matches_greedy_set_cover(spark, shortlist):
    rng, names = random.Random(2), list("abcdefghij")
    lineups = [rng.sample([*names, "unlisted"], rng.randint(1, 3)) for _ in range(60)]
    corpus = make_df(
        spark,
        schemas.CORPUS,
        [make_listing(rank, instruments=lineup) for rank, lineup in enumerate(lineups)],
    )
    catalog = make_df(
        spark, schemas.CATALOG, [(rank, "id", name) for rank, name in enumerate(names)]
    )
    expected = []
    while (
        best := min(
            (-sum(name in lineup for lineup in lineups), name) for name in names
        )
    )[0]:
        expected.append((best[1], -best[0]))
        lineups = [lineup for lineup in lineups if best[1] not in lineup]
    selected = sorted(cover_instruments(corpus, catalog, 30, shortlist).collect())
    assert [(row.instrument_name, row.new_rows) for row in selected] == expected
