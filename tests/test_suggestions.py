"""Check that suggestions match brute-force scoring without evaluating every rule. All lineups are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.rows import make_df, make_listing
from timbreline import schemas
from timbreline.models import suggestions
from timbreline.sources.scratch import materialize


def _make_lineups_df(spark, lineups):
    corpus = make_df(
        spark,
        schemas.CORPUS,
        [make_listing(rank, "r", lineup) for rank, lineup in enumerate(lineups)],
    )
    return corpus.select("source_rank", F.col("instruments").alias("lineup"))


def _collect_suggestions(model, lineups, count):
    rows = model.suggest(
        _make_lineups_df(model.rules.sparkSession, lineups), count
    ).collect()
    rows.sort(key=lambda row: row.suggestion_rank)
    return [
        [row.instrument for row in rows if row.source_rank == rank]
        for rank in range(len(lineups))
    ]


def _reference_suggestions(model, lineups, count):
    shares = {row.instrument: row.share for row in model.popularity.collect()}
    gains = {(row.given, row.instrument): row.gain for row in model.rules.collect()}

    def get_top_suggestions(lineup):
        scores = {
            name: share + sum(gains.get((given, name), 0) for given in lineup)
            for name, share in shares.items()
        }
        return sorted(
            scores.keys() - set(lineup),
            key=lambda name: (-round(scores[name], 9), name),
        )[:count]

    return [get_top_suggestions(lineup) for lineup in lineups]


def _walk_plan(plan):
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(index))


def test_low_gain_rules_of_common_instrument_are_not_joined_to_every_lineup(
    spark, monkeypatch
):
    training = [["piano", f"guest {i}"] for i in range(1000)] * 2
    training += [["piano", f"partner {i}"] for i in range(8) for _ in range(100 + i)]
    model = suggestions.CreditRules.fit(
        _make_lineups_df(spark, training + [["organ"]] * 5000)
    )
    assert model.rules.filter("given = 'piano'").count() == 1008
    lineups = [["piano", f"guest {i}"] for i in range(200)]
    join_row_counts = []

    def materialize_spy(df, purpose):
        df.collect()
        joins = [
            node
            for node in _walk_plan(df._jdf.queryExecution().executedPlan())
            if "Join" in node.nodeName()
        ]
        join_row_counts.extend(
            join.metrics().apply("numOutputRows").value() for join in joins
        )
        return materialize(df, purpose)

    monkeypatch.setattr(suggestions, "materialize", materialize_spy)
    assert _collect_suggestions(model, lineups, 5) == _reference_suggestions(
        model, lineups, 5
    )
    assert len(lineups) < sum(join_row_counts) < 100 * len(lineups)


def test_combined_low_gain_rules_outrank_single_high_gain_rule(spark):
    lineup = [f"member {i}" for i in range(6)]
    training = [
        [member, f"friend {i} of {member}"] for member in lineup for i in range(20)
    ] * 60
    training += [[member, "zither"] for member in lineup] * 25
    training += [[f"solo {i}"] for i in range(60)] * 200
    model = suggestions.CreditRules.fit(_make_lineups_df(spark, training))
    assert (
        _collect_suggestions(model, [lineup], 1)
        == _reference_suggestions(model, [lineup], 1)
        == [["zither"]]
    )


@pytest.mark.parametrize("skew, count", [(0, 5), (1, 5), (1, 400)])
def test_suggestions_match_brute_force_scoring(strained_spark, skew, count):
    rng = random.Random(skew)
    names = [f"instrument {i}" for i in range(300)]
    weights = [(rank + 1) ** -skew for rank in range(len(names))]

    def sample_lineup(size):
        return sorted(set(rng.choices(names, weights, k=size)))

    model = suggestions.CreditRules.fit(
        _make_lineups_df(
            strained_spark, [sample_lineup(rng.randint(1, 9)) for _ in range(4000)]
        )
    )
    lineups = [
        sample_lineup(size) for size in (1, 2, 3, 6, 20, 100) for _ in range(15)
    ] + [[], ["unheard of"], names[2:], names]
    assert _collect_suggestions(model, lineups, count) == _reference_suggestions(
        model, lineups, count
    )
