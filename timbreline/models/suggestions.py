"""Suggest instrument credits that are likely missing from a recording."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbreline.models.holdout import is_held_out, eligible_listings
from timbreline.operators.cooccurrence import cooccurrence_counts
from timbreline.operators.groups import skew_safe_lookup
from timbreline.operators.numbering import number_sorted_rows
from timbreline.session import task_count
from timbreline.sources.scratch import materialize, materialize_for_join

# Standard deviations by which a pair count is shrunk towards the count expected from popularity alone.
_SHRINKAGE = 1.0

# Pseudo-count added to each instrument's co-occurrence total to down-weight rules with low support.
_PRIOR_COOCCURRENCES = 50

# Scores are rounded to this many decimals for ranking. Ties are broken by name.
_DECIMALS = 9

# Initial number of rules read per instrument, and its multiplier for line-ups that need more. Neither affects results.
_INITIAL_DEPTH = 16
_DEPTH_GROWTH_FACTOR = 8

# Target number of score terms (shares and gains) aggregated per task.
_TERMS_PER_TASK = 500_000


def _required_tasks(lineups: DataFrame, term_count: Column) -> int:
    """Return a task count that keeps task size bounded, given ``term_count`` score terms per line-up."""
    return max(
        task_count(lineups.sparkSession),
        (lineups.agg(F.sum(term_count)).first()[0] or 0) // _TERMS_PER_TASK + 1,
    )


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Instrument name arrays compress so well that Spark underestimates the table size."""
    return df.hint("merge")


def _score_instruments(terms: DataFrame, num_partitions: int) -> DataFrame:
    """Aggregate terms into a ``share``, total ``gain`` and ``score`` per line-up and instrument."""
    return (
        terms.repartition(num_partitions, "lineup_id")
        .groupBy("lineup_id", "instrument")
        .agg(
            F.max("share").alias("share"),
            F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gain"),
        )
        .withColumn("score", F.col("share") + F.col("gain"))
    )


@dataclass(frozen=True)
class CreditRules:
    """Association rule model that scores an instrument as its ``share`` of all credits plus a gain per given instrument.

    ``place`` is a 0-based rank: by descending share in ``popularity``, by descending gain per given instrument in ``rules``.
    """

    rules: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(cls, listings: DataFrame) -> CreditRules:
        """Fit the model on each listing's ``lineup``, dropping rules with no positive gain after shrinkage."""
        credit_counts = (
            listings.select(F.explode("lineup").alias("instrument"))
            .groupBy("instrument")
            .count()
        )
        ranked = number_sorted_rows(
            credit_counts.orderBy(F.desc("count"), "instrument"), "place"
        )
        share = F.col("count") / (ranked.agg(F.sum("count")).first()[0] or 1)
        popularity = materialize_for_join(
            ranked.select("instrument", "place", share.alias("share")), "popularity"
        )

        directed_pairs = F.stack(
            F.lit(2), "item_a", "item_b", "item_b", "item_a"
        ).alias("given", "instrument")
        total_cooccurrences = F.sum("together").over(Window.partitionBy("given"))
        expected_count = total_cooccurrences * F.col("share")
        excess_count = (
            F.col("together") - expected_count - _SHRINKAGE * F.sqrt(expected_count)
        )
        gain_rank = (
            F.row_number().over(
                Window.partitionBy("given").orderBy(F.desc("gain"), "instrument")
            )
            - 1
        )
        rules = (
            cooccurrence_counts(listings, F.col("lineup"))
            .select(directed_pairs, "together")
            .join(popularity, "instrument")
            .withColumn(
                "gain", excess_count / (total_cooccurrences + _PRIOR_COOCCURRENCES)
            )
            .filter(F.col("gain") > 0)
            .select("given", "instrument", "share", "gain", gain_rank.alias("place"))
        )
        return cls(materialize(rules, "rules"), popularity)

    def suggest(self, listings: DataFrame, top_k: int) -> DataFrame:
        """Return the ``top_k`` instruments not in each listing's ``lineup``, one row per suggestion."""
        lineups = (
            listings.select("lineup")
            .distinct()
            .withColumn("lineup_id", F.monotonically_increasing_id())
        )
        shortlists = self._shortlists(materialize(lineups, "lineups"), top_k)
        suggestions = materialize(self._best(shortlists, top_k), "suggestions")
        return (
            skew_safe_lookup(
                listings,
                _disable_broadcast(suggestions),
                ["lineup"],
                F.col("source_rank"),
            )
            .select(
                *listings.columns, F.posexplode("best").alias("place", "instrument")
            )
            .withColumn("suggestion_rank", F.col("place") + 1)
            .drop("place")
        )

    def _shortlists(self, lineups: DataFrame, top_k: int) -> DataFrame:
        """Build a candidate ``shortlist`` per line-up that is guaranteed to contain its ``top_k`` suggestions.

        Common instruments accumulate low-gain rules as the corpus grows. Rules are therefore read in
        descending gain order, and the depth is increased only for line-ups with an incomplete shortlist.
        """
        completed, depth = [], _INITIAL_DEPTH
        while not completed or not lineups.isEmpty():
            screened = materialize(self._screen(lineups, top_k, depth), "shortlists")
            completed.append(screened.filter("complete"))
            lineups = screened.filter(~F.col("complete")).select(*lineups.columns)
            depth = depth * _DEPTH_GROWTH_FACTOR
        return reduce(DataFrame.unionByName, completed)

    def _screen(self, lineups: DataFrame, top_k: int, depth: int) -> DataFrame:
        """Shortlist the instruments that could reach the ``top_k`` once rules beyond ``depth`` are applied.

        A shortlist is ``complete`` if those rules cannot move an unseen instrument into the ``top_k``. This
        always holds when no rules remain, since only the most popular instruments qualify without a rule.
        """
        num_partitions = _required_tasks(
            lineups, (F.size("lineup").cast("long") + 1) * (depth + 2) + top_k
        )
        terms = self._leading_terms(
            lineups.repartition(num_partitions, "lineup_id"), top_k, depth
        )
        is_sentinel = F.col("instrument").isNull()
        candidates = F.collect_list(
            F.when(~is_sentinel, F.struct("score", "instrument", "share"))
        )
        kth_score = F.coalesce(F.get("known", top_k - 1)["score"], F.lit(0.0))
        is_incomplete = (F.col("unread_gain") > 0) & (
            F.col("unread_share") >= F.col("bar")
        )
        return (
            _score_instruments(terms, num_partitions)
            .groupBy("lineup_id")
            .agg(
                F.sort_array(candidates, asc=False).alias("known"),
                F.max(F.when(is_sentinel, F.col("share"))).alias("unread_share"),
                F.max(F.when(is_sentinel, F.col("gain")).otherwise(0.0)).alias(
                    "unread_gain"
                ),
            )
            .withColumn("bar", kth_score - F.col("unread_gain") - 2 * 10.0**-_DECIMALS)
            .select(
                "lineup_id",
                F.filter(
                    "known", lambda candidate: candidate["score"] >= F.col("bar")
                ).alias("shortlist"),
                F.coalesce(~is_incomplete, F.lit(True)).alias("complete"),
            )
            .join(_disable_broadcast(lineups), "lineup_id")
        )

    def _leading_terms(self, lineups: DataFrame, top_k: int, depth: int) -> DataFrame:
        """Return score terms from each line-up instrument's top ``depth`` rules and the most popular instruments.

        The next entry of each list is kept as a sentinel with a null instrument: an upper bound on the unread entries.
        """

        def mask_instrument(cutoff: Column | int) -> Column:
            return F.when(F.col("place") < cutoff, F.col("instrument"))

        top_rules = self.rules.filter(F.col("place") <= depth).withColumn(
            "instrument", mask_instrument(depth)
        )
        top_rules = top_rules.withColumn(
            "share", F.when(F.col("instrument").isNotNull(), F.col("share"))
        )
        rule_terms = lineups.withColumn("given", F.explode("lineup")).join(
            materialize_for_join(top_rules, "rules"), "given"
        )
        max_rank = F.size("lineup") + top_k + depth
        ranks = lineups.withColumn("place", F.explode(F.sequence(F.lit(0), max_rank)))
        popularity_terms = ranks.join(self.popularity, "place").withColumn(
            "instrument", mask_instrument(max_rank)
        )
        return (
            rule_terms.unionByName(popularity_terms, allowMissingColumns=True)
            .filter(
                F.col("instrument").isNull()
                | ~F.array_contains("lineup", F.col("instrument"))
            )
            .select("lineup_id", "instrument", "share", "gain")
        )

    def _best(self, shortlists: DataFrame, top_k: int) -> DataFrame:
        """Rank each shortlist by share plus the gains of all matching rules, and return the ``top_k`` as ``best``."""
        num_partitions = _required_tasks(
            shortlists, F.size("lineup").cast("long") * F.size("shortlist")
        )
        terms = (
            shortlists.select("lineup_id", "lineup", F.inline("shortlist"))
            .select(
                "lineup_id",
                "instrument",
                "share",
                F.explode_outer("lineup").alias("given"),
            )
            .repartition(num_partitions, "given", "instrument")
            .join(
                self.rules.select("given", "instrument", "gain"),
                ["given", "instrument"],
                "left",
            )
        )
        ranking = F.sort_array(
            F.collect_list(F.struct(-F.round("score", _DECIMALS), "instrument"))
        )["instrument"]
        return (
            _score_instruments(terms, num_partitions)
            .groupBy("lineup_id")
            .agg(F.slice(ranking, 1, top_k).alias("best"))
            .join(_disable_broadcast(shortlists), "lineup_id")
            .select("lineup", "best")
        )


def suggest_instruments(corpus: DataFrame, top_k: int = 5) -> DataFrame:
    """Mask one credit of each held-out listing with multiple credits, and suggest instruments from the rest."""
    listings = eligible_listings(corpus)
    hashed_credits = F.transform(
        "lineup",
        lambda name: F.struct(F.md5(F.concat_ws(":", "id", name)), name.alias("name")),
    )
    masked_listings = (
        listings.filter(is_held_out() & (F.size("lineup") > 1))
        .withColumn("hidden_instrument", F.array_min(hashed_credits)["name"])
        .withColumn(
            "lineup", F.sort_array(F.array_remove("lineup", F.col("hidden_instrument")))
        )
        .select("source_rank", "hidden_instrument", "lineup")
    )
    model = CreditRules.fit(listings.filter(~is_held_out()))
    suggestions = model.suggest(materialize(masked_listings, "puzzles"), top_k)
    return suggestions.select(
        "source_rank", "suggestion_rank", "instrument", "hidden_instrument"
    )
