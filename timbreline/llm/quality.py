"""Quality filtering by weak supervision.

Heuristic rules vote for or against a document, or abstain. There are no ground-truth labels, so rule
accuracies are estimated from their agreement by expectation-maximisation (Dawid and Skene, 1979). Documents
are filtered on their posterior probability of being good, so one negative vote need not reject a document.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbreline.llm.rows import doc_id, document_key, exclude_documents
from timbreline.llm.text import WHITESPACE_CHARS, let, null_to_empty, total, words
from timbreline.sources.scratch import materialize

# Hard filters: a document with fewer words or a higher percentage of repeated words fails regardless of the votes.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

REPEAT_WINDOW = 5

# The model is fitted on counts of vote patterns, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 12

# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    *(
        "the",
        "of",
        "and",
        "to",
        "a",
        "in",
        "is",
        "that",
        "it",
        "was",
        "for",
        "on",
        "with",
        "as",
        "be",
    ),
    *(
        "der",
        "die",
        "und",
        "den",
        "von",
        "zu",
        "das",
        "mit",
        "sich",
        "ist",
        "nicht",
        "ein",
        "eine",
        "auf",
    ),
    *(
        "de",
        "la",
        "le",
        "et",
        "les",
        "des",
        "en",
        "un",
        "une",
        "du",
        "est",
        "pour",
        "dans",
    ),
    *("el", "que", "y", "los", "del", "las", "por", "con", "una", "se", "es"),
)

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7

# Priors for the model parameters, and their weight as a pseudo-count of documents.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.5
_PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class Rule:
    """A labelling function: two SQL predicates on ``compute_text_signals`` columns. It abstains if neither holds."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> Column:
        """The rule's vote: 1 for good, -1 for bad, 0 to abstain."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    Rule("symbols", "n_symbols <= 0.05 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        "n_non_letters <= 0.1 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    Rule(
        "capitals", "n_capitals <= 0.15 * word_chars", "n_capitals > 0.3 * word_chars"
    ),
    Rule(
        "exclamations",
        "n_exclamations <= 0.05 * n_words",
        "n_exclamations > 0.25 * n_words",
    ),
    Rule(
        "real_words",
        "n_letterless_words <= 0.1 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    Rule(
        "function_words",
        "n_function_words >= 0.1 * n_words",
        "n_words >= 30 AND n_function_words < 0.05 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 8 * n_words",
        "word_chars > 12 * n_words",
    ),
    Rule(
        "line_ends", "n_closed_lines >= 0.7 * n_lines", "n_closed_lines < 0.3 * n_lines"
    ),
    Rule("repeated_lines", "n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines"),
    Rule(
        "repeated_words",
        "n_repeat_words <= 0.05 * n_words",
        "n_repeat_words > 0.15 * n_words",
    ),
)


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by an n-gram of length ``REPEAT_WINDOW`` that occurs more than once."""
    ngram_count = F.size(text_words) - REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(0), ngram_count - 1)

    def ngram_at(start: Column) -> list[Column]:
        return [text_words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram.text.isin(
                F.get(sorted_ngrams, index - 1).text,
                F.get(sorted_ngrams, index + 1).text,
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(repeat_starts: Column) -> Column:
        return total(
            F.transform(
                repeat_starts,
                lambda start, i: F.least(
                    start - F.get(repeat_starts, i - 1), F.lit(REPEAT_WINDOW)
                ),
            )
        )

    ngrams = F.transform(
        starts,
        lambda pos: F.struct(
            F.concat_ws(" ", *ngram_at(pos)).alias("text"), pos.alias("start")
        ),
    )
    # Distinct hashes rule out any repeat, which lets most texts skip the sort.
    all_distinct = (
        F.size(
            F.array_distinct(
                F.transform(starts, lambda start: F.xxhash64(*ngram_at(start)))
            )
        )
        == ngram_count
    )
    return (
        F.when(ngram_count < 2, 0)
        .when(all_distinct, 0)
        .otherwise(
            let(let(F.sort_array(ngrams), find_repeat_starts), count_covered_words)
        )
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``key`` and the counts used by the rules. Blank lines are not counted."""
    text = null_to_empty("text")
    text_words = F.col("words")
    lines = F.col("lines")
    special_chars = F.col("marks")
    tokenized = docs.select(
        doc_id(),
        document_key().alias("key"),
        "text",
        words(text).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
        ).alias("lines"),
        # Strip lowercase letters and whitespace so the character counts scan a much shorter string.
        F.regexp_replace(text, rf"[\p{{Ll}}{WHITESPACE_CHARS}]+", "").alias("marks"),
    )
    signals = {
        "n_words": F.size(text_words),
        "word_chars": F.length(F.array_join(text_words, "")),
        "n_symbols": F.regexp_count(special_chars, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(text_words),
        "n_lines": F.size(lines),
        "n_closed_lines": F.size(
            F.filter(
                lines, lambda line: F.substring(line, -3, 3).rlike(r"[.!?…。]\W*$")
            )
        ),
        "n_non_letters": F.regexp_count(special_chars, F.lit(r"[^\p{L}\p{M}]")),
        "n_capitals": F.regexp_count(special_chars, F.lit(r"\p{Lu}")),
        "n_exclamations": F.regexp_count(special_chars, F.lit("!")),
        "n_letterless_words": F.regexp_count(
            text,
            F.lit(
                rf"(?:\A|[{WHITESPACE_CHARS}])[^\p{{L}}{WHITESPACE_CHARS}]++(?![^{WHITESPACE_CHARS}])"
            ),
        ),
        "n_function_words": F.size(
            F.filter(text_words, lambda word: word.isin(*FUNCTION_WORDS))
        ),
    }
    return tokenized.select(
        "doc_id",
        "key",
        *[value.cast("long").alias(name) for name, value in signals.items()],
    )


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], rule_count: int
    ) -> LabelModel:
        """Fit the model to the document count of each vote pattern."""
        model = cls(
            _PRIOR_GOOD_SHARE,
            (_PRIOR_ON_GOOD,) * rule_count,
            (_PRIOR_ON_BAD,) * rule_count,
        )
        sorted_counts = sorted(pattern_counts.items())
        for _ in range(_MAX_ITERATIONS):
            previous = model
            model = model._improved(sorted_counts)
            if math.dist(previous._parameters(), model._parameters()) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = F.lit(self._prior_log_odds())
        for rule_index, weights in enumerate(self._evidence()):
            log_odds += (
                F.when(votes[rule_index] > 0, weights[1])
                .when(votes[rule_index] < 0, weights[-1])
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))

    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.right_on_good, *self.right_on_bad

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio (good versus bad) of each possible vote, per rule."""
        return [
            {
                1: math.log(sensitivity / (1 - specificity)),
                0: 0.0,
                -1: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in zip(
                self.right_on_good, self.right_on_bad, strict=True
            )
        ]

    def _improved(
        self, pattern_counts: Sequence[tuple[tuple[int, ...], int]]
    ) -> LabelModel:
        """Run one EM iteration: compute expected good and bad counts per pattern, then re-estimate the parameters."""
        log_ratios, total_good = self._evidence(), 0.0
        good_counts, bad_counts = (
            [dict.fromkeys(weights, 0.0) for weights in log_ratios] for _ in range(2)
        )
        for votes, count in pattern_counts:
            log_odds = self._prior_log_odds() + sum(
                log_ratios[rule_index][vote] for rule_index, vote in enumerate(votes)
            )
            expected_good = count / (1 + math.exp(-log_odds))
            total_good += expected_good
            for rule_index, vote in enumerate(votes):
                good_counts[rule_index][vote] += expected_good
                bad_counts[rule_index][vote] += count - expected_good
        sensitivities = [
            _smoothed_rate(counts[1], counts[1] + counts[-1], _PRIOR_ON_GOOD)
            for counts in good_counts
        ]
        specificities = [
            _smoothed_rate(counts[-1], counts[1] + counts[-1], _PRIOR_ON_BAD)
            for counts in bad_counts
        ]
        # A rule may be uninformative, but a negative vote must never raise a document's score.
        specificities = [
            max(spec, 1 - sens)
            for spec, sens in zip(specificities, sensitivities, strict=True)
        ]
        good_share = _smoothed_rate(
            total_good, sum(count for _, count in pattern_counts), _PRIOR_GOOD_SHARE
        )
        return LabelModel(good_share, tuple(sensitivities), tuple(specificities))


@dataclass(frozen=True)
class QualityAssessment:
    """The fitted model and per-document results: signals, ``votes``, ``quality``, ``base_failed`` and ``kept``."""

    model: LabelModel
    verdicts: DataFrame


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> QualityAssessment:
    """Apply the rules to every document, fit a label model to their votes, and flag the documents to keep.

    Texts are read once, in full, and never shuffled. Null text is treated as empty. Texts that are too short
    fail and are excluded from model fitting. Every row gets a result, including duplicates and rows
    with a null id, and the ``min_quality`` threshold is inclusive. Other columns are
    ignored. Empty input gives no results and the prior model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    signals = materialize(compute_text_signals(docs), "text-signals")
    with_votes = signals.withColumn("votes", F.array(*[rule.vote for rule in rules]))
    too_short = F.col("n_words") < MIN_WORDS
    pattern_counts = with_votes.filter(~too_short).groupBy("votes").count().collect()
    model = LabelModel.fit(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )
    base_failed = too_short | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    scored = with_votes.withColumns(
        {"quality": model.posterior(F.col("votes")), "base_failed": base_failed}
    )
    return QualityAssessment(
        model,
        scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
        ),
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with columns unchanged. Rows sharing an id are matched by text."""
    return exclude_documents(
        docs, assess_quality(docs, rules, min_quality).verdicts.filter("NOT kept")
    )
