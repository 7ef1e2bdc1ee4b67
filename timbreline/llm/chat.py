"""Format conversations as ChatML training windows within a token budget.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. A
conversation that exceeds the budget is split at turn boundaries. Each subsequent window repeats the
system turn and recent history. Repeated turns are context only, so each response is a loss target once.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter
from typing import Any
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from timbreline.llm.batches import to_record_batches, iter_records
from timbreline.llm.rows import with_offset
from timbreline.llm.text import null_to_empty
from timbreline.llm.tokenizing import Tokenizer
from timbreline.schemas import BIGINT, BOOLEAN, TEXT, columns
from timbreline.sources.scratch import materialize_for_join

# ChatML markers, and the roles that get special handling.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, ASSISTANT = "system", "assistant"

# Per-turn overhead: two markers and two newlines, counted as one token each.
MARKUP_TOKENS = 4

WINDOWS_SCHEMA = columns(
    conv_id=BIGINT,
    conv_turns=BIGINT,
    first_turn=BIGINT,
    context_turns=BIGINT,
    text=TEXT,
    loss_spans=ArrayType(columns(start=BIGINT, end=BIGINT)),
    n_tokens=BIGINT,
    over_budget=BOOLEAN,
)

_DIGESTS_SCHEMA = columns(
    conv_id=BIGINT,
    n_turns=BIGINT,
    turns_sha256=TEXT,
    loss_chars=BIGINT,
    loss_sha256=TEXT,
    formatted_chars=BIGINT,
    n_windows=BIGINT,
)

# Each row holds either a window or the digest of a complete conversation.
_PARTIAL_DIGESTS_SCHEMA = columns(WINDOWS_SCHEMA, digest=_DIGESTS_SCHEMA)

_WINDOW_BATCH_SIZE = 256

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)


@dataclass(frozen=True)
class ChatSettings:
    """Limits per window: at most ``budget`` tokens and ``history_turns`` repeated turns of history.

    A new window also starts after every ``section_turns`` turns, so that the sections of a very long
    conversation can be processed by separate tasks.
    """

    budget: int = 1024
    history_turns: int = 2
    section_turns: int = 256

    def __post_init__(self) -> None:
        if self.budget < 1 or not 0 <= self.history_turns < self.section_turns:
            raise ValueError(f"not a possible way to cut conversations: {self}")


def escape(text: Column) -> Column:
    """Escape ChatML markers by adding a backslash after each ``<`` followed by optional backslashes and ``|``."""
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: str) -> str:
    """Remove the backslashes added by ``escape``."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_window(text: str) -> list[tuple[str, str]]:
    """Parse a formatted window into the original (role, text) of each turn."""
    return [
        (unquote_plus(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def choose_spans(
    token_counts: Sequence[int],
    first_new: int,
    has_system: bool,
    settings: ChatSettings,
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's context turns and new turns, starting at turn ``first_new``.

    The system turn and one new turn are always included. Remaining budget goes to history, then to more new turns.
    """
    offsets = [0, *accumulate(token_counts)]
    start = first_new
    while start < len(token_counts):
        system_indices = [0] if has_system and start > 0 else []
        remaining_budget = settings.budget - len(system_indices) * token_counts[0]
        min_end = min(max(start, int(has_system)) + 1, len(token_counts))
        earliest = max(start - settings.history_turns, len(system_indices))
        history_start = bisect_left(
            offsets, offsets[min_end] - remaining_budget, earliest, start
        )
        end = max(
            bisect_right(offsets, offsets[history_start] + remaining_budget) - 1,
            min_end,
        )
        yield [*system_indices, *range(history_start, start)], range(start, end)
        start = end


def _build_windows(
    turns: Sequence[dict[str, Any]], settings: ChatSettings
) -> Iterator[dict[str, Any]]:
    """Yield the windows of one section. Context turns copied from earlier sections must come first in ``turns``."""
    first_new = sum(turn["borrowed"] for turn in turns)
    section = turns[0]["section"]
    has_system = turns[0]["role"] == SYSTEM and (section == 0 or turns[0]["opens"])
    for context_indices, new_indices in choose_spans(
        [turn["n_tokens"] for turn in turns], first_new, has_system, settings
    ):
        text, loss_spans, n_tokens = "", [], 0
        for index in (*context_indices, *new_indices):
            turn = turns[index]
            start = len(text) + len(TURN_START) + len(turn["role"]) + 1
            text += TURN_START + turn["body"]
            if index in new_indices and turn["role"] == ASSISTANT:
                loss_spans.append({"start": start, "end": len(text)})
            text += TURN_END + "\n"
            n_tokens += turn["n_tokens"]
        yield {
            "conv_id": turns[0]["conv_id"],
            "conv_turns": turns[0]["count"] or len(turns),
            "first_turn": section * settings.section_turns
            + new_indices.start
            - first_new,
            "context_turns": len(context_indices),
            "text": text,
            "loss_spans": loss_spans,
            "n_tokens": n_tokens,
            "over_budget": n_tokens > settings.budget,
        }


def _assign_sections(
    turns: DataFrame, order_by: Sequence[Column | str], settings: ChatSettings
) -> DataFrame:
    """Assign each turn a ``section`` and copy it, flagged ``borrowed``, to later sections that may need it as context.

    Only multi-section conversations need their turns numbered, and only they get a turn ``count``.
    """
    section_size = settings.section_turns
    position = F.col("position")
    conv_key = F.struct("conv_id")
    counts = (
        turns.groupBy(conv_key.alias("long"))
        .count()
        .filter(F.col("count") > section_size)
    )
    counts = materialize_for_join(counts, "long-conversations")
    is_long = conv_key == F.col("long")
    short_df = turns.join(counts, is_long, "left_anti")
    long_df = turns.join(counts, is_long).withColumn(
        "range", F.struct(F.isnull("turn"), F.floor(F.col("turn") / section_size))
    )
    long_df = with_offset(long_df, ["conv_id"], "range", order_by, F.lit(1), "position")
    is_system_prompt = (position == 0) & (F.col("role") == SYSTEM)
    needed_until = F.least(
        F.col("count") - 1, F.when(~is_system_prompt, position + settings.history_turns)
    )
    long_df = long_df.withColumn(
        "section",
        F.explode(
            F.sequence(
                F.floor(position / section_size), F.floor(needed_until / section_size)
            )
        ),
    )
    is_context = F.col("section") * section_size > position
    long_df = long_df.select(
        *turns.columns,
        "count",
        "section",
        is_context.alias("borrowed"),
        is_system_prompt.alias("opens"),
    )
    short_df = short_df.withColumns(
        {"section": F.lit(0), "borrowed": F.lit(False), "opens": F.lit(False)}
    )
    return long_df.unionByName(short_df, allowMissingColumns=True)


def format_conversations(
    turns: DataFrame, tokenizer: Tokenizer, settings: ChatSettings = ChatSettings()
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows into training windows with ``WINDOWS_SCHEMA``.

    A window starts with ``context_turns`` repeated turns and continues from zero-based index ``first_turn``
    of the conversation's ``conv_turns``. ``loss_spans`` are the [start, end) code point offsets of the new
    assistant texts. Turns are never truncated or dropped: if one cannot fit, its window is flagged ``over_budget``.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces no windows.
    """
    get_encoder = tokenizer.on_executors(turns.sparkSession)
    order_by = [F.asc_nulls_last("turn"), "role", "text"]

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, token_ids in get_encoder().encode(batch, "body"):
                yield rows.append_column(
                    "n_tokens",
                    pa.array(token_ids.value_lengths().to_numpy() + MARKUP_TOKENS),
                )

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sections = groupby(
            iter_records(add_token_counts(batches)), itemgetter("conv_id", "section")
        )
        return to_record_batches(
            (
                window
                for _, section in sections
                for window in _build_windows(list(section), settings)
            ),
            WINDOWS_SCHEMA,
        )

    text_cols = [null_to_empty(name).alias(name) for name in ("role", "text")]
    normalized_df = turns.select(F.col("conv_id").cast("long"), "turn", *text_cols)
    encoded_role = F.url_encode("role")
    return (
        _assign_sections(normalized_df, order_by, settings)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.desc("opens"), F.desc("borrowed"), *order_by
        )
        .withColumns(
            {
                "role": encoded_role,
                "body": F.concat(encoded_role, F.lit("\n"), escape(F.col("text"))),
            }
        )
        .drop("turn", "text")
        .mapInArrow(split_into_windows, WINDOWS_SCHEMA)
    )


def _compute_digest(
    conv_id: int | None, windows: Iterable[dict[str, Any]]
) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in parse_window(window["text"])[window["context_turns"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _digest_complete_conversations(
    windows: Iterable[dict[str, Any]],
) -> Iterator[dict[str, Any]]:
    """Replace consecutive windows that form a complete conversation with its digest, and pass the rest through."""
    for conv_id, group in groupby(windows, itemgetter("conv_id")):
        while batch := sorted(
            islice(group, _WINDOW_BATCH_SIZE), key=itemgetter("first_turn")
        ):
            digest = _compute_digest(conv_id, batch)
            yield from (
                [{"conv_id": conv_id, "digest": digest}]
                if digest["n_turns"] == batch[0]["conv_turns"]
                else batch
            )


def _finalize_digests(rows: Iterable[dict[str, Any]]) -> Iterator[dict[str, Any]]:
    for conv_id, group in groupby(rows, itemgetter("conv_id")):
        for first_row in group:
            yield first_row["digest"] or _compute_digest(
                conv_id, chain([first_row], group)
            )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation, for auditing windows against their source.

    ``turns_sha256`` covers the role, newline, text and newline of every new turn, and ``loss_sha256`` covers the
    unescaped text in the loss spans. Windows may be in any order. Conversations with contiguous windows are
    aggregated map-side; only the remaining windows are shuffled, then streamed one at a time.
    """

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            _digest_complete_conversations(iter_records(batches)),
            _PARTIAL_DIGESTS_SCHEMA,
        )

    def finalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            _finalize_digests(iter_records(batches)), _DIGESTS_SCHEMA
        )

    partial_df = windows.select(*WINDOWS_SCHEMA.names).mapInArrow(
        combine_partition, _PARTIAL_DIGESTS_SCHEMA
    )
    return (
        partial_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(finalize_partition, _DIGESTS_SCHEMA)
    )
