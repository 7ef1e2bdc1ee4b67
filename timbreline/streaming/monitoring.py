"""Streaming jobs that monitor the harvester's request health, sessions and retries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbreline.functions.arrays import length
from timbreline.schemas import BIGINT, BOOLEAN, INT, TEXT, TIMESTAMP, Table, columns
from timbreline.sources.lists import collect_list_entries
from timbreline.sources.search_log import (
    each_request_once,
    parse_answers,
    request_failed,
)
from timbreline.sources.store import Store, StoredTable
from timbreline.streaming.runner import StreamJob

MAX_SESSION_GAP = timedelta(minutes=5)

REQUEST_HEALTH = Table(
    "request_health",
    columns(
        hour_start=TIMESTAMP,
        requests=BIGINT,
        failed=BIGINT,
        unreadable=BIGINT,
        hits=BIGINT,
        late=BIGINT,
    ),
    key=("hour_start",),
)

# Sessions are split at midnight so the table can be partitioned by day.
SESSIONS = Table(
    "daily_sessions",
    columns(
        task_id=BIGINT,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        requests=BIGINT,
        failed=BIGINT,
    ),
)

# The key that a request shares with its retries.
_REQUEST_KEY_SCHEMA = columns(
    task_id=BIGINT,
    country_code=TEXT,
    instrument_name=TEXT,
    page_limit=INT,
    page_offset=INT,
)

ATTEMPTS = Table(
    "request_attempts",
    columns(
        question=_REQUEST_KEY_SCHEMA,
        slot=TIMESTAMP,
        fetched_at=TIMESTAMP,
        request_id=BIGINT,
        succeeded=BOOLEAN,
    ),
)

FAILED_REQUESTS = Table(
    "failed_requests",
    columns(
        request_id=BIGINT,
        task_id=BIGINT,
        fetched_at=TIMESTAMP,
        retry_id=BIGINT,
        retried_at=TIMESTAMP,
    ),
    key=("request_id",),
)


def _slot_start(duration: timedelta) -> Column:
    """Return the start of the tumbling window (slot) that contains ``fetched_at``."""
    return F.window(
        "fetched_at", f"{duration // timedelta(microseconds=1)} microseconds"
    )["start"]


def _day_partition(time: Column) -> Column:
    """Return the daily partition name for a timestamp."""
    return time.cast("date").cast("string")


def _collect_day_partitions(rows: DataFrame, *timestamps: Column) -> set[str]:
    """Collect the distinct daily partition names across the given timestamp columns."""
    return {
        day
        for (day,) in collect_list_entries(
            rows.select(F.explode(F.array(*map(_day_partition, timestamps)))).distinct()
        )
    }


def track_request_health(
    log: DataFrame, store: Store, late_after: timedelta = timedelta(minutes=10)
) -> StreamJob:
    """Maintain the hourly metrics in ``REQUEST_HEALTH``. Each batch recomputes only the affected hours."""
    health = store.table(REQUEST_HEALTH)
    health.create()
    requests = parse_answers(log).select(
        "request_id",
        _slot_start(timedelta(hours=1)).alias("hour_start"),
        request_failed().alias("failed"),
        (~request_failed() & F.col("fault").isNotNull()).alias("unreadable"),
        length("hits").alias("hits"),
        (F.col("saved_at") > F.col("fetched_at") + late_after).alias("late"),
    )
    hourly_metrics = (
        each_request_once(requests)
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("requests"),
            F.sum("hits").alias("hits"),
            *[
                F.count_if(flag).alias(flag)
                for flag in ("failed", "unreadable", "late")
            ],
        )
    )

    def upsert_metrics(batch: DataFrame, label: str) -> None:
        health.upsert(batch, label=label)

    return StreamJob(
        REQUEST_HEALTH.name,
        hourly_metrics,
        store,
        upsert_metrics,
        mode="update",
        growing_state=True,
    )


def merge_sessions(
    intervals: DataFrame, max_gap: timedelta, *group_columns: str
) -> DataFrame:
    """Merge intervals that overlap or are at most ``max_gap`` apart. Expects the ``SESSIONS`` schema."""
    window = Window.partitionBy("task_id", *group_columns).orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", F.col("session_start") > max_previous_end + max_gap
        )
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy("task_id", *group_columns, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.sum("failed").alias("failed"),
        )
        .drop("session")
    )


def read_sessions(store: Store, max_gap: timedelta = MAX_SESSION_GAP) -> DataFrame:
    """Read the sessions written by ``track_sessions``. Only those near midnight are co-located to be re-merged."""
    is_within_day = _day_partition(F.col("session_start") - max_gap) == _day_partition(
        F.col("session_end") + max_gap
    )
    daily_sessions = (
        store.table(SESSIONS)
        .read()
        .withColumn("apart", F.when(is_within_day, F.col("session_start")))
    )
    return merge_sessions(daily_sessions, max_gap, "apart").drop("apart")


def track_sessions(
    log: DataFrame, store: Store, max_gap: timedelta = MAX_SESSION_GAP
) -> StreamJob:
    """Maintain ``SESSIONS``, merging two sessions when a late-arriving request closes the gap between them.

    A task's requests in the same tumbling window of length ``max_gap`` always share a session. They are
    pre-aggregated, so even the busiest task contributes only one row per window to the merge. Each batch
    reads and rewrites only the daily partitions for which it has requests.
    """
    sessions = store.table(SESSIONS)
    sessions.create()

    def update_sessions(batch: DataFrame, label: str) -> None:
        intervals = batch.groupBy(
            "task_id", "slot", _day_partition(F.col("fetched_at")).alias("day")
        ).agg(
            F.min("fetched_at").alias("session_start"),
            F.max("fetched_at").alias("session_end"),
            F.count("*").alias("requests"),
            F.count_if("failed").alias("failed"),
        )
        days = _collect_day_partitions(batch, F.col("fetched_at"))
        combined = sessions.read(days, partition_as="day").unionByName(
            intervals.drop("slot")
        )
        sessions.swap(
            days,
            merge_sessions(combined, max_gap, "day").hint("rebalance", "day"),
            F.col("day"),
            label,
        )

    requests = log.select(
        "request_id",
        "task_id",
        "fetched_at",
        _slot_start(max_gap).alias("slot"),
        request_failed().alias("failed"),
    )
    return StreamJob(
        SESSIONS.name,
        each_request_once(requests),
        store,
        update_sessions,
        growing_state=True,
    )


def _assign_slots(attempts: DataFrame, patience: timedelta) -> DataFrame:
    """Keep each attempt in its slot and replicate successes to the previous slot, as they may retry its failures."""
    slots = F.when(
        F.col("succeeded"), F.array("slot", F.col("slot") - patience)
    ).otherwise(F.array("slot"))
    return attempts.withColumn("slot", F.explode(slots))


def _match_retries(attempts: DataFrame, patience: timedelta) -> DataFrame:
    """Match each failure to the next success with the same request key and slot, in one reverse-chronological pass."""
    descending_window = Window.partitionBy("question", "slot").orderBy(
        F.desc("fetched_at"), "succeeded"
    )
    success = F.when(F.col("succeeded"), F.struct("fetched_at", "request_id"))
    retry = F.when(
        F.col("next.fetched_at") <= F.col("fetched_at") + patience, F.col("next")
    )
    return (
        attempts.withColumn("next", F.min(success).over(descending_window))
        .filter(~F.col("succeeded"))
        .select(
            "request_id",
            "question.task_id",
            "fetched_at",
            retry["request_id"].alias("retry_id"),
            retry["fetched_at"].alias("retried_at"),
        )
    )


def track_retries(
    log: DataFrame, store: Store, patience: timedelta = timedelta(minutes=15)
) -> StreamJob:
    """Maintain ``FAILED_REQUESTS``, matching each failure to its first successful retry within ``patience``.

    A failure is written immediately and updated when its retry arrives. Attempts are grouped into tumbling
    windows of length ``patience``, and each batch re-matches only the affected request keys and windows.
    ``ATTEMPTS`` and ``FAILED_REQUESTS`` are partitioned by day, so reads are pruned to those windows' days.
    """
    if patience > timedelta(days=1):
        raise ValueError("a retry has to come within a day")
    attempt_log = store.table(ATTEMPTS)
    failures = store.table(FAILED_REQUESTS)
    attempt_log.create()
    failures.create()

    def update_failures(batch: DataFrame, label: str) -> None:
        def write_by_day(
            table: StoredTable, partitions_to_drop: set[str], rows: DataFrame
        ) -> None:
            rows_with_day = rows.withColumn("day", _day_partition(F.col("fetched_at")))
            table.swap(
                partitions_to_drop,
                rows_with_day.hint("rebalance", "day"),
                F.col("day"),
                label,
            )

        write_by_day(attempt_log, set(), batch.distinct())
        days = _collect_day_partitions(
            batch, *[F.col("slot") + offset * patience for offset in (-1, 0, 1, 2)]
        )
        affected_keys = (
            _assign_slots(batch, patience).select("question", "slot").distinct()
        )
        affected_attempts = _assign_slots(attempt_log.read(days), patience).join(
            affected_keys, affected_keys.columns, "left_semi"
        )
        matched = _match_retries(affected_attempts, patience).distinct()
        write_by_day(
            failures,
            days,
            failures.read(days)
            .join(matched, "request_id", "left_anti")
            .unionByName(matched),
        )

    attempts = parse_answers(log).select(
        F.struct(*_REQUEST_KEY_SCHEMA.names).alias("question"),
        _slot_start(patience).alias("slot"),
        "fetched_at",
        "request_id",
        F.col("fault").isNull().alias("succeeded"),
    )
    return StreamJob(FAILED_REQUESTS.name, attempts, store, update_failures)
