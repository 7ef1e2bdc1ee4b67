"""Helpers for building small test inputs and inspecting results."""

from __future__ import annotations

import json
import re
import tempfile
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tests.compare import TABLES
from timbreline import Settings, YearRange, schemas

YEARS = YearRange(1950, 2026)
SETTINGS = Settings(years=YEARS)

# 30 minutes before daylight saving time starts in New York.
START_TIME = datetime(2026, 3, 8, 1, 30)

_TEMP_DIR = tempfile.TemporaryDirectory(prefix="timbreline-frames-")


def write_table(path: Path, table: schemas.Table, rows: Iterable[Sequence]) -> None:
    records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_snapshot(folder: Path, rows_by_table: Mapping[str, list]) -> str:
    """Write all tables, splitting those over 500 rows into three files so streams get multiple micro-batches."""
    for table in TABLES:
        path = folder / f"{table.name}.parquet"
        rows = rows_by_table.get(table.name, [])
        if len(rows) <= 500:
            write_table(path, table, rows)
            continue
        path.mkdir()
        for file_index in range(3):
            write_table(path / f"{file_index}.parquet", table, rows[file_index::3])
    return str(folder)


def make_df(
    spark: SparkSession, table: schemas.Table, rows: Iterable[Sequence]
) -> DataFrame:
    path = Path(tempfile.mkdtemp(dir=_TEMP_DIR.name), "rows.parquet")
    write_table(path, table, rows)
    return spark.read.schema(table.schema).parquet(str(path))


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def make_listing(
    rank: int,
    recording_id: str | None = "r",
    instruments: Sequence[str | None] | None = ("piano",),
    releases: Sequence[tuple | None] | None = (("1999", "US"),),
    title: str | None = "Tune",
    artist: int | None = None,
) -> tuple:
    """Build a corpus row. Each release is (date, country) or (date, country, status)."""
    fields = ("date", "country", "status")
    release_structs = releases and [
        release and dict(zip(fields, release, strict=False)) for release in releases
    ]
    return rank, recording_id, title, artist, instruments, release_structs


def make_response_body(*hits: tuple, count: int | None = None) -> str:
    """Build a JSON search response body from (id, title, date, country) hits."""
    entries = [
        {
            "id": recording_id,
            "title": title,
            "release-list": [{"date": date, "country": country}],
        }
        for recording_id, title, date, country in hits
    ]
    return json.dumps({"recording-count": count, "recording-list": entries})


def make_request(
    request_id: int,
    elapsed_minutes: float,
    body: str | None = "{}",
    status: int | None = 200,
    instrument: str | None = "piano",
    offset: int = 0,
) -> tuple:
    """Build a page request row for task 1 and US recordings, fetched ``elapsed_minutes`` after ``START_TIME``."""
    fetched_at = START_TIME + timedelta(minutes=elapsed_minutes)
    return (
        request_id,
        1,
        fetched_at,
        fetched_at,
        "US",
        instrument,
        100,
        offset,
        status,
        body,
    )


def reference_year(releases: Iterable[Mapping | None] | None) -> int | None:
    """Compute a listing's earliest valid release year without Spark."""
    dates = [release["date"] or "" for release in releases or () if release]
    years = [int(date[:4]) for date in dates if re.match("[0-9]{4}", date)]
    return min(
        (year for year in years if YEARS.first <= year <= YEARS.last), default=None
    )


def count_shuffles_above_scans(df: DataFrame, path_fragment: str) -> list[int]:
    """Count the shuffles downstream of each Parquet scan whose path contains ``path_fragment``."""

    def walk(node, shuffle_count):
        if (
            "Scan parquet" in node.nodeName()
            and path_fragment in node.relation().location().rootPaths().toString()
        ):
            yield shuffle_count
        for child_index in range(node.children().size()):
            yield from walk(
                node.children().apply(child_index),
                shuffle_count + (node.nodeName() == "Exchange"),
            )

    return sorted(walk(df._jdf.queryExecution().executedPlan().initialPlan(), 0))
