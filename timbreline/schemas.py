"""Explicit schemas for all input and stored tables. Schemas are never inferred from files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()


def columns(base: Iterable[StructField] = (), /, **types: DataType) -> StructType:
    """Build a schema by appending nullable columns to ``base`` in the order given."""
    return StructType(
        [*base, *(StructField(name, data_type) for name, data_type in types.items())]
    )


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    ``key`` lists the columns used to match rows for upserts and deletes. Each key identifies one row
    unless ``unique`` is false. ``defaults`` holds SQL expressions for columns that a write may omit.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    unique: bool = True
    defaults: Mapping[str, str] = field(default_factory=dict)


RELEASES_TYPE = ArrayType(columns(date=TEXT, country=TEXT, status=TEXT))

# Source tables from the search service.

CATALOG = Table("instrument_catalog", columns(source_rank=BIGINT, id=TEXT, name=TEXT))

CORPUS = Table(
    "recording_corpus",
    columns(
        source_rank=BIGINT,
        id=TEXT,
        title=TEXT,
        artist_id=BIGINT,
        instruments=ArrayType(TEXT),
        releases=RELEASES_TYPE,
    ),
)

SEARCH_LOG = Table(
    "search_pages",
    columns(
        request_id=BIGINT,
        task_id=BIGINT,
        fetched_at=TIMESTAMP,
        saved_at=TIMESTAMP,
        country_code=TEXT,
        instrument_name=TEXT,
        page_limit=INT,
        page_offset=INT,
        http_status=INT,
        body=TEXT,
    ),
)

# Configuration lookup tables.

TERMS = Table("priority_terms", columns(term_pos=BIGINT, term=TEXT))

CANDIDATES = Table(
    "candidate_countries", columns(candidate_pos=BIGINT, country_code=TEXT)
)

# Tables written by a build.

INSTRUMENTS = Table(
    "saved_instruments",
    columns(instrument_name=TEXT, instrument_uuid=TEXT, instrument_order=BIGINT),
    key=("instrument_name",),
)

STAGING = Table(
    "staged_recordings",
    columns(
        recording_id=TEXT,
        instrument_name=TEXT,
        recording_name=TEXT,
        release_year=INT,
        country_code=TEXT,
    ),
    key=("recording_id", "instrument_name"),
)

PROGRESS = Table(
    "harvest_progress",
    columns(
        instrument_name=TEXT,
        recordings_fetched=INT,
        last_offset=INT,
        completed=BOOLEAN,
        last_updated=TIMESTAMP,
    ),
    key=("instrument_name",),
    defaults={
        "recordings_fetched": "0",
        "last_offset": "0",
        "completed": "false",
        "last_updated": "convert_timezone('UTC', localtimestamp())",
    },
)

# Progress table for full harvests, whose counters can overflow a 32-bit integer.
WIDE_PROGRESS = replace(
    PROGRESS,
    schema=columns(
        **{f.name: BIGINT if f.dataType == INT else f.dataType for f in PROGRESS.schema}
    ),
)

# Latest page per instrument seen by the progress stream. Truncated together with the progress table.
LATEST_PAGES = Table(
    "latest_pages",
    columns(
        instrument_name=TEXT,
        latest=columns(fetched_at=TIMESTAMP, request_id=BIGINT, page_offset=INT),
    ),
    key=("instrument_name",),
)

TRENDS = Table(
    "instrument_trends",
    columns(instrument=TEXT, recording_name=TEXT, release_year=INT, country_code=TEXT),
    key=("instrument",),
    unique=False,
)
