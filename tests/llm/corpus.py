"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
import re
import tempfile
from collections.abc import Iterable, Sequence
from importlib import resources
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "size",
        "words",
        "lines",
        "count",
        "block",
        "shard",
        "Slot",
        "rank",
        "tie",
        "range",
        "cell",
    ),
    *(
        "seed",
        "at",
        "score",
        "toxic",
        "fingerprint",
        "contaminated",
        "digest",
        "section",
        "kept",
        "a.b",
        "c`d",
    ),
)

_TEMP_DIR = tempfile.TemporaryDirectory(prefix="timbreline-texts-")


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        synthetic_word = "".join(
            rng.choices(
                ["ka", "lo", "mi", "ru", "té", "sen", "vo", "da", "pel", "ni"], k=3
            )
        )
        return rng.choice(["the", "of", "and", *[synthetic_word] * 7]) + "." * (
            position % 12 == 11 or position == num_words - 1
        )

    return " ".join(map(generate_word, range(num_words))).capitalize()


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate IDs and duplicate rows."""
    return [
        (901, None, "a"),
        (902, "", None),
        (903, " \t\r\n\v\f", "a"),
        (None, generate_text(904), "b"),
        (None, None, None),
        (905, generate_text(905), "é"),
        (905, generate_text(905), "é"),
        (906, generate_text(906), "b"),
        (906, generate_text(907), None),
        (-908, "ÉTÉ Ünd 😀 nbsp \u0085 <|endoftext|> it's\x00 ΣΑΣ é ́x", "Z"),
        (909, generate_text(909, 40_000), "a"),
        (910, "x" * 70_000, "b"),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def write_table(path: Path, rows: Iterable[Sequence], schema: pa.Schema) -> None:
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=False)) for row in rows], schema
        ),
        path,
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame, padding short rows with nulls and adding extra columns to expose name collisions."""
    path = Path(tempfile.mkdtemp(dir=_TEMP_DIR.name), "rows.parquet")
    write_table(path, rows, schema)
    placeholder = F.create_map(F.lit("extra"), F.lit(1))
    extra_columns = [
        placeholder.alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    ]
    return spark.read.parquet(str(path)).select("*", *extra_columns)


def run_reference_sql(
    query_name: str, table_name: str, snapshot_dir: str
) -> list[tuple]:
    """Run a packaged SQL query against one snapshot table in DuckDB and return the rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{snapshot_dir}/{table_name}.parquet").create_view(
        table_name
    )
    return connection.sql(
        (resources.files("timbreline.llm") / "sql" / f"{query_name}.sql").read_text()
    ).fetchall()
