"""JSON Lines I/O for the corpus and the catalog, using the search service's field names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from timbreline import schemas
from timbreline.sources.parquet import STRICT_READ_OPTIONS

_RELEASES_KEY = "release-list"

_CORPUS_JSON_SCHEMA = schemas.columns(
    **{
        _RELEASES_KEY if field.name == "releases" else field.name: field.dataType
        for field in schemas.CORPUS.schema
    }
)


def _read_json_lines(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **STRICT_READ_OPTIONS)
        .json(path)
    )


def write_corpus_json(corpus_df: DataFrame, path: str) -> None:
    """Write one JSON line per recording to a new folder, omitting null fields."""
    export_df = corpus_df.withColumnRenamed("releases", _RELEASES_KEY)
    export_df.write.mode("errorifexists").json(path, ignoreNullFields=True)


def read_corpus_json(spark: SparkSession, path: str) -> DataFrame:
    """Read recordings. Missing fields become null; an unreadable file or malformed record fails the job."""
    return _read_json_lines(spark, _CORPUS_JSON_SCHEMA, path).withColumnRenamed(
        _RELEASES_KEY, "releases"
    )


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Read instruments. Missing fields become null; an unreadable file or malformed record fails the job."""
    return _read_json_lines(spark, schemas.CATALOG.schema, path)
