"""Parquet I/O with strict reads and non-overwriting writes that report row counts."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Fail on corrupt or missing files, even if the session is configured to ignore them.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet files or folders with an explicit schema."""
    return spark.read.schema(schema).options(**STRICT_READ_OPTIONS).parquet(*paths)


@dataclass(frozen=True)
class WriteResult:
    """The output location, schema and row count of a Parquet write."""

    spark: SparkSession
    schema: StructType
    folder: str
    count: int

    @property
    def name(self) -> str:
        """The base name of the output folder."""
        return posixpath.basename(self.folder)

    @property
    def rows(self) -> DataFrame:
        """The written rows, read back as a DataFrame."""
        return read_parquet(self.spark, self.schema, self.folder)


def write_parquet(df: DataFrame, path: str) -> WriteResult:
    """Write a DataFrame to Parquet and record its row count, failing if ``path`` already exists."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.mode(
        "errorifexists"
    ).parquet(path)
    return WriteResult(df.sparkSession, df.schema, path, observation.get["rows"])
