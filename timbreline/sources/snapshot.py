"""A folder of input tables, each stored as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from timbreline import schemas
from timbreline.sources import files
from timbreline.sources.parquet import STRICT_READ_OPTIONS, read_parquet


@lru_cache
def _read_column_names(spark: SparkSession, path: str, _last_change: int) -> list[str]:
    """Return the column names in a table's files, cached until its modification time changes."""
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(path).columns


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to the service's data, the configuration lists and an export of the stored tables.

    Spark returns nulls for declared columns that are missing from the files. This class raises an error
    instead, at the cost of reading one Parquet footer per table.
    """

    spark: SparkSession
    folder: str

    def path(self, table: schemas.Table) -> str:
        """Return the path of the table's Parquet file or folder."""
        return posixpath.join(self.folder, f"{table.name}.parquet")

    def check(self, table: schemas.Table) -> None:
        """Raise ``ValueError`` if any declared column is missing from the table's files."""
        actual = _read_column_names(
            self.spark,
            self.path(table),
            files.get_modification_time(self.spark, self.path(table)),
        )
        if missing := set(table.schema.names) - set(actual):
            raise ValueError(f"{self.path(table)} lacks the columns {sorted(missing)}")

    def read(self, table: schemas.Table) -> DataFrame:
        """Validate the table's columns and read it with its declared schema."""
        self.check(table)
        return read_parquet(self.spark, table.schema, self.path(table))

    @property
    def catalog(self) -> DataFrame:
        """The service's instrument list."""
        return self.read(schemas.CATALOG)

    @property
    def corpus(self) -> DataFrame:
        """The service's recording index, one row per listing."""
        return self.read(schemas.CORPUS)

    @property
    def search_log(self) -> DataFrame:
        """The harvester's requests with their raw responses."""
        return self.read(schemas.SEARCH_LOG)

    @property
    def terms(self) -> DataFrame:
        """The instrument names to look up first."""
        return self.read(schemas.TERMS)

    @property
    def candidates(self) -> DataFrame:
        """The candidate countries ranked by the census."""
        return self.read(schemas.CANDIDATES)

    @property
    def instruments(self) -> DataFrame:
        """The instruments selected by a previous build."""
        return self.read(schemas.INSTRUMENTS)

    @property
    def staging(self) -> DataFrame:
        """The recordings staged by previous harvests."""
        return self.read(schemas.STAGING)

    @property
    def trends(self) -> DataFrame:
        """The most recently published trend table."""
        return self.read(schemas.TRENDS)
