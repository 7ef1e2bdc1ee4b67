"""Table readers and default settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

import os
import posixpath
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timbreline.llm.mixing import MixSettings, Source, Weights
from timbreline.llm.token_files import TokenFormat
from timbreline.llm.tokenizing import Tokenizer
from timbreline.sources import files
from timbreline.sources.parquet import STRICT_READ_OPTIONS

MIX_SETTINGS = MixSettings(total_share=1.5, max_epochs=2)
SHARD_WEIGHTS = (1.0,) * 16
TOKEN_FORMAT = TokenFormat(end_id=1)
TOXICITY_THRESHOLD = 0.7

# Typical size of a Parquet row group, which Spark cannot split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def _path(snapshot_dir: str, name: str) -> str:
    return posixpath.join(snapshot_dir, f"{name}.parquet")


def table(spark: SparkSession, snapshot_dir: str, name: str) -> DataFrame:
    """Read a snapshot table with all of its columns."""
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(_path(snapshot_dir, name))


def documents(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read a snapshot's documents, partitioned for compute-heavy processing.

    The table is repartitioned only if it has so few row groups that half of the cores would be idle.
    """
    docs = table(spark, snapshot_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    split_threshold = num_cores // 2
    if (
        files.size(spark, _path(snapshot_dir, "documents"))
        > split_threshold * _ROW_GROUP_BYTES
        or len(docs.inputFiles()) > split_threshold
    ):
        return docs
    return docs.repartition(num_cores)


def source_weights(sources: list[Source]) -> Weights:
    """Assign the weights 3, 1 and 2 to the sources in round-robin order."""
    return dict(zip(sources, cycle((3, 1, 2))))


def tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Return the word-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        word_by_word=True,
    )


def held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third holdout split used for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the labels table, excluding the holdout split."""
    return table(spark, snapshot_dir, "labels").filter(~held_out())
