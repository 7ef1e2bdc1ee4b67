"""Build a filtered, deduplicated, decontaminated, mixed and sharded training corpus from raw documents.

Each stage takes a Spark session, the previous stage's output, and the snapshot directory containing
``labels`` and ``benchmark``. See each stage's underlying operator for how it handles nulls,
duplicate rows, empty tables and extra columns.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from timbreline.llm import defaults
from timbreline.llm.decontamination import decontaminate
from timbreline.llm.mixing import mix_sources
from timbreline.llm.sharding import assign_shards
from timbreline.llm.simhash import drop_near_duplicates
from timbreline.llm.toxicity import fit_toxicity
from timbreline.session import start_session
from timbreline.sources import files
from timbreline.sources.parquet import write_parquet
from timbreline.sources.scratch import make_scratch_folder

log = logging.getLogger(__name__)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored as non-toxic."""
    return fit_toxicity(docs, defaults.read_training_labels(spark, sf_dir)).drop_toxic(
        docs, defaults.TOXICITY_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are retained."""
    return decontaminate(docs, defaults.table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Texts with no words are dropped."""
    return mix_sources(docs, defaults.source_weights, defaults.MIX_SETTINGS).documents()


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Upsampled copies of a document are assigned to the same shard."""
    return assign_shards(docs, defaults.SHARD_WEIGHTS)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_passages),
    ("source_mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materializing each result in the shared scratch directory.

    A stage's output is deleted once the next stage completes, so at most two copies of the corpus are stored at a time.
    """
    docs = defaults.documents(spark, sf_dir)
    scratch_dir = make_scratch_folder(spark, "corpus-stages")
    previous_output = None
    for name, stage in STAGES:
        stage_output = write_parquet(
            stage(spark, docs, sf_dir), files.new_folder_path(scratch_dir)
        )
        log.info("%s left %d rows", name, stage_output.count)
        if previous_output:
            files.remove_if_owned(spark, previous_output.folder)
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def main() -> None:
    """Run the pipeline and write the result to a new directory, partitioned by shard."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    logging.basicConfig()
    log.setLevel(logging.INFO)
    run(start_session(), args.input).write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
