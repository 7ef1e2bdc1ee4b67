"""Queries that run each text operator on a full snapshot table, given a Spark session and the snapshot folder.

They return counts and checksums instead of text, which makes them suitable for auditing a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timbreline.llm import defaults
from timbreline.llm.decontamination import mark_contamination
from timbreline.llm.defaults import documents, table
from timbreline.llm.mixing import mix_sources
from timbreline.llm.quality import assess_quality
from timbreline.llm.repeats import remove_repeats
from timbreline.llm.sharding import assign_shards, shard_of
from timbreline.llm.simhash import near_duplicate_groups
from timbreline.llm.text import utf8_bytes
from timbreline.llm.token_files import read_token_files, write_token_files
from timbreline.llm.toxicity import fit_toxicity
from timbreline.llm.warc import read_warc, write_warc
from timbreline.sources.scratch import materialize, make_scratch_folder


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return mix_sources(
        documents(spark, folder), defaults.source_weights, defaults.MIX_SETTINGS
    ).usage()


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic text counts, filter outcome and probability of being good."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = assess_quality(documents(spark, folder)).verdicts
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write encoded token files, then return each document's position and a checksum of its decoded token ids."""
    output_folder = make_scratch_folder(spark, "token-files")
    write_token_files(
        documents(spark, folder),
        output_folder,
        defaults.tokenizer(),
        defaults.TOKEN_FORMAT,
    )
    return read_token_files(spark, output_folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return near_duplicate_groups(documents(spark, folder))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination flag and number of overlapping words."""
    flagged = mark_contamination(
        documents(spark, folder), table(spark, folder, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "overlap_words")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how many bytes of each document duplicate earlier documents, and a digest of the remaining bytes."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files and read back each page's record metadata."""
    output_folder = make_scratch_folder(spark, "web-archive")
    write_warc(table(spark, folder, "pages"), output_folder)
    return read_warc(spark, output_folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would get if one more shard were added."""
    text = utf8_bytes("text")
    summary_columns = (F.length(text).cast("long") + 1).alias("size"), F.crc32(
        text
    ).alias("text_crc32")
    summaries = materialize(
        table(spark, folder, "documents").select("doc_id", *summary_columns),
        "document-checksums",
    )
    assigned = assign_shards(
        summaries.withColumn("law", F.lit("key")), defaults.SHARD_WEIGHTS
    )
    return assigned.withColumn(
        "grown_shard", shard_of(F.col("doc_id"), (*defaults.SHARD_WEIGHTS, 1.0))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained without the held-out labels."""
    docs = documents(spark, folder)
    scored = fit_toxicity(docs, defaults.read_training_labels(spark, folder)).score(
        docs
    )
    predicted = (F.col("score") >= defaults.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        defaults.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
