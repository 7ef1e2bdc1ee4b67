"""Jobs that validate a new corpus and merge its changes into staging."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from timbreline import schemas
from timbreline.operators.changes import (
    DELETED,
    UNCHANGED,
    UPDATED,
    detect_corpus_changes,
)
from timbreline.operators.recordings import ACCEPTED, flag_duplicate_ids, with_verdict
from timbreline.plans.publish import CountMismatch
from timbreline.settings import YearRange
from timbreline.sources.scratch import materialize
from timbreline.sources.store import Store

log = logging.getLogger(__name__)

ACCEPTED_LISTINGS = schemas.Table("accepted_listings", schemas.CORPUS.schema)
REJECTED_LISTINGS = schemas.Table(
    "rejected_listings", schemas.columns(schemas.CORPUS.schema, verdict=schemas.TEXT)
)


def validate_recordings(
    store: Store, corpus: DataFrame, candidates: DataFrame, years: YearRange
) -> DataFrame:
    """Validate listings for staging, store accepted and rejected rows separately, and return each listing's verdict."""
    validated = with_verdict(corpus, candidates, years)
    accepted = store.table(ACCEPTED_LISTINGS).replace(
        validated.filter(F.col("verdict") == ACCEPTED)
    )
    rejected = store.table(REJECTED_LISTINGS).replace(
        validated.filter(F.col("verdict") != ACCEPTED)
    )
    listing_count = corpus.count()
    if accepted.count + rejected.count != listing_count:
        raise CountMismatch(
            f"{accepted.count} accepted and {rejected.count} rejected of {listing_count} listings"
        )
    log.info("accepted %d listings and rejected %d", accepted.count, rejected.count)
    verdicts = accepted.rows.withColumn("verdict", F.lit(ACCEPTED)).unionByName(
        rejected.rows
    )
    return flag_duplicate_ids(
        verdicts.select("source_rank", "id", "verdict")
    ).withColumnRenamed("id", "recording_id")


def merge_corpus_changes(
    store: Store, corpus: DataFrame, years: YearRange
) -> DataFrame:
    """Update or delete any stale staging rows, and return every row with its merge action."""
    action = F.col("action")
    observation = Observation()
    counts = [
        F.count_if(action == name).alias(name) for name in (UNCHANGED, UPDATED, DELETED)
    ]
    changes = materialize(
        detect_corpus_changes(store.staging.read(), corpus, years).observe(
            observation, *counts
        ),
        "changes",
    )
    if observation.get[UPDATED] or observation.get[DELETED]:
        store.staging.replace(changes.filter(action != DELETED))
    log.info("merged the corpus into staging: %s", observation.get)
    return changes
