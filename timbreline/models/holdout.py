"""Train/test split of listings, shared by the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbreline.functions.arrays import length
from timbreline.functions.credits import credited_names
from timbreline.operators.recordings import drop_release_status


def eligible_listings(corpus: DataFrame) -> DataFrame:
    """Return listings that have an id and at least one credit, with their ``lineup`` added."""
    listings = drop_release_status(corpus).withColumn("lineup", credited_names())
    return listings.filter((F.col("id") != "") & (length("lineup") > 0))


def is_held_out() -> Column:
    """Flag about 3/16 of ids as test data. Listings of the same recording are always in the same split."""
    return F.substring(F.md5("id"), 1, 1).isin("0", "1", "2")
