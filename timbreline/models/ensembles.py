"""Ensemble types: k-means clustering of recordings by which of the studied instruments they use."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbreline import schemas
from timbreline.functions.arrays import literal_struct_array, length
from timbreline.functions.credits import listed_names
from timbreline.sources.lists import collect_list_entries
from timbreline.sources.scratch import materialize


def fit_k_means(
    points: DataFrame, num_clusters: int, seed: int, weight: str | None = None
) -> KMeansModel | None:
    """Fit k-means on ``features`` with at most ``num_clusters`` clusters. Return None for empty input."""
    if points.isEmpty():
        return None
    # The default solver fails if there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=10, solver="row", predictionCol="cluster"
    )
    return (k_means.setWeightCol(weight) if weight else k_means).fit(points)


def with_cluster(points: DataFrame, model: KMeansModel | None) -> DataFrame:
    """Add the nearest cluster's id as ``cluster``, or 0 if there is no model."""
    return model.transform(points) if model else points.withColumn("cluster", F.lit(0))


def _extract_ensembles(corpus: DataFrame, names: list[str]) -> DataFrame:
    ensemble = F.sort_array(F.filter(listed_names(), lambda name: name.isin(names)))
    return corpus.select("source_rank", ensemble.alias("ensemble")).filter(
        length("ensemble") > 0
    )


def _with_features(ensembles: DataFrame, names: list[str]) -> DataFrame:
    vocabulary = literal_struct_array(zip(names), schemas.columns(name=schemas.TEXT))[
        "name"
    ]
    multi_hot = F.transform(
        vocabulary, lambda name: F.array_contains("ensemble", name).cast("double")
    )
    return ensembles.withColumns(
        {"vocabulary": vocabulary, "features": array_to_vector(multi_hot)}
    )


@dataclass(frozen=True)
class EnsembleTypes:
    """A fitted clustering model and its training data: the distinct ensembles and their counts."""

    names: list[str]
    ensembles: DataFrame
    model: KMeansModel | None

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        instruments: DataFrame,
        num_clusters: int = 16,
        seed: int = 0,
    ) -> EnsembleTypes:
        """Cluster the distinct ensembles, weighted by recording count. The corpus is scanned only once."""
        names = sorted(
            entry.instrument_name
            for entry in collect_list_entries(instruments.select("instrument_name"))
        )
        counts = _extract_ensembles(corpus, names).groupBy("ensemble").count()
        ensembles = materialize(counts.sortWithinPartitions("ensemble"), "ensembles")
        return cls(
            names,
            ensembles,
            fit_k_means(
                _with_features(ensembles, names), num_clusters, seed, weight="count"
            ),
        )

    def assign(self, corpus: DataFrame) -> DataFrame:
        """Return (source_rank, instrument_count, cluster) for listings that use any of the instruments."""
        clustered = self._with_cluster(_extract_ensembles(corpus, self.names))
        return clustered.select(
            "source_rank", F.size("ensemble").alias("instrument_count"), "cluster"
        )

    def profiles(self) -> DataFrame:
        """Return each cluster's recording count and the share of its recordings that use each instrument."""
        means = vector_to_array(
            Summarizer.mean(F.col("features"), F.col("count").cast("double"))
        )
        return (
            self._with_cluster(self.ensembles)
            .groupBy("cluster", "vocabulary")
            .agg(F.sum("count").alias("recordings"), means.alias("means"))
            .select(
                "cluster",
                "recordings",
                F.map_from_arrays("vocabulary", "means").alias("instrument_shares"),
            )
        )

    def _with_cluster(self, ensembles: DataFrame) -> DataFrame:
        return with_cluster(_with_features(ensembles, self.names), self.model)
