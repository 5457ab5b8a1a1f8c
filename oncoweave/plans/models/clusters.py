"""Cluster participants by their gene alterations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncoweave.plans.views.alterations import participant_alterations
from oncoweave.sinks.tables import publish_table
from oncoweave.sources.study import Study
from oncoweave.workspace import materialize, resolve_output_folder


def cluster_genomic_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster participants by their alterations with k-means, to complement the subtypes.

    Each profile is a binary vector over all observed alterations. Writes each cluster's size and
    centroid (the fraction of members with each alteration) to ``cluster_centers.parquet``.
    """
    participants = materialize(participant_alterations(Study(spark, data_dir)))
    distinct_alterations = participants.select(F.explode("alterations")).distinct()
    # Safe to collect: at most three rows per gene, and the gene list does not grow with the study.
    vocabulary = sorted(row[0] for row in distinct_alterations.collect())
    if vocabulary:
        encoder = CountVectorizerModel.from_vocabulary(
            vocabulary, "alterations", "features"
        )
        profiles = encoder.transform(participants)
        kmeans = KMeans(
            k=clusters, seed=seed, maxIter=40, tol=0.003, predictionCol="cluster_no"
        )
        members = kmeans.fit(profiles).transform(profiles)
    else:
        members = participants.withColumn("cluster_no", F.lit(0))
    folder = resolve_output_folder(spark, output_dir, "cluster_genomic_profiles")
    publish_table(_compute_centroids(members), folder, "cluster_centers")
    return members.selectExpr(
        "participant", "size(alterations) AS alteration_count", "cluster_no"
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    # Append a null sentinel to every member's alterations so its count equals the cluster size.
    return (
        members.selectExpr(
            "cluster_no", "explode(array_append(alterations, NULL)) AS alteration"
        )
        .groupBy("cluster_no", "alteration")
        .count()
        .withColumn(
            "cluster_size", F.max("count").over(Window.partitionBy("cluster_no"))
        )
        .filter("alteration IS NOT NULL")
        .selectExpr(
            "cluster_no", "cluster_size", "alteration", "count / cluster_size AS share"
        )
    )
