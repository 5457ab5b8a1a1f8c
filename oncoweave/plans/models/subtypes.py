"""Predict tumor subtypes from genomic calls for biopsies with inconclusive markers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.functions.subtypes import LUMINAL_A, LUMINAL_B, TRIPLE_NEGATIVE
from oncoweave.functions.text import position_in, text_array
from oncoweave.plans.models.training import (
    fit_classifier,
    report_metrics,
    save_model,
    split_by_participant,
)
from oncoweave.plans.views.alterations import get_biopsy_alterations
from oncoweave.plans.views.observations import BIOPSY_KEY
from oncoweave.plans.views.statuses import typed_biopsies
from oncoweave.sources.study import Study
from oncoweave.workspace import run_concurrently, materialize, resolve_output_folder

CLASSES = (LUMINAL_A, LUMINAL_B, TRIPLE_NEGATIVE)
NUM_HASH_FEATURES = 2**13


def predict_subtype_from_genomics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regularization: float = 0.003,
) -> DataFrame:
    """Train on gene alterations to predict the rule-based subtype of every biopsy with calls.

    Writes the ``model``, for use with :func:`score_biopsies`, to the output folder, along with
    ``metrics.json`` containing accuracy on held-out participants and the majority-class baseline.
    """
    study = Study(spark, data_dir)
    known_subtypes = typed_biopsies(study).withColumnRenamed("subtype", "known_subtype")
    biopsies = get_biopsy_alterations(study).join(
        known_subtypes, list(BIOPSY_KEY), "left"
    )
    biopsies = materialize(
        biopsies.withColumn("split", split_by_participant("known_subtype"))
    )

    label = position_in(CLASSES, "known_subtype") - 1
    model = fit_classifier(
        biopsies.filter("split = 'train'").select("alterations", label.alias("label")),
        spark.range(len(CLASSES), numPartitions=1).selectExpr(
            "array() alterations", "id label"
        ),
        [
            HashingTF(
                inputCol="alterations",
                outputCol="features",
                numFeatures=NUM_HASH_FEATURES,
            )
        ],
        regularization,
    )
    scored = score_biopsies(model, biopsies).drop("alterations")
    folder = resolve_output_folder(spark, output_dir, "predict_subtype_from_genomics")
    run_concurrently(
        spark,
        [
            lambda: save_model(spark, model, folder),
            lambda: _report_evaluation(scored, folder),
        ],
    )
    return scored.select(*BIOPSY_KEY, "split", "known_subtype", "predicted_subtype")


def score_biopsies(model: PipelineModel, biopsies: DataFrame) -> DataFrame:
    """Add ``predicted_subtype`` to rows with ``alterations`` (see ``get_biopsy_alterations``)."""
    predicted = F.get(text_array(CLASSES), F.col("prediction").cast("int"))
    return model.transform(biopsies).select(
        *biopsies.columns, predicted.alias("predicted_subtype")
    )


def _report_evaluation(scored: DataFrame, folder: str) -> None:
    class_counts = (
        scored.filter("split = 'test'")
        .groupBy("known_subtype")
        .agg(
            F.expr("count(1) AS size"),
            F.expr("count_if(predicted_subtype = known_subtype) hits"),
        )
        .collect()
    )
    total = sum(row.size for row in class_counts)
    report_metrics(
        scored.sparkSession,
        folder,
        test_rows=total,
        accuracy=sum(row.hits for row in class_counts) / total if total else None,
        commonest_share=(
            max(row.size for row in class_counts) / total if total else None
        ),
    )
