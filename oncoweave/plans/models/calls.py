"""Predict which variant calls the lab will report, to prioritize them for review."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.functions.measurements import as_fraction
from oncoweave.operators.lookups import Lookups
from oncoweave.operators.sequences import Ordering
from oncoweave.plans.models.training import (
    fit_classifier,
    load_model,
    report_metrics,
    save_model,
    split_by_participant,
)
from oncoweave.plans.views.observations import filter_valid_participant
from oncoweave.sources.study import Study
from oncoweave.sources.tables import GENE, SEQUENCE_VARIANTS, VARIANT_TYPE
from oncoweave.workspace import materialize, resolve_output_folder

# Both measurements are binned so their effects can be nonlinear and nulls contribute nothing.
BIN_COLUMNS = ("fraction_band", "depth_band")
FEATURES = ("gene", "variant_type", "protein_variant_type", "result_type", *BIN_COLUMNS)
NUM_HASH_FEATURES = 2**13


def predict_call_reported(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regularization: float = 1e-4,
) -> DataFrame:
    """Train a classifier and return each variant call's probability of being reported as ``score``.

    Writes the ``model``, for use with :func:`score_calls`, to the output folder, along with
    ``metrics.json`` containing the ROC AUC on held-out participants.
    """
    study = Study(spark, data_dir)
    calls = filter_valid_participant(study.read(SEQUENCE_VARIANTS))
    calls = calls.withColumn("split", split_by_participant("reported"))
    training = _with_features(calls.filter("split = 'train'"), study.lookups)
    hasher = FeatureHasher(
        inputCols=list(FEATURES),
        categoricalCols=list(BIN_COLUMNS),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    model = fit_classifier(
        training.selectExpr(*FEATURES, "bigint(reported) AS label"),
        spark.range(2, numPartitions=1).selectExpr(
            *(f"NULL {f}" for f in FEATURES), "id label"
        ),
        [hasher],
        regularization,
    )
    folder = resolve_output_folder(spark, output_dir, "predict_call_reported")
    save_model(spark, model, folder)
    # Reload: a newly fitted binary model references the session, which is not always serializable.
    scored = score_calls(load_model(folder), calls, study.lookups)
    scored = materialize(scored.select("row_ord", "split", "reported", "score"))
    test_count, roc_auc = _compute_roc_auc(scored.filter("split = 'test'"))
    report_metrics(spark, folder, test_rows=test_count, area_under_roc=roc_auc)
    return scored


def score_calls(model: PipelineModel, calls: DataFrame, lookups: Lookups) -> DataFrame:
    """Add a ``score`` column to a DataFrame with the ``sequence_variants`` schema."""
    scored = model.transform(_with_features(calls, lookups))
    return scored.select(
        *calls.columns, vector_to_array("probability")[1].alias("score")
    )


def _with_features(calls: DataFrame, lookups: Lookups) -> DataFrame:
    calls = lookups.decode(calls, "gene_id", GENE, "gene")
    calls = lookups.decode(calls, "variant_type_id", VARIANT_TYPE, "variant_type")
    # The square root narrows the bins at low fractions, where reporting decisions change fastest.
    fraction_bin = F.floor(12 * F.sqrt(as_fraction("allele_fraction")))
    return calls.withColumns(
        dict(zip(BIN_COLUMNS, (fraction_bin, F.floor(F.log2("read_depth")))))
    )


def _compute_roc_auc(scored: DataFrame) -> tuple[int, float | None]:
    """Return the row count and exact ROC AUC, treating reported calls as the positive class."""
    score_counts = scored.groupBy("split", "score").agg(
        F.expr("count_if(reported) AS reported"),
        F.expr("count_if(NOT reported) AS unreported"),
    )
    cumulative_counts = Ordering(["split"], "score", F.round("score", 5)).apply(
        score_counts,
        lambda df, ordering: ordering.running_total(df, "so_far", F.col("unreported")),
    )
    concordant_pairs = "sum(reported * (so_far - unreported / 2))"
    return cumulative_counts.selectExpr(
        "coalesce(sum(reported + unreported), 0)",
        f"try_divide({concordant_pairs}, 1D * sum(reported) * sum(unreported))",
    ).first()
