"""Shared helpers for supervised models: train/test split, fitting, persistence and metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave import files
from oncoweave.sinks.replacing import new_output
from oncoweave.workspace import materialize

log = logging.getLogger(__name__)


def split_by_participant(label: str) -> Column:
    """Assign a split: ``unlabeled``, ``test`` for every fifth participant, or else ``train``.

    Splitting by participant prevents one person's findings from leaking between train and test.
    """
    return (
        F.when(F.col(label).isNull(), "unlabeled")
        .when(F.col("participant") % 5 == 0, "test")
        .otherwise("train")
    )


def fit_classifier(
    examples: DataFrame,
    prior_examples: DataFrame,
    encoders: Sequence[Transformer],
    regularization: float,
) -> PipelineModel:
    """Fit a logistic regression for ``label`` on the ``features`` that ``encoders`` produce.

    Duplicate ``examples`` are first aggregated into weighted rows, so each optimizer iteration
    reads only distinct rows. ``prior_examples`` has one featureless example per class. These act
    as a weak prior, keeping the model defined when the training set is empty or lacks a class.
    """
    weighted = examples.unionByName(prior_examples).groupBy(*examples.columns).count()
    encoded = PipelineModel(list(encoders)).transform(materialize(weighted))
    estimator = LogisticRegression(
        weightCol="count",
        regParam=regularization,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return PipelineModel([*encoders, estimator.fit(encoded)])


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    with new_output(spark, files.join(folder, "model"), replace=True) as path:
        model.save(path)


def load_model(folder: str) -> PipelineModel:
    """Load the model from a training job's output folder."""
    return PipelineModel.load(files.join(folder, "model"))


def report_metrics(spark: SparkSession, folder: str, **metrics: float | None) -> None:
    """Log the quality on the test rows and write it to ``metrics.json``."""
    log.info("Quality on the test rows: %s", metrics)
    with new_output(spark, files.join(folder, "metrics.json"), replace=True) as path:
        files.write_text(spark, path, json.dumps(metrics))
