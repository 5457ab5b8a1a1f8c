"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR [--sequences]

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve the input columns. See each operator for how it handles null,
empty and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from oncoweave import files
from oncoweave.llm.bpe import load_tokenizer
from oncoweave.llm.corpus import read_documents
from oncoweave.llm.line_dedup import drop_duplicate_lines
from oncoweave.llm.near_duplicates import drop_near_duplicates
from oncoweave.llm.packing import materialize_plan, plan_sequences
from oncoweave.llm.queries import training_examples
from oncoweave.llm.secret_scan import redact_secrets
from oncoweave.llm.toxicity import drop_toxic
from oncoweave.session import build_session
from oncoweave.workspace import resolve_output_folder, short_lived_scratch


def filter_toxicity(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents similar to the corpus's toxic examples. Null text is treated as empty."""
    return drop_toxic(docs, training_examples(spark, corpus_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents. Rows left empty are kept."""
    return drop_duplicate_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words never count as duplicates."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace credentials with placeholders. All rows are kept, and null text stays null."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences. Null or empty text yields only an EOS token."""
    return plan_sequences(docs, load_tokenizer())


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``corpus_dir`` and return the final output.

    Each stage writes Parquet to a subdirectory of ``output_dir`` named after the stage, which the
    next stage reads. These subdirectories must not already exist.
    """
    output_root = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_documents(spark, corpus_dir)
    for name, stage in STAGES:
        path = files.join(output_root, name)
        with short_lived_scratch():
            stage(spark, docs, corpus_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def training_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Materialize the token sequences planned by a completed :func:`run` in ``output_dir``."""
    docs, plan = (
        spark.read.parquet(files.join(output_dir, name)) for name, _ in STAGES[-2:]
    )
    return materialize_plan(plan, docs, load_tokenizer())


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="where each stage's table is written")
    parser.add_argument(
        "--sequences", action="store_true", help="also write the token sequences"
    )
    arguments = parser.parse_args()
    session = build_session()
    run(session, arguments.corpus_dir, arguments.output_dir)
    if arguments.sequences:
        sequences = training_sequences(session, arguments.output_dir)
        sequences.write.parquet(files.join(arguments.output_dir, "sequences"))
