"""Validate that saved responses contain the columns required by downstream jobs."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.errors import DataQualityError
from oncoweave.functions.text import text_array
from oncoweave.sinks.tables import publish_table
from oncoweave.sources.responses import describe_responses, get_invalid_responses
from oncoweave.sources.study import Study
from oncoweave.sources.tables import SAVED_RESPONSES
from oncoweave.workspace import resolve_output_folder

REQUIRED_CAPTIONS = {
    "receptor_results": ("Date", "Marker", "Status"),
    "copy_number_calls": ("Collection Date", "Gene", "Copy Number Result"),
}

_PROBLEM_EXPR = """CASE
    WHEN NOT array_contains(described.caption, caption) THEN 'undescribed'
    WHEN size(shown) = 0 THEN 'hidden'
    WHEN size(shown) > 1 THEN 'ambiguous'
    WHEN row_count > 0 AND NOT array_contains(row_keys, shown[0].data_index) THEN 'absent'
    END AS problem"""


def check_response_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    always_needed: Sequence[str] = ("Participant ID", "Sample Code"),
    needed: Mapping[str, Sequence[str]] = REQUIRED_CAPTIONS,
    strict: bool = False,
) -> DataFrame:
    """Validate each saved response's required and visible captions, and return the failures.

    ``needed`` maps each source table to the captions it requires besides ``always_needed``. The
    ``problem`` is ``undescribed``, ``hidden``, ``ambiguous`` if multiple visible columns share the
    caption, or ``absent`` if there are rows but none has the column. Invalid responses are written
    to ``quarantine.parquet``. With ``strict``, any problem raises ``DataQualityError``.
    """
    responses = describe_responses(Study(spark, data_dir).read(SAVED_RESPONSES))
    folder = resolve_output_folder(spark, output_dir, "check_response_columns")
    publish_table(get_invalid_responses(responses), folder, "quarantine")

    required_by_table = {
        table: [*always_needed, *captions] for table, captions in needed.items()
    }
    required_map = F.from_json(
        F.lit(json.dumps(required_by_table)), "map<string, array<string>>"
    )
    problems = (
        responses.filter("sound")
        .withColumn(
            "wanted",
            F.coalesce(required_map[F.col("source_table")], text_array(always_needed)),
        )
        .withColumn(
            "described",
            F.expr("filter(columns, c -> isnotnull(c.data_index || c.caption))"),
        )
        .withColumn("visible", F.expr("filter(described, c -> NOT c.hidden)"))
        .withColumn("caption", F.expr("explode(array_union(wanted, visible.caption))"))
        .withColumn("shown", F.expr("filter(visible, c -> c.caption = caption)"))
        .withColumn("needed", F.expr("array_contains(wanted, caption)"))
        .selectExpr("response_id", "source_table", "caption", "needed", _PROBLEM_EXPR)
        .filter("problem IS NOT NULL")
    )
    if strict and (failure := problems.orderBy("response_id", "caption").first()):
        raise DataQualityError(
            f"Response {failure.response_id}: {failure.caption!r} is {failure.problem}"
        )
    return problems
