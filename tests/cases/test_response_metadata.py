"""Tests for column metadata in saved responses. All response bodies are synthetic."""

from datetime import datetime

import pytest

from oncoweave.errors import DataQualityError
from tests.comparison import assert_rows
from tests.studies import body, response


def column(name, caption, **overrides):
    return {"dataIndex": name, "header": caption, **overrides}


def test_column_check_reports_first_violation_per_caption(spark, run, study, out):
    columns = [
        column("a", "Hidden", hidden=True),
        column("b", "Twice"),
        column("c", "Twice"),
        column("d", "Absent"),
        column("e", "Null", hidden="true"),
        column("f", "Unneeded", hidden=True),
        column(7, "Undescribed"),
    ]
    study.add(
        "saved_responses",
        *[response(1, body([{"e": None}, {"D": 1}], columns))] * 2,
        response(2, body([], columns[3:5]), table="other"),
        response(3, "<html>"),
    )
    options = {
        "always_needed": ["Null"],
        "needed": {"receptor_results": ["Hidden", "Undescribed"]},
    }
    assert_rows(
        run("check_response_columns", output_dir=out, **options).drop("source_table"),
        [
            (1, "Hidden", True, "hidden"),
            (1, "Undescribed", True, "undescribed"),
            (1, "Twice", False, "ambiguous"),
            (1, "Absent", False, "absent"),
        ],
    )
    assert spark.read.parquet(str(out / "quarantine.parquet")).first().response_id == 3
    with pytest.raises(DataQualityError, match="Response 1: 'Absent' is absent"):
        run("check_response_columns", strict=True, **options)


def test_schema_drift_deduplicates_responses_and_catalog_uses_latest(run, study):
    study.add(
        "saved_responses",
        response(
            1, body([], [column("a", "New"), column("b", "B", hidden=True)]), 2022
        ),
        *[response(2, body([], [column("a", "Old")] * 2), 2020)] * 2,
        response(3, body([], [column("a", "Old")]), None),
        response(4, "", 2023),
        response(5, body([], [column("c", "C")]), table="calls"),
    )
    drift_df = run("response_schema_drift").filter("data_index = 'a'")
    assert_rows(
        drift_df.select("caption", "responses", "share", "last_seen"),
        [
            ("New", 1, 1 / 3, datetime(2022, 1, 1)),
            ("Old", 2, 2 / 3, datetime(2020, 1, 1)),
        ],
    )
    catalog_df = run("response_column_catalog").select("row_ord", "caption", "hidden")
    assert_rows(catalog_df, [(1, "C", False), (2, "New", False), (3, "B", True)])
