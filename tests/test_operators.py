"""Tests for column, filter, lookup, join, deduplication and pivot operators on inline data."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oncoweave.operators import columns, filters, lookups
from oncoweave.operators.dedupe import keep_last, last_non_null
from oncoweave.operators.filters import Filter, apply_filters
from oncoweave.operators.joins import align_outer, join_on, join_tables
from oncoweave.operators.pivot import pivot_last
from oncoweave.sources.study import Study
from oncoweave.specs import ColumnDescription, Lookup
from tests.comparison import assert_rows
from tests.studies import lookup_entry

COLOR_LOOKUP = Lookup("color", "lists", "color/id")


@pytest.fixture(params=["inlined", "joined"])
def colors(request, spark, study, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(lookups, "INLINE_LIMIT", 2)
    study.add(
        "lookup_entries",
        lookup_entry("color", 1, "old"),
        lookup_entry("color", 1, "red"),
        lookup_entry("color", 1, "ignored", has_label=False),
        lookup_entry("color", 2, None),
        lookup_entry("color", 3, "ignored", has_label=False),
        lookup_entry("color", 5, "red"),
        lookup_entry("color", 6, "blue"),
        lookup_entry("color", None, "no code"),
        lookup_entry("color", 4, "elsewhere", list_schema="archive"),
    )
    return Study(spark, study.path).lookups


def test_decode_preserves_unmatched_codes_and_applies_null_labels(spark, colors):
    codes_df = spark.createDataFrame(
        [(code,) for code in (1, 1, 2, 3, 4, 9, None)], "code bigint"
    )
    actual_df = colors.label(
        colors.decode(codes_df, "code", COLOR_LOOKUP, "decoded"),
        "code",
        COLOR_LOOKUP,
        "label",
    )
    unmatched = [(code, str(code), None) for code in (3, 4, 9)]
    assert_rows(
        actual_df,
        [(1, "red", "red")] * 2 + [(2, None, None), (None, None, None), *unmatched],
    )


def test_decode_all_uses_per_column_lookups(spark, colors):
    df = spark.createDataFrame(
        [("1", 1, 1), ("01", 99, 1)], "`a.b` string, gene int, person int"
    )
    descriptions = [
        ColumnDescription("a.b", "Color", COLOR_LOOKUP),
        ColumnDescription("gene", "Gene", Lookup("gene", "lists", "id")),
        ColumnDescription(
            "person", "Person", Lookup("color", "lists", "ParticipantID")
        ),
    ]
    assert_rows(
        colors.decode_all(df, descriptions), [("red", "TP53", 1), ("01", "99", 1)]
    )


def test_filters_on_labels(spark, colors):
    df = spark.range(8)
    descriptions = [ColumnDescription("id", "Color", COLOR_LOOKUP)]

    def filter_by_label(operator, value):
        return apply_filters(
            df, [Filter("id/display_name", operator, value)], descriptions, colors
        )

    assert_rows(filter_by_label("in", ["red", "old", "3"]), [(1,), (5,)])
    assert_rows(filter_by_label("neq", "red"), [(6,)])
    assert_rows(filter_by_label("in", []), [])


@pytest.mark.parametrize(
    ("tests", "expected"),
    [
        ([Filter("x", "gte", 4)], [2, 3]),
        ([Filter("x", "neq", 4)], [1, 3]),
        ([Filter("x", "gt", "3.5"), Filter("x", "lt", 20)], [2]),
        ([Filter("x", "in", [3.5, 20])], [1, 3]),
        ([Filter("flag", "eq", "true")], [1]),
        ([Filter("at", "lte", datetime(2020, 3, 8, 2, 30))], [1]),
    ],
)
def test_filters_exclude_null_and_nan(spark, tests, expected):
    df = spark.sql(
        """SELECT * FROM VALUES (1, 3.5D, true, timestamp_ntz '2020-03-08 02:30:00'),
           (2, 4D, false, timestamp_ntz '2020-03-08 03:00:00'), (3, 20D, NULL, NULL),
           (4, double('nan'), NULL, NULL), (5, NULL, NULL, NULL) AS t(id, x, flag, at)"""
    )
    assert_rows(apply_filters(df, tests, [], None).select("id"), zip(expected))


def test_rejects_invalid_filters(spark):
    with pytest.raises(ValueError, match="Unknown operator"):
        Filter("id", "like", 1)
    with pytest.raises(ValueError, match="takes a list"):
        Filter("id", "in", "ab")
    for name in ("other", "id/display_name"):
        with pytest.raises(ValueError, match="Unknown column"):
            apply_filters(spark.range(1), [Filter(name, "eq", 1)], [], None)


def test_row_filter_helpers(spark):
    df = spark.range(4).selectExpr("id", "-id AS other")
    assert_rows(filters.filter_range(df, "id", 1, 3), [(1, -1), (2, -2)])
    assert filters.filter_equals(df, "id", "") is df
    assert_rows(filters.filter_equals(df, "id", 0), [(0, 0)])
    assert_rows(filters.slice_cohort(df, "id", [3, 3, 9]), [(3, -3)])
    assert_rows(filters.select_entity(df, "id", 2), [(-2,)])
    assert_rows(filters.select_entity(df, "id", 9), [])


def test_column_renames_are_simultaneous_and_validated(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    renamed_df = columns.rename_columns(df, {"a": "b", "b": "c.d"})
    assert renamed_df.first().asDict() == {"b": 1, "c.d": 2}
    with pytest.raises(ValueError, match="collide"):
        columns.rename_columns(df, {"a": "B"})
    with pytest.raises(ValueError, match="Unknown column"):
        columns.project_columns(df, ["A"])


def test_join_tables_suffixes_shared_columns_and_supports_null_safe_keys(spark):
    left_df = spark.sql(
        "SELECT * FROM VALUES ('x', 1), (NULL, 2) AS t(`Sample[ID]`, owner)"
    )
    right_df = spark.sql(
        "SELECT * FROM VALUES ('x', 3), (NULL, 4), (NULL, 5) AS t(ID, owner)"
    )
    joined_df = join_tables(left_df, right_df, ["Sample[ID]"], ["ID"])
    assert joined_df.columns == ["Sample[ID]", "owner_x", "ID", "owner_y"]
    assert_rows(joined_df, [("x", 1, "x", 3)])
    assert_rows(
        join_tables(left_df, right_df, ["Sample[ID]"], ["ID"], null_safe=True),
        [("x", 1, "x", 3), (None, 2, None, 4), (None, 2, None, 5)],
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(1, "a")]),
        ("left", [(1, "a"), (2, None), (None, None)]),
        ("left_semi", [(1,)]),
        ("left_anti", [(2,), (None,)]),
    ],
)
def test_null_join_keys_do_not_match_by_default(spark, how, expected):
    left_df = spark.sql("SELECT * FROM VALUES (1), (2), (NULL) AS t(key)")
    right_df = spark.sql("SELECT * FROM VALUES (1, 'a'), (NULL, 'b') AS t(key, value)")
    assert_rows(join_on(left_df, right_df, ["key"], how), expected)


def test_align_outer_returns_union_of_keys(spark):
    tables = [spark.range(n, n + 2).selectExpr("id", f"{n} AS EGFR") for n in range(3)]
    aligned_df = align_outer(tables, ["id"])
    assert aligned_df.columns == ["id", "EGFR_x", "EGFR_y", "EGFR"]
    assert_rows(
        aligned_df,
        [(0, 0, None, None), (1, 0, 1, None), (2, None, 1, 2), (3, None, None, 2)],
    )


def test_pivot_includes_all_panel_columns_and_drops_empty_rows(spark):
    df = spark.sql(
        """SELECT * FROM VALUES (1, 'K.67', 'a', 5, 1), (1, 'K.67', NULL, 6, 2),
           (2, 'K.67', NULL, NULL, 3), (NULL, 'K.67', 'b', 7, 4), (3, 'other', 'c', 8, 5)
           AS t(id, name, Text, Size, row_ord)"""
    )
    single_value_df = pivot_last(
        df, ["id"], "name", ["AR", "K.67"], ["Text"], ascending=False
    )
    assert single_value_df.columns == ["id", "K.67", "AR"]
    assert_rows(single_value_df, [(1, "a", None)])
    multi_value_df = pivot_last(df, ["id"], "name", ["K.67", "AR"], ["Text", "Size"])
    assert multi_value_df.columns == [
        "id",
        "AR Size",
        "AR Text",
        "K.67 Size",
        "K.67 Text",
    ]
    assert_rows(multi_value_df, [(1, None, None, 6, "a")])


NULLABLE_SMALL_INTS = st.one_of(st.none(), st.integers(0, 2))


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS),
        max_size=25,
    )
)
def test_keep_last_and_last_non_null_match_reference_implementation(spark, rows):
    last_rows, last_values = {}, {}
    for key, a, b in rows:
        last_rows[key] = (key, a, b)
        _, prev_a, prev_b = last_values.get(key, (key, None, None))
        last_values[key] = (key, prev_a if a is None else a, prev_b if b is None else b)
    indexed_rows = [(*row, index) for index, row in enumerate(rows)][::-1]
    df = spark.createDataFrame(
        indexed_rows, "key int, a int, b int, row_ord int"
    ).repartition(3)
    assert_rows(
        keep_last(keep_last(df, ["key"]), ["key"]).drop("row_ord"), last_rows.values()
    )
    assert_rows(last_non_null(df, ["key"], ["a", "b"]), last_values.values())
