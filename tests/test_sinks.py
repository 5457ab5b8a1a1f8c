"""Tests for delimited file sinks, the table store and the shared scratch directory."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from oncoweave import files
from oncoweave.session import default_settings
from oncoweave.sinks.delimited import (
    read_delimited,
    write_delimited,
    write_report,
    write_partitioned_reports,
)
from oncoweave.sinks.store import Store
from oncoweave.workspace import (
    run_concurrently,
    materialize,
    shared_folder,
    short_lived_scratch,
)
from tests.awkward_rows import TEXTS
from tests.comparison import as_text, assert_rows, to_multiset, read_part_files


@pytest.mark.parametrize(("file_format", "separator"), [("CSV", ","), ("tsv", "\t")])
def test_delimited_round_trip_preserves_text(spark, out, file_format, separator):
    timestamps = [datetime(2020, 3, 8, 2, 30), datetime(2020, 1, 1, 0, 0, 0, 123_456)]
    rows = [(text, timestamps[n % 2], text) for n, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "a string, at timestamp_ntz, b string")
    header = ["Site, as Collected", "Est. [Time]", 'The "B"']
    write_delimited(df, str(out), file_format, header)

    actual_header, actual_rows = read_part_files(out, separator)
    assert (actual_header, to_multiset(actual_rows)) == (
        header,
        to_multiset(as_text(rows)),
    )
    assert_rows(
        read_delimited(spark, str(out), df.schema, file_format),
        [(a or None, at, b or None) for a, at, b in rows],
    )


def test_write_rejects_unknown_format_and_existing_directory(spark, out, tmp_path):
    with pytest.raises(ValueError, match="Unknown format"):
        write_delimited(spark.range(1), str(out), "xlsx")
    with pytest.raises(FileExistsError, match="already exists"):
        write_delimited(spark.range(1), str(tmp_path))


def test_replaces_output_only_on_success_and_keeps_backup(spark, out):
    report_dir = out / "report"
    write_delimited(spark.sql("SELECT 'old' AS a"), str(report_dir))
    with pytest.raises(PySparkException, match="broken"):
        failing_df = spark.range(1).selectExpr("string(raise_error('broken')) AS a")
        write_delimited(failing_df, str(report_dir), replace=True)
    assert read_part_files(report_dir) == (["a"], [["old"]])
    write_delimited(
        spark.sql("SELECT array('new') AS a"), str(report_dir), replace=True
    )
    assert read_part_files(report_dir) == (["a"], [['["new"]']])
    assert [read_part_files(backup) for backup in (out / "_replaced").iterdir()] == [
        (["a"], [["old"]])
    ]


def test_report_is_sorted_across_part_files(spark, out, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr("'x' AS value", "id * 7 % 500 AS key")
    write_report(df, str(out), ["key"], ["Value", "Key"])
    assert len(list(out.glob("part-*"))) > 1
    assert read_part_files(out) == (
        ["Key", "Value"],
        [[str(key), "x"] for key in range(500)],
    )


def test_skewed_partition_is_split_across_tasks_and_stays_sorted(spark, out):
    df = (
        spark.range(500)
        .selectExpr("id * 7 % 500 AS key")
        .withColumn("who", F.expr("key < 490"))
    )
    write_partitioned_reports(df, str(out), "who", ["key"], ["Key"])
    assert len(list((out / "who=true").glob("part-*"))) > 1
    assert read_part_files(out / "who=true") == (["Key"], as_text(zip(range(490))))
    assert read_part_files(out / "who=false") == (
        ["Key"],
        as_text(zip(range(490, 500))),
    )


def make_key_value_df(spark, values):
    return spark.sql(
        f"SELECT int(col1) AS key, string(col2) AS value FROM VALUES {values}"
    )


@pytest.mark.parametrize("pieces_per_generation", [2, 16])
def test_merge_inserts_updates_and_deletes(
    spark, out, monkeypatch, pieces_per_generation
):
    monkeypatch.setattr(
        "oncoweave.sinks.store.PIECES_PER_GENERATION", pieces_per_generation
    )
    loads = [
        "(1, 'a'), (2, 'b'), (NULL, 'n'), (5, 'e')",
        "(1, 'A'), (2, NULL), (3, 'c')",
    ]
    for load_id, values in enumerate([*loads, "(2, 'back'), (3, NULL), (NULL, 'N')"]):
        store = Store(spark, out)
        with store.load(str(load_id)):
            store.merge(
                "t",
                make_key_value_df(spark, values),
                ["key"],
                deleted=F.col("value").isNull(),
            )
    reopened_store = Store(spark, out)
    assert reopened_store.loads == ["0", "1", "2"]
    assert_rows(
        reopened_store.read("t"), [(1, "A"), (2, "back"), (None, "N"), (5, "e")]
    )


def test_store_compacts_incremental_loads(spark, out, monkeypatch):
    monkeypatch.setattr("oncoweave.sinks.store.PIECES_PER_GENERATION", 2)
    store = Store(spark, out)
    for load_id in range(6):
        with store.load(str(load_id)):
            store.append(
                "log", make_key_value_df(spark, f"({load_id}, 'x')"), split_by="value"
            )
            changes_df = make_key_value_df(
                spark, f"({load_id}, 'x'), ({load_id - 2}, NULL)"
            )
            store.merge(
                "last_two", changes_df, ["key"], deleted=F.col("value").isNull()
            )
    log_df = Store(spark, out).read("log")
    assert_rows(log_df, [(load_id, "x") for load_id in range(6)])
    assert len({file.rsplit("/", 1)[0] for file in log_df.inputFiles()}) == 2
    assert_rows(Store(spark, out).read("last_two"), [(4, "x"), (5, "x")])


def test_failed_load_rolls_back_and_can_be_retried(spark, out):
    store = Store(spark, out)
    with store.load("first"):
        store.append("t", make_key_value_df(spark, "(1, 'a')"))
    with pytest.raises(ZeroDivisionError), store.load("second"):
        store.append("t", make_key_value_df(spark, "(2, 'lost')"))
        raise ZeroDivisionError
    assert Store(spark, out).loads == ["first"]
    with store.load("second"):
        store.append("t", make_key_value_df(spark, "(2, 'b')"))
    assert_rows(Store(spark, out).read("t"), [(1, "a"), (2, "b")])


def test_store_rejects_duplicate_loads_write_conflicts_and_schema_or_setting_changes(
    spark, out
):
    store = Store(spark, out)
    concurrent_store = Store(spark, out)
    store.require_setting("panel", "a")
    with store.load("first"):
        store.append("t", make_key_value_df(spark, "(1, 'a')"))
    with pytest.raises(ValueError, match="already"), store.load("first"):
        pass
    with pytest.raises(FileExistsError), concurrent_store.load("other"):
        pass
    with pytest.raises(ValueError, match="is stored as"), store.load("second"):
        store.append("t", spark.range(1))
    with pytest.raises(ValueError, match="other panel settings"):
        Store(spark, out).require_setting("panel", "b")


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert shared_folder(spark).removeprefix("file:") in file


def test_short_lived_scratch_removes_only_its_own_tables(spark):
    def write_scratch_file():
        return materialize(spark.range(1).coalesce(1)).inputFiles()[0]

    outer_file = write_scratch_file()
    with short_lived_scratch():
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
    assert [files.exists(spark, file) for file in (outer_file, *scoped_files)] == [
        True,
        False,
        False,
    ]


def test_default_settings_are_temporary_and_do_not_override_session_config(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.parquet.columnarReaderBatchSize"
    original_values = [spark.conf.get(explicit_key), spark.conf.get(unset_key)]
    with default_settings(spark, {explicit_key: "3", unset_key: "5"}):
        assert [spark.conf.get(explicit_key), spark.conf.get(unset_key)] == [
            original_values[0],
            "5",
        ]
    assert [spark.conf.get(explicit_key), spark.conf.get(unset_key)] == original_values


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
