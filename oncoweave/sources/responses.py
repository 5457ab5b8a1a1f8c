"""Saved study server responses: JSON documents containing rows and column metadata.

A response is a row of ``response_id``, ``source_table``, ``fetched_at`` and ``body``. Each body is
parsed by a single task, so parallelism is limited by the number of responses.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.operators.columns import with_columns_no_pushdown
from oncoweave.session import default_settings
from oncoweave.workspace import materialize

# Column metadata fields use the variant type to distinguish "true" from true, and 7 from "7".
BODY_SCHEMA = """
    columnModel array<struct<dataIndex: variant, header: variant, hidden: variant>>,
    metaData struct<fields: array<struct<name: variant, lookup: variant>>>,
    rows array<map<string, string>>"""
# A body can reach 0.5 MB, so Spark's default batch of 4,096 rows could use 2 GB of memory.
SMALL_READ_BATCHES = {"spark.sql.parquet.columnarReaderBatchSize": "64"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_response_files(
    spark: SparkSession, paths: str | list[str], source_table: str
) -> DataFrame:
    """Read a folder or list of ``*.json`` files, each holding one response for ``source_table``.

    A numeric file name, such as ``17.json``, is used as the ``response_id``; any other name is
    hashed. ``fetched_at`` is the file's modification time in UTC.
    """
    file_name = F.col("_metadata.file_name")
    numeric_id = F.regexp_extract(
        file_name, r"\A(0|[1-9][0-9]{0,17})\.json\z", 1
    ).try_cast("long")
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return spark.read.text(paths, wholetext=True, pathGlobFilter="*.json").select(
        F.coalesce(numeric_id, F.xxhash64(file_name)).alias("response_id"),
        F.lit(source_table).alias("source_table"),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("fetched_at"),
        F.col("value").alias("body"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate and parse the responses, materializing the result in the shared folder.

    A body is valid (``sound``) if it is exactly one JSON object whose ``columnModel``,
    ``metaData.fields`` and ``rows`` are arrays of objects. Valid responses get ``rows`` and
    ``columns``, which holds each column's ``data_index``, ``caption``, ``hidden`` and ``lookup``.
    Invalid responses keep their ``body`` so that they can be quarantined.
    """
    # Duplicates match in every column, so distinct() drops them by hash aggregation as they are
    # read. Picking one row per id would instead sort all of the bodies.
    with default_settings(responses.sparkSession, SMALL_READ_BATCHES):
        return materialize(_parse(responses.distinct()))


def describe_responses(responses: DataFrame) -> DataFrame:
    """Parse like :func:`parse_responses`, with ``row_count`` and ``row_keys`` instead of ``rows``.

    The result is small, so it is deduplicated after parsing and valid bodies are never shuffled.
    """
    summaries = _parse(responses).withColumns(
        {
            "row_count": F.array_size("rows"),
            "row_keys": F.expr(
                "array_distinct(flatten(transform(rows, row -> map_keys(row))))"
            ),
        }
    )
    with default_settings(responses.sparkSession, SMALL_READ_BATCHES):
        return materialize(summaries.drop("rows").distinct())


def get_invalid_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their raw bodies."""
    return parsed.filter("NOT sound").select(
        "response_id", "source_table", "fetched_at", "body"
    )


def response_rows(parsed: DataFrame, *carried: str) -> DataFrame:
    """Explode ``rows`` into a 1-based ``row_no`` and ``row``, a map of string values."""
    return parsed.select(
        "response_id",
        "source_table",
        "fetched_at",
        *carried,
        F.posexplode("rows").alias("row_no", "row"),
    ).withColumn("row_no", F.col("row_no") + 1)


def row_value(key: Column | str) -> Column:
    """Return the string value for ``key`` in ``row``, or null if it is missing or JSON null."""
    return F.try_element_at("row", F.lit(key))


def _parse(responses: DataFrame) -> DataFrame:
    # from_json ignores anything after the first value. Wrap the body in an array that ends with a
    # sentinel, so trailing text either fails to parse or appears as an extra element.
    wrapped_body = F.expr("""concat('[', body, ',{"checksum":', crc32(body), '}]')""")
    values = F.from_json(
        wrapped_body,
        f"array<struct<{BODY_SCHEMA}, checksum bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    parsed = with_columns_no_pushdown(responses, values=values)

    document = F.get("values", 0)
    model = document["columnModel"]
    fields = document["metaData"]["fields"]
    rows = document["rows"]
    checks = [F.expr("size(values) = 2 AND get(values, 1).checksum = crc32(body)")]
    checks += [
        F.forall(array, lambda item: item.isNotNull())
        for array in (model, fields, rows)
    ]
    validated_df = with_columns_no_pushdown(
        parsed, sound=reduce(and_, checks).eqNullSafe(True)
    )

    is_valid = F.col("sound")
    return validated_df.select(
        "response_id",
        "source_table",
        "fetched_at",
        "sound",
        F.when(~is_valid, F.col("body")).alias("body"),
        F.when(is_valid, _parse_column_descriptions(model, fields)).alias("columns"),
        F.when(is_valid, rows).alias("rows"),
    )


def _cast_if_type(value: Column, sql_type: str) -> Column:
    return F.when(F.schema_of_variant(value) == sql_type, value.try_cast(sql_type))


def _parse_column_descriptions(model: Column, fields: Column) -> Column:
    """Parse each column model entry, attaching the last lookup in ``fields`` for that column."""

    def has_lookup_for(field: Column, name: Column) -> Column:
        is_object = F.schema_of_variant(field["lookup"]).startswith("OBJECT")
        return is_object.eqNullSafe(True) & (
            _cast_if_type(field["name"], "STRING") == name
        )

    def parse_lookup(field: Column) -> Column:
        json_paths = {
            "list_schema": "$.schema",
            "list_name": "$.queryName",
            "key": "$.keyColumn",
        }
        return F.struct(
            *(
                F.try_variant_get(field["lookup"], path, "string").alias(name)
                for name, path in json_paths.items()
            )
        )

    def parse_column(element: Column) -> Column:
        name = _cast_if_type(element["dataIndex"], "STRING")
        lookups = F.transform(
            F.filter(fields, lambda field: has_lookup_for(field, name)), parse_lookup
        )
        return F.struct(
            name.alias("data_index"),
            _cast_if_type(element["header"], "STRING").alias("caption"),
            _cast_if_type(element["hidden"], "BOOLEAN")
            .eqNullSafe(True)
            .alias("hidden"),
            F.try_element_at(lookups, F.lit(-1)).alias("lookup"),
        )

    return F.transform(model, parse_column)
