"""Decode columns by replacing their codes with labels from a lookup list.

A code's *entry* is the last row of its list that has a label field, even if the label is null.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from oncoweave.functions.names import column
from oncoweave.functions.text import parse_lookup_code, text_array
from oncoweave.operators.joins import join_on
from oncoweave.specs import PARTICIPANT_KEY, ColumnDescription, Lookup

LIST_KEYS = ("list_schema", "list_name", "key_column")
OWN_LIST_COLUMNS = ("row_ord", "has_label", "display_name")
# Lists are inlined in the query plan if their combined row count is at most this limit.
INLINE_LIMIT = 50_000


def build_dictionary(
    entries: DataFrame, list_keys: Sequence[str] = LIST_KEYS
) -> DataFrame:
    """Return the latest ``label`` per list and ``code``, with ``entry_count`` before deduplication."""
    return (
        entries.filter("has_label AND code IS NOT NULL")
        .groupBy(*list_keys, "code")
        .agg(
            F.expr("max_by(display_name, row_ord) AS label"),
            F.expr("count(1) AS entry_count"),
        )
    )


class Lookups:
    """The lookup lists of a study. No method ever duplicates input rows.

    Small lists are inlined as literals: decoding is an array access, and a filter on labels becomes
    a filter on codes that is pushed down to the scan. Above ``INLINE_LIMIT`` rows, and for a list
    with a wide code range, an equivalent join is used instead.

    ``own_list`` returns the dedicated table of a list that is not stored in ``entries``, because it
    grows with the study or has string keys. Such a list is always joined, by exact string match.
    """

    def __init__(
        self,
        entries: DataFrame,
        own_list: Callable[[Lookup], DataFrame | None] = lambda _: None,
    ):
        self.entries = entries
        self._own_list = cache(own_list)

    def rows(self, lookup: Lookup) -> DataFrame:
        """Return all rows of one list, with its key as ``code``."""
        if (lookup_df := self._own_list(lookup)) is not None:
            code = column(lookup.key_column).cast("string").alias("code")
            return lookup_df.select(code, *OWN_LIST_COLUMNS)
        df = self.entries
        for name, value in _list_key_values(lookup).items():
            df = df.filter(F.col(name) == value)
        return df

    def label(
        self,
        df: DataFrame,
        name: str,
        lookup: Lookup,
        alias: str,
        hot_codes: bool = True,
    ) -> DataFrame:
        """Add the label of the code in ``name`` as ``alias``; null if the code has none.

        With ``hot_codes=False`` the join skips skew handling, which saves a shuffle of the list.
        """
        return self._translate(
            df, name, lookup, alias, keep_unlisted=False, hot_codes=hot_codes
        )

    def decode(
        self, df: DataFrame, name: str, lookup: Lookup, alias: str | None = None
    ) -> DataFrame:
        """Replace each code with its label, even if null. Unmatched codes are kept as strings."""
        return self._translate(df, name, lookup, alias or name, keep_unlisted=True)

    def decode_all(
        self, df: DataFrame, columns: Sequence[ColumnDescription]
    ) -> DataFrame:
        """Decode every visible coded column in place, using that column's lookup list."""
        for column_spec in columns:
            if column_spec.is_coded and not column_spec.hidden:
                df = self.decode(df, column_spec.name, column_spec.lookup)
        return df

    def where_label(
        self, df: DataFrame, name: str, lookup: Lookup, labels: Sequence[str]
    ) -> DataFrame:
        """Keep the rows whose code in ``name`` has one of ``labels``. Null labels never match."""
        code = self.code(df, name, lookup)
        mapping = self._inlined(lookup)
        if mapping is not None:
            targets = set(labels) - {None}
            return df.filter(
                code.isin([key for key, label in mapping.items() if label in targets])
            )
        codes = self._dictionary(lookup).filter(F.col("_label").isin(list(labels)))
        return join_on(
            df.withColumn("_code", code), codes, ["_code"], "left_semi"
        ).drop("_code")

    def where_decoded(
        self, df: DataFrame, name: str, lookup: Lookup, values: Sequence[str]
    ) -> DataFrame:
        """Keep the rows whose code in ``name`` decodes to one of ``values``, leaving it encoded.

        Unlike :meth:`where_label`, this also matches a code with no entry by its decimal string.
        """
        mapping = self._inlined(lookup)
        if mapping is None or not isinstance(df.schema[name].dataType, IntegralType):
            decoded = self.decode(df, name, lookup, "_decoded")
            return decoded.filter(F.col("_decoded").isin(list(values))).drop("_decoded")
        targets = {str(value) for value in values if value is not None}
        numeric_targets = {
            int(text): text
            for text in targets
            if re.fullmatch("0|-?[1-9][0-9]{,18}", text)
        }
        codes = [
            code
            for code, text in (numeric_targets | mapping).items()
            if text in targets
        ]
        return df.filter(
            column(name).isin([code for code in codes if -(2**63) <= code < 2**63])
        )

    def code(self, df: DataFrame, name: str, lookup: Lookup) -> Column:
        """Return column ``name`` converted to the list's code type."""
        if self._own_list(lookup) is not None:
            return column(name).cast("string")
        if isinstance(df.schema[name].dataType, IntegralType):
            return column(name)
        return parse_lookup_code(column(name).cast("string"))

    def decode_by_row(self, df: DataFrame, name: str, lookup: Column) -> DataFrame:
        """Decode a string column whose lookup list varies by row.

        ``lookup`` is a struct of ``list_schema``, ``list_name`` and ``key``, or null for no list.
        """
        key = F.substring_index(F.substring_index(lookup["key"], "/", 2), "/", -1)
        join_keys = {
            "_schema": lookup["list_schema"],
            "_list": lookup["list_name"],
            "_key": key,
            "_code": column(name),
        }
        dictionary = (
            build_dictionary(
                self.entries.filter(F.col("key_column") != PARTICIPANT_KEY)
            )
            .selectExpr(*LIST_KEYS, "string(code)", "label", "true")
            .toDF(*join_keys, "_label", "_listed")
        )
        joined = join_on(df.withColumns(join_keys), dictionary, list(join_keys), "left")
        decoded = F.when(F.col("_listed"), F.col("_label")).otherwise(column(name))
        return joined.withColumn(name, decoded).drop(*dictionary.columns)

    def _translate(
        self,
        df: DataFrame,
        name: str,
        lookup: Lookup,
        alias: str,
        keep_unlisted: bool,
        hot_codes: bool = True,
    ) -> DataFrame:
        code = self.code(df, name, lookup)
        fallback = (column(name) if keep_unlisted else F.lit(None)).cast("string")
        mapping = self._inlined(lookup)
        if mapping == {}:
            return df.withColumn(alias, fallback)
        if mapping and max(mapping) - min(mapping) < INLINE_LIMIT:
            fill = str if keep_unlisted else lambda _: None
            return df.withColumn(
                alias, _lookup_by_code(code, mapping, fill).otherwise(fallback)
            )
        dictionary = self._dictionary(lookup)
        join = join_on if hot_codes else DataFrame.join
        joined = join(df.withColumn("_code", code), dictionary, ["_code"], "left")
        decoded = F.when(F.col("_listed"), F.col("_label")).otherwise(fallback)
        return joined.withColumn(alias, decoded).drop(*dictionary.columns)

    def _dictionary(self, lookup: Lookup) -> DataFrame:
        return build_dictionary(self.rows(lookup), ()).selectExpr(
            "code AS _code", "label AS _label", "true AS _listed"
        )

    @cached_property
    def _short_entries(self) -> list[Row] | None:
        rows = self.entries.filter("has_label AND code IS NOT NULL").take(
            INLINE_LIMIT + 1
        )
        if len(rows) > INLINE_LIMIT:
            return None
        return sorted(rows, key=lambda row: row.row_ord)

    def _inlined(self, lookup: Lookup) -> dict[int, str | None] | None:
        if self._own_list(lookup) is not None or self._short_entries is None:
            return None
        key_values = _list_key_values(lookup).items()
        return {
            row.code: row.display_name
            for row in self._short_entries
            if all(row[name] == value for name, value in key_values)
        }


def _list_key_values(lookup: Lookup) -> dict[str, str]:
    parts = zip(LIST_KEYS, (lookup.schema, lookup.list_name, lookup.key_column))
    return {name: value for name, value in parts if value is not None}


def _lookup_by_code(
    code: Column, mapping: dict[int, str | None], fill: Callable[[int], str | None]
) -> Column:
    """Look up ``code`` in a literal array of labels, using ``fill`` for gaps in the code range."""
    low, high = min(mapping), max(mapping)
    labels = text_array([mapping.get(key, fill(key)) for key in range(low, high + 1)])
    return F.when(code.between(low, high), F.get(labels, (code - low).cast("int")))
