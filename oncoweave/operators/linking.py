"""Three-way join of libraries, specimens and results.

Libraries have a participant and a specimen id, specimens a specimen id and a date, and results a
participant and a date. Joining them in that order would build the Cartesian product of libraries
and specimens for each placeholder id, such as null or "unknown", only for the second join to
discard nearly every pair. This implementation scales with the size of the inputs and the output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoweave.operators.columns import all_not_null
from oncoweave.operators.joins import join_many_to_many, join_on, semi_join
from oncoweave.workspace import run_concurrently, materialize, materialize_with_count


@dataclass(frozen=True)
class Linkage:
    """The names of the three join key columns, and whether the joins are null-safe.

    A specimen id with more than ``date_limit`` dates is treated as a placeholder. This affects only
    the join strategy, not the result.
    """

    participant: str
    specimen: str
    date: str
    null_safe: bool = False
    date_limit: int = 16

    def link(
        self, libraries: DataFrame, specimens: DataFrame, results: DataFrame
    ) -> DataFrame:
        """Join each library to its participant's results on the dates of its specimen id.

        All columns of libraries and results are kept, and duplicate rows are removed.
        """
        # The libraries are joined back last, because that join fans out rows.
        keys = (self.participant, self.specimen)
        dates = self._dates(specimens)
        distinct_libraries, placeholders = run_concurrently(
            libraries.sparkSession,
            [
                lambda: materialize(libraries.distinct()),
                lambda: self._placeholders(dates),
            ],
        )
        matches = self._search(
            distinct_libraries.select(*keys).distinct(), dates, placeholders, results
        )
        return join_many_to_many(
            distinct_libraries, materialize(matches.distinct()), keys, self.null_safe
        )

    def link_few(
        self, libraries: DataFrame, specimens: DataFrame, results: DataFrame
    ) -> DataFrame:
        """Like :meth:`link`, for a small subset of libraries. Avoids shuffling unrelated rows."""
        libraries = materialize(libraries)
        return self.link(
            libraries,
            semi_join(specimens, libraries, [self.specimen], self.null_safe),
            semi_join(results, libraries, [self.participant], self.null_safe),
        )

    def results_for(
        self, ids: DataFrame, specimens: DataFrame, results: DataFrame
    ) -> DataFrame:
        """Like :meth:`link`, for distinct (participant, specimen id) pairs."""
        dates = self._dates(specimens)
        return self._search(ids, dates, self._placeholders(dates), results)

    def _dates(self, specimens: DataFrame) -> DataFrame:
        dates = specimens.select(self.specimen, self.date).distinct()
        return dates if self.null_safe else dates.filter(all_not_null(dates.columns))

    def _placeholders(self, dates: DataFrame) -> DataFrame | None:
        counts = dates.groupBy(self.specimen).count()
        placeholders, placeholder_count = materialize_with_count(
            counts.filter(F.col("count") > self.date_limit)
        )
        return placeholders if placeholder_count else None

    def _search(
        self,
        ids: DataFrame,
        dates: DataFrame,
        placeholders: DataFrame | None,
        results: DataFrame,
    ) -> DataFrame:
        """Match ids to results, joining regular ids to dates first and placeholders to results first."""
        if placeholders is None:
            ids_with_dates = self._join(ids, dates, self.specimen)
            return self._join(ids_with_dates, results, self.participant, self.date)
        regular_ids = self._join(ids, placeholders, self.specimen, how="left_anti")
        placeholder_ids = self._join(ids, placeholders, self.specimen, how="left_semi")
        placeholder_dates = self._join(
            dates, placeholders, self.specimen, how="left_semi"
        )
        candidates = self._join(results, placeholder_ids, self.participant)
        matches = self._join(
            candidates, placeholder_dates, self.specimen, self.date, how="left_semi"
        )
        return self._search(regular_ids, dates, None, results).unionByName(matches)

    def _join(
        self, left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
    ) -> DataFrame:
        return join_on(left, right, keys, how, self.null_safe)
