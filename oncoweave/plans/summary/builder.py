"""Build the query plan for the main report.

The three assays are unioned into one long-format table and pivoted together. This aligns them by
biopsy in a single pre-aggregated shuffle, whereas separate pivots would need two outer joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoweave.functions.names import quoted
from oncoweave.functions.subtypes import UNDETERMINED, Receptors
from oncoweave.operators.columns import (
    any_not_null,
    project_columns,
    stack_tables,
    filter_any_not_null,
)
from oncoweave.operators.dedupe import keep_last
from oncoweave.operators.filters import filter_reported
from oncoweave.operators.lookups import Lookups
from oncoweave.operators.pivot import pivot_cells
from oncoweave.plans.summary.layout import Assay, Layout
from oncoweave.plans.summary.settings import SummarySettings
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    LOCUS_COLUMNS,
    filter_valid_biopsy,
    filter_by_id_range,
    get_invalid_key_rows,
    filter_by_participants,
    with_key_validation,
)
from oncoweave.plans.views.statuses import RECEPTORS
from oncoweave.sources.study import Study
from oncoweave.sources.tables import LOOKUP_ENTRIES, OBSERVATION_TABLES
from oncoweave.specs import TableSpec

# Returns the rows of an observation table: the full table, one incremental load, or a stream.
RowSource = Callable[[TableSpec], DataFrame]


class SummaryBuilder:
    """Builds the report configured by ``settings`` from observation rows."""

    def __init__(
        self,
        lookups: Lookups,
        settings: SummarySettings | None = None,
        tables: Sequence[TableSpec] = OBSERVATION_TABLES,
    ):
        self.lookups = lookups
        self.settings = settings or SummarySettings()
        self.layout = Layout(self.settings, tables)

    @classmethod
    def for_study(
        cls, study: Study, settings: SummarySettings | None = None
    ) -> SummaryBuilder:
        """Create a builder whose panels can also use extra columns in the study's tables."""
        settings = settings or SummarySettings()
        study.check_columns([*OBSERVATION_TABLES, LOOKUP_ENTRIES])
        panels = (settings.markers, settings.copy_numbers, settings.variants)
        tables = map(
            study.including, OBSERVATION_TABLES, (panel.values for panel in panels)
        )
        return cls(study.lookups, settings, list(tables))

    def build(self, source: RowSource) -> DataFrame:
        """Build the report, with one row per biopsy that has at least one non-null value."""
        return self.report(self.observations(source))

    def observations(self, source: RowSource) -> DataFrame:
        """Return the report's input rows, typed, decoded and unioned. Supports streaming."""
        return stack_tables(
            self._long_form(assay, source) for assay in self.layout.assays
        )

    def rejected(self, source: RowSource) -> DataFrame:
        """Return the rows excluded only for an invalid participant id or date, with the reason."""
        return stack_tables(
            get_invalid_key_rows(
                with_key_validation(self._selected(assay, source), assay.table),
                assay.table,
            )
            for assay in self.layout.assays
        )

    def report(self, observations: DataFrame) -> DataFrame:
        """Build the report from the output of :meth:`observations`."""
        cell_names = [cell.name for cell in self.layout.cells]
        return filter_any_not_null(self.pivot(observations), cell_names)

    def pivot(self, observations: DataFrame) -> DataFrame:
        """Pivot ``observations`` to one report row per biopsy, even if all its values are null.

        A marker or copy-number cell comes from its last row, so a later null overwrites it. A gene
        can have several variants: each is deduplicated to its last row, and a cell then takes the
        last non-null value among those rows.
        """
        layout, by_locus = self.layout, F.col("by_locus")
        long_df = observations.filter(~by_locus).unionByName(
            keep_last(
                observations.filter(by_locus),
                [*BIOPSY_KEY, "attribute", *LOCUS_COLUMNS],
            )
        )
        # The subtype needs these statuses even if the settings select other marker values.
        receptor_cells = [
            layout.markers.cell(f"_{name}", name, "status") for name in RECEPTORS
        ]
        subtype = F.when(
            any_not_null(cell.name for cell in layout.marker_cells),
            Receptors(*(cell.name for cell in receptor_cells)).subtype(),
        )
        wide_df = pivot_cells(
            long_df, BIOPSY_KEY, "attribute", [*layout.cells, *receptor_cells]
        )
        return project_columns(wide_df.withColumn("subtype", subtype), layout.columns)

    def has_values(self) -> Column:
        """Return a predicate for pivoted rows with at least one non-null report cell."""
        return any_not_null(cell.name for cell in self.layout.cells)

    def is_unclassified(self) -> Column:
        """Whether a report row has markers, but too little information for a subtype."""
        receptors = Receptors(
            *(self.layout.status_column(name) or F.lit(None) for name in RECEPTORS)
        )
        return F.col("subtype").eqNullSafe(UNDETERMINED) & receptors.lacks_information()

    def _selected(self, assay: Assay, source: RowSource) -> DataFrame:
        member = assay.member
        df = filter_reported(source(assay.table), assay.panel.reported_only)
        df = self.lookups.where_label(
            df, member.name, member.lookup, assay.panel.members
        )
        if self.settings.id_range:
            df = filter_by_id_range(df, *self.settings.id_range)
        if self.settings.participants is not None:
            df = filter_by_participants(df, self.settings.participants)
        return df

    def _long_form(self, assay: Assay, source: RowSource) -> DataFrame:
        df = filter_valid_biopsy(self._selected(assay, source), assay.table)
        df = self.lookups.label(df, assay.member.name, assay.member.lookup, "member")
        df = self.lookups.decode_all(df, assay.values)
        value_columns = [value.name for value in assay.values]
        if assay is self.layout.markers:
            df = df.withColumn("status", self.settings.vocabulary.recode("status"))
            value_columns = list(dict.fromkeys([*value_columns, "status"]))
        return df.selectExpr(
            *BIOPSY_KEY,
            f"concat('{assay.attribute('')}', member) AS attribute",
            f"{bool(assay.locus)} AS by_locus",
            *assay.locus,
            "row_ord",
            *(
                f"{quoted(name)} AS {quoted(assay.value_column(name))}"
                for name in value_columns
            ),
        )
