"""Column layout of the main report: order, names and source values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from oncoweave.functions.names import (
    find_name_collisions,
    identifier,
    suffix_shared_names,
)
from oncoweave.operators.pivot import Cell, cell_caption
from oncoweave.plans.summary.settings import Panel, SummarySettings
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    BIOPSY_CAPTIONS,
    LOCUS_COLUMNS,
)
from oncoweave.sources.tables import OBSERVATION_TABLES
from oncoweave.specs import ColumnDescription, TableSpec

SUBTYPE_CAPTION = "Subtype"


@dataclass(frozen=True)
class Assay:
    """Maps one observation table to its report columns.

    ``name`` prefixes panel members and value columns to avoid collisions when the tables are
    unioned. ``locus`` lists the columns that distinguish findings for the same gene and biopsy.
    """

    name: str
    table: TableSpec
    member_column: str
    panel: Panel
    locus: tuple[str, ...] = ()

    @property
    def member(self) -> ColumnDescription:
        return self.table.describe(self.member_column)

    @property
    def values(self) -> list[ColumnDescription]:
        return list(
            dict.fromkeys(self.table.describe(value) for value in self.panel.values)
        )

    def attribute(self, member: str) -> str:
        return f"{self.name}:{member}"

    def value_column(self, value: str) -> str:
        return f"{self.name}_{value}"

    def cell(self, name: str, member: str, value: str) -> Cell:
        return Cell(
            name, self.attribute(member), self.value_column(value), bool(self.locus)
        )

    def captioned_cells(self) -> list[Cell]:
        """Return this assay's report columns, named by caption and sorted."""
        return sorted(
            self.cell(
                cell_caption(member, value.caption, len(self.values)),
                member,
                value.name,
            )
            for member in set(self.panel.members)
            for value in self.values
        )


class Layout:
    """Defines the report columns, in order: keys, markers, subtype, copy numbers and variants.

    ``captions`` are the report's headers and ``columns`` the matching DataFrame column names. A
    name shared by two panels is suffixed with ``_x`` in the first and ``_y`` in the second.
    """

    def __init__(
        self,
        settings: SummarySettings,
        tables: Sequence[TableSpec] = OBSERVATION_TABLES,
    ):
        marker_table, copy_number_table, variant_table = tables
        self.markers = Assay("marker", marker_table, "marker_id", settings.markers)
        self.assays = (
            self.markers,
            Assay("copies", copy_number_table, "gene_id", settings.copy_numbers),
            Assay("call", variant_table, "gene_id", settings.variants, LOCUS_COLUMNS),
        )
        cells, captions = [], []
        for assay in self.assays:
            assay_cells = assay.captioned_cells()
            prior_captions, assay_captions = suffix_shared_names(
                captions, [cell.name for cell in assay_cells]
            )
            cells, captions = cells + assay_cells, prior_captions + assay_captions
        self.cells = [
            cell._replace(name=identifier(name)) for cell, name in zip(cells, captions)
        ]
        self.marker_cells = self.cells[: len(self.markers.captioned_cells())]

        captions.insert(len(self.marker_cells), SUBTYPE_CAPTION)
        self.captions = [*BIOPSY_CAPTIONS, *captions]
        self.value_columns = [identifier(caption) for caption in captions]
        self.columns = [*BIOPSY_KEY, *self.value_columns]
        if collisions := find_name_collisions(self.columns):
            raise ValueError(
                f"The panels give report columns with the same name: {collisions}"
            )

    def status_column(self, marker: str) -> str | None:
        """Return the name of a marker's status column, or None if it is not in the report."""
        for cell in self.marker_cells:
            if cell == self.markers.cell(cell.name, marker, "status"):
                return cell.name
        return None
