"""Metadata for tables, their columns and the lookup lists that decode them."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Key column of the participant list. Participant IDs are never replaced with labels.
PARTICIPANT_KEY = "ParticipantID"


@dataclass(frozen=True)
class Lookup:
    """Reference to the lookup list that maps a column's codes to labels.

    ``schema`` and ``key`` disambiguate lists with the same name. A key may be written as a path:
    ``marker/id`` resolves to ``id``. A list with a key may also be stored in a dedicated table.
    """

    list_name: str
    schema: str | None = None
    key: str | None = None

    @property
    def key_column(self) -> str | None:
        return self.key and self.key.split("/")[:2][-1]

    @property
    def applies(self) -> bool:
        return self.key_column != PARTICIPANT_KEY


@dataclass(frozen=True)
class ColumnDescription:
    """Display metadata for a stored column."""

    name: str
    caption: str
    lookup: Lookup | None = None
    hidden: bool = False

    @property
    def is_coded(self) -> bool:
        return self.lookup is not None and self.lookup.applies

    @property
    def readable_name(self) -> str:
        """The column name after decoding: ``gene_id`` and ``gene_key`` become ``gene``."""
        return re.sub("_(id|key)$", "", self.name) if self.is_coded else self.name

    def answers_to(self, name: str) -> bool:
        return name in (self.name, self.readable_name, self.caption)


@dataclass(frozen=True)
class TableSpec:
    """A study table's name, namespace, schema and default column descriptions."""

    name: str
    namespace: str
    schema: str
    columns: tuple[ColumnDescription, ...] = ()
    date_column: str | None = None

    def describe(self, name: str) -> ColumnDescription:
        """Find a column by its storage name, readable name or caption."""
        for column in self.columns:
            if column.answers_to(name):
                return column
        available_columns = ", ".join(column.readable_name for column in self.columns)
        raise ValueError(
            f"Unknown column {name!r} in {self.name}; it has: {available_columns}"
        )
