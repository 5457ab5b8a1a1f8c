"""Configuration for the main report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any

from oncoweave.functions.status import STANDARD_VOCABULARY, Vocabulary
from oncoweave.plans.views.observations import (
    COPY_NUMBER_PANEL,
    MARKER_PANEL,
    VARIANT_PANEL,
)


@dataclass(frozen=True)
class Panel:
    """The markers or genes to report for one assay, and the value columns to include for each.

    A value column may be specified by its storage name, readable name or caption.
    """

    members: Sequence[str]
    values: Sequence[str]
    reported_only: bool = False

    def __post_init__(self):
        if (
            isinstance(self.members, str)
            or isinstance(self.values, str)
            or not self.values
        ):
            raise ValueError(
                "A panel takes a list of members and a list of one or more values"
            )
        if not isinstance(self.reported_only, bool):
            raise ValueError(
                f"reported_only must be true or false, not {self.reported_only!r}"
            )


@dataclass(frozen=True)
class SummarySettings:
    """Report settings: the three panels, the status vocabulary and optional participant filters.

    The report includes all participants unless filtered by ``id_range`` (upper bound exclusive) or
    the ``participants`` list.
    """

    markers: Panel = Panel(MARKER_PANEL, ("status",))
    copy_numbers: Panel = Panel(
        COPY_NUMBER_PANEL, ("copy_number_result",), reported_only=True
    )
    variants: Panel = Panel(
        VARIANT_PANEL,
        ("variant_type", "protein_variant_type", "result_type"),
        reported_only=True,
    )
    vocabulary: Vocabulary = STANDARD_VOCABULARY
    id_range: tuple[int, int] | None = None
    participants: Sequence[int] | None = None

    def __post_init__(self):
        if self.markers.reported_only:
            raise ValueError("Marker results have no reported flag")
        if self.id_range is not None and [type(bound) for bound in self.id_range] != [
            int,
            int,
        ]:
            raise ValueError(f"id_range must be two integers, not {self.id_range!r}")
        if not all(
            isinstance(participant, int) for participant in self.participants or ()
        ):
            raise ValueError(
                f"participants must be a list of integers, not {self.participants!r}"
            )

    @classmethod
    def from_dict(cls, overrides: Mapping[str, Any]) -> SummarySettings:
        """Return the default settings with nested overrides applied, e.g. from parsed JSON."""
        return _apply_overrides(cls(), overrides)


def _apply_overrides(settings: Any, overrides: Mapping[str, Any]) -> Any:
    field_names = [field.name for field in fields(settings)]
    if not isinstance(overrides, Mapping) or set(overrides) - set(field_names):
        raise ValueError(
            f"Expected some of the settings {field_names}, not {overrides!r}"
        )
    changes = {}
    for name, value in overrides.items():
        default = getattr(settings, name)
        changes[name] = (
            _apply_overrides(default, value) if is_dataclass(default) else value
        )
    return replace(settings, **changes)
