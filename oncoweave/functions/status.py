"""Normalization of lab-reported marker statuses to Positive and Negative."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from oncoweave.functions.names import column

POSITIVE = "Positive"
NEGATIVE = "Negative"


def recode(value: Column | str, synonyms: Mapping[str, Sequence[str]]) -> Column:
    """Map values that exactly match a synonym to its label; other values pass through.

    Mappings are applied in order, each to the result of the previous one.
    """
    value = column(value)
    for label, aliases in synonyms.items():
        value = F.when(value.isin(list(aliases)), label).otherwise(value)
    return value


def is_positive_or_negative(status: Column | str) -> Column:
    """Return whether a recoded status is Positive or Negative."""
    return column(status).isin(POSITIVE, NEGATIVE)


@dataclass(frozen=True)
class Vocabulary:
    """Raw status values grouped by category. Values are matched exactly.

    ``missing`` is only used by the data quality reports; recoding leaves these values unchanged.
    """

    positive: Sequence[str] = ("Positive", "High Expression")
    negative: Sequence[str] = ("Negative", "Equivocal", "Low Expression")
    missing: Sequence[str] = ("Insufficient", "NA", "N/A", "null", "")

    def recode(self, status: Column | str) -> Column:
        return recode(status, {POSITIVE: self.positive, NEGATIVE: self.negative})


STANDARD_VOCABULARY = Vocabulary()
