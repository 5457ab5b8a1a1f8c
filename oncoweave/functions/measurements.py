"""Normalization of numeric variant call measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oncoweave.functions.names import column


def as_fraction(value: Column | str) -> Column:
    """Normalize to [0, 1], treating values in (1, 100] as percentages; null if out of range."""
    value = column(value)
    return F.when(value.between(0, 1), value).when(value.between(1, 100), value / 100)
