"""Column name helpers. Captions contain spaces, dots, brackets and commas, so need escaping."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: Column | str) -> Column:
    """Return the column with this literal name, without treating dots as nested field access."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def identifier(caption: str) -> str:
    """Convert a caption to a column name: ``Ki-67`` to ``ki67``, ``TP53 Type`` to ``tp53_type``."""
    return re.sub(r"\W", "", caption.lower().replace(" ", "_"))


def find_name_collisions(names: Sequence[str]) -> list[str]:
    """Return the names that collide under Spark's case-insensitive column resolution."""
    counts = Counter(name.lower() for name in names)
    return [name for name in names if counts[name.lower()] > 1]


def suffix_shared_names(
    left: Sequence[str], right: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Suffix overlapping column names with ``_x`` on the left and ``_y`` on the right."""
    shared = {name.lower() for name in left} & {name.lower() for name in right}
    return (
        [f"{name}_x" if name.lower() in shared else name for name in left],
        [f"{name}_y" if name.lower() in shared else name for name in right],
    )
