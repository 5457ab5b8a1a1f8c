"""Global row numbering in sort order, without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoweave.llm.corpus import number_array
from oncoweave.workspace import materialize

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
ROW_BITS = 33


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add ``index_col``, a consecutive zero-based row index ordered by ``order_by``.

    The rows are range-partitioned, sorted and materialized, so the index is stable if an executor
    is lost. One count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, ROW_BITS).cast("int")
    counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    return with_ids.withColumn(
        index_col,
        number_array(offsets)[partition_id] + F.col(index_col) % (1 << ROW_BITS),
    )
