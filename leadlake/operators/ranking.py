"""Order-dependent numbering and running values without a single-task window.

A window without ``partitionBy`` runs in one task. Both helpers here instead
range-partition and sort the rows in parallel, checkpoint the sorted ranges
so their boundaries stay fixed, compute the value inside each range, and add
a carry from the earlier ranges. The carry table has one row per range and is
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def _sorted_ranges(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    return ordered.withColumns({"_p": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}).withColumn(
        "_i", F.col("_id") - F.shiftleft(F.col("_p").cast("long"), 33)
    )


def _earlier(per_range: DataFrame, value: str, combine) -> DataFrame:
    """For each range, ``combine`` of ``value`` over all earlier ranges (NULL for the first)."""
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    return per_range.select("_p", combine(value).over(before).alias("_carry"))


def surrogate_key(df: DataFrame, order_by: str | Sequence[str], name: str = "sk") -> DataFrame:
    """Number the rows 1..N in ascending order of ``order_by`` (code point order, NULLs first)."""
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    located = _sorted_ranges(df, cols)
    sizes = located.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _earlier(sizes, "_n", F.sum)
    numbered = located.join(F.broadcast(offsets), "_p")
    rank = F.col("_i") + F.coalesce(F.col("_carry"), F.lit(0).cast("long")) + 1
    return numbered.select(*df.columns, rank.cast("int").alias(name))


def running_max_before(df: DataFrame, order_by: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over all rows strictly before each row.

    NULL values are ignored; the first rows get NULL. Row order is given by
    ``order_by``, which must not tie.
    """
    located = _sorted_ranges(df, order_by)
    within = Window.partitionBy("_p").orderBy("_i").rowsBetween(Window.unboundedPreceding, -1)
    local = located.withColumn("_local", F.max(value).over(within))
    maxima = located.groupBy("_p").agg(F.max(value).alias("_m"))
    carry = _earlier(maxima, "_m", F.max)
    joined = local.join(F.broadcast(carry), "_p")
    result: Column = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.select(*df.columns, result.alias(name))
