"""Looking back along the time line of a key, however many rows the key has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, key: str, time: str, order: Sequence[Column], value: Column, name: str, slice_seconds: int = 3600) -> DataFrame:
    """Add as ``name`` the last non-NULL ``value`` on an earlier row of the same key.

    Rows follow each other by ``time`` and then by ``order``, ascending with NULLs
    first; keys and times must not be NULL. The time line is cut into slices. Each
    slice is searched by itself, and one summary row per slice carries the last
    value on to later ones, so a key with a large share of all rows is spread over
    many tasks.
    """
    ranks = [f"_order{i}" for i in range(len(order))]
    cut = rows.withColumns({"_slice": F.floor(F.unix_seconds(time) / slice_seconds), "_value": value, **dict(zip(ranks, order, strict=True))})
    # Rows may come dealt out by key; a large key would then be summed up by slice in one task.
    cut = cut.repartition(key, "_slice")
    within = Window.partitionBy(key, "_slice").orderBy(time, *ranks).rowsBetween(Window.unboundedPreceding, -1)
    near = cut.withColumn("_near", F.last("_value", ignorenulls=True).over(within))
    last = F.max(F.when(F.col("_value").isNotNull(), F.struct(time, *ranks, "_value")))["_value"]
    before = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = cut.groupBy(key, "_slice").agg(last.alias("_last")).select(key, "_slice", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    return near.join(slices, [key, "_slice"]).select(*rows.columns, F.coalesce("_near", "_carried").alias(name))
