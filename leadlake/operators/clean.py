"""Cleaning of the strictly scanned feeds (the clean route)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from leadlake.feeds import Feed
from leadlake.functions.text import trimmed_or_null


def trim_blank_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim U+0020 spaces from every text column (or those given); '' becomes NULL."""
    names = set(
        columns
        if columns is not None
        else (f.name for f in df.schema.fields if isinstance(f.dataType, StringType))
    )
    return df.select(*[trimmed_or_null(F.col(c)).alias(c) if c in names else F.col(c) for c in df.columns])


def lowercase_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Unicode lower-case of the given columns that exist; NULL stays NULL."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.lower(F.col(c)) for c in present}) if present else df


def fill_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replace NULL in each named column by its default label."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in present.items()}) if present else df


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key: the smallest by ``order`` (ascending, NULLs last).

    All NULL keys form one group. Columns not in ``order`` break remaining ties,
    so the kept row never depends on input order or partitioning. ``columns`` names
    those wanted, all by default. The smallest row begins with the smallest leading
    columns, so those behind the last one wanted are not read.

    The grouped ``min`` over a struct runs partially on every map task before the
    shuffle, so a hot key (a bot lead or the NULL key holding a large share of
    rows) reaches the final reducer as one row per map partition. A single column
    needs no struct, as ``min`` passes over NULLs; numbers, dates and times are then
    aggregated without sorting the rows.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ranked = list(order) + [c for c in rest if c not in order]
    columns = df.columns if columns is None else list(columns)
    ranked = ranked[: max((ranked.index(c) + 1 for c in columns if c not in keys), default=1)]
    if len(ranked) == 1:
        best = df.groupBy(*keys).agg(F.min(ranked[0]).alias("best"))
        return best.select(*[F.col(c) if c in keys else F.col("best").alias(c) for c in columns])
    fields = []
    for i, c in enumerate(ranked):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"best.v{ranked.index(c)}").alias(c) for c in columns])


def dedup_by_composite_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per combination of ``keys`` (e.g. campaign and day); amounts are not added.

    NULL in any key column acts as one value. Same rule and plan as ``dedup_by_key``.
    """
    return dedup_by_key(df, keys, order)


def drop_null_event_time(df: DataFrame, event: str) -> DataFrame:
    """Remove rows whose event time is NULL, so no row lands in the NULL partition."""
    return df.filter(F.col(event).isNotNull())


def normalize_feed(scanned: DataFrame, feed: Feed, columns: Sequence[str] | None = None, per: Sequence[str] = ()) -> DataFrame:
    """The clean route's cleaning of one strictly scanned feed.

    In order: trim text and blank to NULL, lower-case labels, fill defaults,
    keep one row per key (earliest event, fixed tie-break), and only then drop
    the kept row when its event time is NULL. ``columns`` names those wanted, all by
    default. Rows that differ in a column of ``per`` are cleaned apart, and these
    columns come first in the result.
    """
    df = trim_blank_to_null(scanned, feed.text_columns)
    df = lowercase_columns(df, feed.lowercase)
    df = fill_defaults(df, feed.defaults)
    columns = feed.columns if columns is None else columns
    df = dedup_by_key(df, [*per, *feed.key], feed.order, list(dict.fromkeys([*per, *columns, feed.event])))
    return drop_null_event_time(df, feed.event).select(*per, *columns)
