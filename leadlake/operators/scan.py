"""Typing of landed CSV cells on the three routes.

Input everywhere is a DataFrame of text cells as a CSV reader returns them
(one STRING column per feed column, optionally ``src_file``):

* ``strict_scan``  - the clean route: declared types, malformed rows dropped whole.
* ``typed_scan``   - the typed route: every row kept, bad text becomes NULL.
* ``raw_scan``     - the raw route: comma-split text kept, plus the day read from it.

The malformed-row decision is an ordinary filter over every typed column, so
it does not change with the columns a later step selects (unlike the CSV
reader's DROPMALFORMED mode, which only judges the columns it parses).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.feeds import Feed
from leadlake.functions.parse import (
    is_empty,
    leading_date,
    lenient_decimal,
    lenient_timestamp,
    strict_date,
    strict_decimal,
    strict_timestamp,
)
from leadlake.functions.text import blank_to_null
from leadlake.operators.calendar import add_calendar_columns

_STRICT = {"timestamp": strict_timestamp, "date": strict_date, "double": strict_decimal}
_LENIENT = {"timestamp": lenient_timestamp, "date": leading_date, "double": lenient_decimal}


def _strict_cells(feed: Feed) -> tuple[list[Column], Column]:
    values: list[Column] = []
    well_formed: Column = F.lit(True)
    for name in feed.columns:
        cell = F.col(name)
        kind = feed.kind(name)
        if kind == "string":
            values.append(blank_to_null(cell).alias(name))
            continue
        parsed = _STRICT[kind](cell)
        well_formed = well_formed & (is_empty(cell) | parsed.isNotNull())
        values.append(parsed.alias(name))
    return values, well_formed


def malformed_condition(feed: Feed) -> Column:
    """True for a landed row that the clean route's strict read drops."""
    return ~_strict_cells(feed)[1]


def malformed_columns(feed: Feed) -> Column:
    """Names of the columns whose cell the clean route's strict read rejects, in feed order."""
    typed = [c for c in feed.columns if feed.kind(c) != "string"]
    rejected = [F.when(~is_empty(F.col(c)) & _STRICT[feed.kind(c)](F.col(c)).isNull(), F.lit(c)) for c in typed]
    return F.array_compact(F.array(*rejected))


def strict_scan(cells: DataFrame, feed: Feed, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Declared schema, empty cell = NULL, malformed rows dropped whole.

    A non-text cell is malformed when it is not empty and not exactly in the
    declared format (timestamps ``yyyy-MM-ddTHH:mm:ssZ`` read as UTC, dates
    ``yyyy-MM-dd``, plain decimals). Text is not trimmed. ``keep`` names extra
    pass-through columns such as ``src_file``.
    """
    values, well_formed = _strict_cells(feed)
    return cells.filter(well_formed).select(*[F.col(k) for k in keep], *values)


def lenient_cast(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Convert text columns to ``timestamp``, ``date`` or ``double``; NULL where the text is not one.

    Uses the typed route's readers (several time layouts and offsets, dates at
    the start of the text, signed decimals with exponent) and never fails on
    bad text.
    """
    return df.withColumns({c: _LENIENT[t](blank_to_null(F.col(c))) for c, t in types.items()})


def typed_scan(cells: DataFrame, feed: Feed) -> DataFrame:
    """Every landed row, text as stored ('' is NULL), typed columns parsed leniently.

    Adds ``event_date`` and ``y, m, d`` from the feed's event column. Nothing is
    trimmed, de-duplicated or dropped.
    """
    cols = []
    for name in feed.columns:
        kind = feed.kind(name)
        cell = blank_to_null(F.col(name))
        cols.append((cell if kind == "string" else _LENIENT[kind](cell)).alias(name))
    return add_calendar_columns(cells.select(*cols), feed.event)


def raw_scan(lines: DataFrame, feed: Feed) -> DataFrame:
    """Raw route: text fields kept, the day read from the event text as ``dt``.

    ``lines`` holds the comma-split fields of each data line. The event column
    stays text; ``dt`` is the date written at its start (offsets not applied).
    For ad spend the amount is parsed leniently and the output is
    ``campaign, spend, dt`` as the raw spend table stores it.
    """
    fields = [blank_to_null(F.col(c)).alias(c) for c in feed.columns]
    df = lines.select(*fields)
    if feed.name == "ads_spend":
        return df.select(
            "campaign",
            lenient_decimal(F.col("spend")).alias("spend"),
            leading_date(F.col("dt")).alias("dt"),
        )
    return df.withColumn("dt", leading_date(F.col(feed.event)))
