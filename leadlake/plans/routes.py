"""The three routes from landing cells to typed rows.

* clean: strict scan, then cleaning (trim, labels, defaults, one row per key).
* typed: every row, lenient types, calendar columns; no cleaning.
* raw:   comma-split text, the day read from the text; no typing besides spend.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadlake.feeds import Feed
from leadlake.operators.calendar import add_calendar_columns
from leadlake.operators.clean import normalize_feed
from leadlake.operators.scan import raw_scan, strict_scan, typed_scan


def clean_rows(cells: DataFrame, feed: Feed, columns: Sequence[str] | None = None, per: tuple[str, ...] = ()) -> DataFrame:
    """Strict scan followed by the feed's cleaning: one row per key, event time present.

    A job that names the ``columns`` it needs reads and shuffles fewer. ``per`` names
    columns of the cells, such as ``src_file``, whose values are cleaned apart.
    """
    return normalize_feed(strict_scan(cells, feed, keep=per), feed, columns, per)


def clean_rows_with_calendar(cells: DataFrame, feed: Feed, per: tuple[str, ...] = ()) -> DataFrame:
    """Clean rows plus ``event_date, y, m, d``: the rows the clean source layer stores."""
    return add_calendar_columns(clean_rows(cells, feed, per=per), feed.event)


def typed_rows(cells: DataFrame, feed: Feed) -> DataFrame:
    """The typed route's rows for one feed."""
    return typed_scan(cells, feed)


def raw_rows(fields: DataFrame, feed: Feed) -> DataFrame:
    """The raw route's rows for one feed from its comma-split lines."""
    return raw_scan(fields, feed)
