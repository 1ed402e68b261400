"""Row filters used by the curated layer and the incremental load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from leadlake.functions.timeparts import midnight_utc


def filter_non_empty(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value is present and not exactly ''; no trim, so ' ' passes."""
    c = F.col(column)
    return df.filter(c.isNotNull() & (c != ""))


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose amount is above zero; zero, negative and NULL are dropped."""
    return df.filter(F.col(column) > 0)


def event_micros(df: DataFrame, column: str) -> Column:
    """An event column as epoch microseconds; a date counts as midnight UTC."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, DateType):
        c = midnight_utc(c)
    return F.unix_micros(c)


def filter_after_watermark(df: DataFrame, column: str, mark_micros: int | None) -> DataFrame:
    """Keep rows strictly after the mark (epoch microseconds); every row when there is none.

    The mark travels as an integer, so no time zone of the session or of the
    Python process can shift it.
    """
    if mark_micros is None:
        return df
    return df.filter(event_micros(df, column) > F.lit(mark_micros).cast("long"))
