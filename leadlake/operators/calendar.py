"""Calendar partition columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from leadlake.functions.timeparts import utc_date


def add_calendar_columns(df: DataFrame, event: str) -> DataFrame:
    """Add ``event_date`` (UTC date of the event column) and INT ``y``, ``m``, ``d``.

    A DATE event column is its own event date. NULL events give NULL parts, which
    a partitioned write stores in the default (NULL) partition.
    """
    source = F.col(event)
    day = source if isinstance(df.schema[event].dataType, DateType) else utc_date(source)
    return df.withColumn("event_date", day).withColumns(
        {
            "y": F.year("event_date").cast("int"),
            "m": F.month("event_date").cast("int"),
            "d": F.dayofmonth("event_date").cast("int"),
        }
    )
