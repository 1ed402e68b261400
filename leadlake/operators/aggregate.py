"""Grouped KPIs of the report and the consumption layer.

Every aggregate here is a plain ``groupBy``: Spark computes partial results on
each map task before the shuffle, so heavy campaigns or days shrink to one row
per task before they move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spend_by_day_campaign(spend: DataFrame) -> DataFrame:
    """Total spend per ``(dt, campaign)``; repeats, zeros and negatives all added.

    NULL day and NULL campaign form groups of their own; the total is NULL when
    no row of the group has an amount.
    """
    return spend.groupBy("dt", "campaign").agg(F.sum("spend").alias("total_spend"))


def leads_by_day_campaign(leads: DataFrame, day: str = "dt") -> DataFrame:
    """Lead rows per day and campaign (rows, not distinct leads)."""
    return leads.groupBy(F.col(day).alias("dt"), "campaign").agg(F.count(F.lit(1)).alias("leads"))


def messages_by_day(messages: DataFrame, day: str = "dt") -> DataFrame:
    """Message rows per day; NULL day is one group."""
    return messages.groupBy(F.col(day).alias("dt")).agg(F.count(F.lit(1)).alias("messages"))


def fact_daily_bookings(f_bookings: DataFrame) -> DataFrame:
    """Bookings and revenue per booking date, whatever the status."""
    return f_bookings.groupBy(F.col("event_date").alias("dt")).agg(
        F.count(F.lit(1)).alias("total_bookings"), F.sum("revenue").alias("total_revenue")
    )


def fact_channel_messages(f_messages: DataFrame) -> DataFrame:
    """Messages per day, channel and sender, each compared as exact text."""
    return f_messages.groupBy(F.col("message_date").alias("dt"), "channel", "from_side").agg(
        F.count(F.lit(1)).alias("total_messages")
    )


def fact_daily_spend(f_ad_spend: DataFrame) -> DataFrame:
    """Positive curated spend added per day and campaign."""
    return f_ad_spend.groupBy(F.col("spend_date").alias("dt"), "campaign").agg(
        F.sum("spend_amount").alias("total_spend")
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of one column, exact text; NULL appears once if present."""
    return df.select(column).distinct()


def row_count(df: DataFrame) -> int:
    """Number of rows, computed by one global aggregate (partial counts per task)."""
    return int(df.agg(F.count(F.lit(1)).alias("n")).first()["n"])
