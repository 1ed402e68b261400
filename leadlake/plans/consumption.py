"""The consumption layer: campaign dimension and daily KPI tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.operators.aggregate import fact_channel_messages, fact_daily_bookings, fact_daily_spend
from leadlake.operators.filters import filter_non_empty
from leadlake.operators.ranking import surrogate_key

DIM_CAMPAIGN_DDL = "campaign string, sk int"
FACT_DAILY_BOOKINGS_DDL = "dt date, total_bookings bigint, total_revenue double"
FACT_CHANNEL_MESSAGES_DDL = "dt date, channel string, from_side string, total_messages bigint"
FACT_DAILY_SPEND_DDL = "dt date, campaign string, total_spend double"

__all__ = [
    "dim_campaign",
    "fact_channel_messages",
    "fact_daily_bookings",
    "fact_daily_spend",
    "consistency_check",
]


def dim_campaign(d_campaign: DataFrame) -> DataFrame:
    """Distinct non-empty campaigns numbered 1..N in code point order.

    Keys are recomputed on every build, so adding a campaign can shift the keys
    of the campaigns after it.
    """
    names = filter_non_empty(d_campaign, "campaign").select("campaign").distinct()
    return surrogate_key(names, "campaign")


def consistency_check(
    f_bookings: DataFrame,
    f_messages: DataFrame,
    f_ad_spend: DataFrame,
    d_campaign: DataFrame,
    daily_bookings: DataFrame,
    channel_messages: DataFrame,
    daily_spend: DataFrame,
    dim: DataFrame,
) -> DataFrame:
    """Check that the KPI tables add up to their curated facts.

    Four rows (bookings, messages, spend, campaigns), each an expected and an
    actual count computed by one small aggregate per table.
    """

    def one(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
        return expected.select(F.lit(name).alias("check_name"), F.col("v").alias("expected")).join(
            actual.select(F.lit(name).alias("check_name"), F.col("v").alias("actual")), "check_name"
        )

    rows = one("bookings", _count(f_bookings), daily_bookings.agg(F.sum("total_bookings").alias("v")))
    rows = rows.unionByName(
        one("messages", _count(f_messages), channel_messages.agg(F.sum("total_messages").alias("v")))
    )
    pairs = f_ad_spend.select("spend_date", "campaign").distinct()
    rows = rows.unionByName(one("spend", _count(pairs), _count(daily_spend)))
    rows = rows.unionByName(one("campaigns", _count(d_campaign), dim.agg(F.max("sk").cast("long").alias("v"))))
    return rows.select(
        "check_name",
        F.coalesce("expected", F.lit(0).cast("long")).alias("expected"),
        F.coalesce("actual", F.lit(0).cast("long")).alias("actual"),
    ).withColumn("ok", F.col("expected") == F.col("actual"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("v"))
