"""Funnel KPIs over the cleaned feeds: conversion per campaign, orphan activity, cost per lead.

Messages and bookings join leads on ``lead_id``, and one automated lead can
own a large share of all messages. Every join here therefore runs on
per-lead aggregates (one row per lead id, reduced on the map side before the
shuffle), never on raw activity rows, so no lead id can skew a join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.timeparts import utc_date


def _per_lead(activity: DataFrame, name: str, extra=()) -> DataFrame:
    return activity.filter(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(
        F.count(F.lit(1)).alias(name), *extra
    )


def lead_funnel_by_campaign(leads: DataFrame, messages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per lead campaign: leads, leads with a message, leads with a booking, their revenue.

    Inputs are cleaned rows (one per lead, message and booking id). A NULL
    campaign is a group of its own. Revenue adds the cleaned revenue of every
    booking of the campaign's leads, NULL when none has one.
    """
    msgs = _per_lead(messages, "n_messages")
    books = _per_lead(bookings, "n_bookings", [F.sum("revenue").alias("revenue")])
    joined = leads.select("lead_id", "campaign").join(msgs, "lead_id", "left").join(books, "lead_id", "left")
    return joined.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("n_messages").isNotNull()).alias("messaged_leads"),
        F.count_if(F.col("n_bookings").isNotNull()).alias("booked_leads"),
        F.sum("revenue").alias("booking_revenue"),
    )


def orphan_activity_by_day(leads: DataFrame, messages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Cleaned messages and bookings whose lead matches no cleaned lead, per feed and UTC day.

    A NULL lead id is an orphan too. ``orphan_leads`` counts the distinct
    non-NULL unmatched lead ids of the day.
    """
    known = leads.select("lead_id").filter(F.col("lead_id").isNotNull()).distinct()

    def side(name: str, df: DataFrame, event: str) -> DataFrame:
        per = df.groupBy("lead_id", utc_date(F.col(event)).alias("dt")).agg(F.count(F.lit(1)).alias("n"))
        orphans = per.join(known, "lead_id", "left_anti")
        return orphans.groupBy("dt").agg(
            F.sum("n").alias("orphan_rows"), F.count("lead_id").alias("orphan_leads")
        ).select(F.lit(name).alias("feed"), "dt", "orphan_rows", "orphan_leads")

    return side("messages", messages, "msg_ts").unionByName(side("appointments", bookings, "booked_ts"))


def cost_per_lead_by_month(leads: DataFrame, spend: DataFrame) -> DataFrame:
    """Per campaign and month: cleaned spend, cleaned leads and spend per lead.

    Only named campaigns; a month with spend but no leads has no cost per lead
    (NULL), a month with leads but no spend has spend 0.
    """
    lead_month = leads.filter(F.col("campaign").isNotNull()).groupBy(
        "campaign", F.trunc(utc_date(F.col("created_at")), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("leads"))
    spend_month = spend.filter(F.col("campaign").isNotNull()).groupBy(
        "campaign", F.trunc(F.col("dt"), "month").alias("month")
    ).agg(F.sum("spend").alias("spend"))
    both = lead_month.join(spend_month, ["campaign", "month"], "full_outer")
    spent = F.coalesce(F.col("spend"), F.lit(0.0))
    count = F.coalesce(F.col("leads"), F.lit(0).cast("long"))
    return both.select(
        "campaign",
        "month",
        spent.alias("spend"),
        count.alias("leads"),
        F.when(count > 0, spent / count).alias("cost_per_lead"),
    )
