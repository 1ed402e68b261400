"""The curated layer: campaign list and the lead, booking, message and spend facts.

Each builder takes the typed source rows of one feed (``typed_rows`` or a
stored typed table) and returns the curated rows; storing them is the job of
``leadlake.plans.warehouse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.timeparts import midnight_utc
from leadlake.operators.aggregate import distinct_values
from leadlake.operators.filters import filter_non_empty, filter_positive
from leadlake.operators.project import project_rename

D_CAMPAIGN_DDL = "campaign string"
F_INTERACTIONS_DDL = (
    "lead_id string, created_at timestamp, channel string, source string, campaign string, event_date date"
)
F_BOOKINGS_DDL = (
    "booking_id string, lead_id string, status string, service string, revenue double, "
    "booked_ts timestamp, event_date date"
)
F_MESSAGES_DDL = (
    "message_id string, lead_id string, channel string, message_ts timestamp, from_side string, message_date date"
)
F_AD_SPEND_DDL = (
    "campaign string, channel string, spend_amount double, currency string, spend_date_ts timestamp, spend_date date"
)


def d_campaign(typed_leads: DataFrame) -> DataFrame:
    """Distinct campaigns of the leads that are present and not exactly '' (no trim)."""
    return distinct_values(filter_non_empty(typed_leads, "campaign"), "campaign")


def f_interactions(typed_leads: DataFrame) -> DataFrame:
    """One row per typed lead row with its event date; partition columns dropped."""
    return typed_leads.select("lead_id", "created_at", "channel", "source", "campaign", "event_date")


def f_bookings(typed_appointments: DataFrame) -> DataFrame:
    """Typed appointment rows, every status, columns reordered."""
    return typed_appointments.select(
        "booking_id", "lead_id", "status", "service", "revenue", "booked_ts", "event_date"
    )


def f_messages(typed_messages: DataFrame) -> DataFrame:
    """Typed message rows with the id, time and date renamed."""
    return project_rename(
        typed_messages,
        {
            "msg_id": "message_id",
            "lead_id": "lead_id",
            "channel": "channel",
            "msg_ts": "message_ts",
            "from_side": "from_side",
            "event_date": "message_date",
        },
    )


def f_ad_spend(typed_spend: DataFrame) -> DataFrame:
    """Positive typed spend rows in the six-column spend fact shape.

    The spend feed carries no channel or currency, so both are NULL text;
    ``spend_date_ts`` is midnight UTC of the spend day.
    """
    cols = typed_spend.columns
    channel = F.col("channel") if "channel" in cols else F.lit(None).cast("string")
    currency = F.col("currency") if "currency" in cols else F.lit(None).cast("string")
    return filter_positive(typed_spend, "spend").select(
        "campaign",
        channel.alias("channel"),
        F.col("spend").alias("spend_amount"),
        currency.alias("currency"),
        midnight_utc(F.col("dt")).alias("spend_date_ts"),
        F.col("dt").alias("spend_date"),
    )
