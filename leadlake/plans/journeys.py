"""How leads and bookings move through the business: answers, outcomes, status changes, payback.

One automated lead can own a large share of all messages, so no window here runs
over the raw rows of a whole lead, booking or campaign. Each runs over rows that
were first reduced to a piece of the time line or to one landing file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.text import trimmed_or_null
from leadlake.functions.timeparts import utc_date


def booking_show_rate_by_service(bookings: DataFrame) -> DataFrame:
    """Per service and month: cleaned bookings and the share of finished ones that were kept.

    Of the bookings that ended (done, no_show or cancelled, whatever the case),
    ``show_rate`` is the share of done ones; NULL when none ended. A NULL service
    is a group of its own.
    """
    status = F.lower("status")
    ended = F.col("done") + F.col("no_show") + F.col("cancelled")
    counts = bookings.groupBy("service", F.trunc(utc_date(F.col("booked_ts")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), *[F.count_if(status == s).alias(s) for s in ("done", "no_show", "cancelled")]
    )
    return counts.withColumn("show_rate", F.when(ended > 0, F.col("done") / ended))


def booking_status_history(scanned: DataFrame, landing_files: DataFrame) -> DataFrame:
    """The statuses that each booking had, one after another, as its landing files tell them.

    ``scanned`` holds strictly scanned bookings with their ``src_file``. Files
    follow each other by arrival, then by name; of several statuses in one file the
    last in code point order counts. Returns one row per unbroken run of a status:
    ``booking_id``, ``version`` (from 1), ``status``, ``valid_from`` and
    ``valid_to`` (NULL for the current one). Rows without a booking id or a
    status, and files missing from the log, are left out.
    """
    named = scanned.select("src_file", trimmed_or_null(F.col("booking_id")).alias("booking_id"), F.lower(trimmed_or_null(F.col("status"))).alias("status"))
    per_file = named.filter("booking_id is not null and status is not null").groupBy("booking_id", "src_file").agg(F.max("status").alias("status"))
    in_order = Window.partitionBy("booking_id").orderBy("landed_at", "src_file")
    told = per_file.join(landing_files.select("src_file", "landed_at"), "src_file")
    changes = told.withColumn("before", F.lag("status").over(in_order)).filter(~F.col("status").eqNullSafe(F.col("before")))
    return changes.select(
        "booking_id",
        F.row_number().over(in_order).alias("version"),
        "status",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"),
    )


def campaign_return_to_date(spend: DataFrame, leads: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per campaign and day with spend or a booking: spend and booking revenue up to that day.

    Inputs are cleaned rows. A booking counts for the campaign of its lead,
    whatever its status; bookings of unknown leads and rows without a campaign are
    left out. Missing amounts add nothing.
    """
    owners = leads.filter("lead_id is not null and campaign is not null").select("lead_id", "campaign")
    per_lead = bookings.groupBy("lead_id", utc_date(F.col("booked_ts")).alias("dt")).agg(F.sum("revenue").alias("revenue"))
    earned = per_lead.join(owners, "lead_id").select("campaign", "dt", F.lit(0.0).alias("spend"), "revenue")
    spent = spend.filter("campaign is not null").select("campaign", "dt", "spend", F.lit(0.0).alias("revenue"))
    days = spent.unionByName(earned).groupBy("campaign", "dt").agg(F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue"))
    so_far = Window.partitionBy("campaign").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "campaign", "dt", *[F.coalesce(F.sum(c).over(so_far), F.lit(0.0)).alias(f"{c}_to_date") for c in ("spend", "revenue")]
    )


def response_time_by_channel(messages: DataFrame) -> DataFrame:
    """Per day and channel: how often leads began to wait for an agent, got an answer, and how long it took.

    A wait starts at a lead's first message and at each one that follows an
    agent's; it ends at the next agent message on any channel. System messages,
    and rows without a lead or a sender, are left out. Day and channel are those
    of the starting message.

    The time line of a lead is cut into hours. Waits are found inside each hour;
    a summary of the hours, one row each, tells what came before an hour and
    which answer follows it. So even a lead with a large share of all messages is
    spread over many tasks.
    """
    side = F.lower("from_side")
    talk = messages.filter(F.col("lead_id").isNotNull() & (side != "system")).select(
        "lead_id", "msg_id", "msg_ts", "channel", (side != "lead").alias("agent"), F.floor(F.unix_seconds("msg_ts") / 3600).alias("hour")
    )
    answer = F.when(F.col("agent"), F.col("msg_ts"))
    latest_first = Window.partitionBy("lead_id", "hour").orderBy(F.desc("msg_ts"), F.desc_nulls_first("msg_id"))
    starts = talk.select(
        "*",
        F.lead("agent").over(latest_first).alias("after_agent"),
        F.min(answer).over(latest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("answered_at"),
    ).filter(~F.col("agent") & F.coalesce("after_agent", F.lit(True)))

    last = F.max(F.struct("msg_ts", F.col("msg_id").isNull().alias("unnamed"), "msg_id", "agent"))
    hours = talk.groupBy("lead_id", "hour").agg(F.min(answer).alias("first_answer"), last["agent"].alias("ends_with_agent"))
    later_first = Window.partitionBy("lead_id").orderBy(F.desc("hour"))
    around = hours.select(
        "lead_id",
        "hour",
        F.lead("ends_with_agent").over(later_first).alias("agent_before"),
        F.min("first_answer").over(later_first.rowsBetween(Window.unboundedPreceding, -1)).alias("next_answer"),
    )
    waits = starts.join(around, ["lead_id", "hour"]).filter(F.coalesce("after_agent", "agent_before", F.lit(True)))
    seconds = F.unix_seconds(F.coalesce("answered_at", "next_answer")) - F.unix_seconds("msg_ts")
    lengths = waits.groupBy(utc_date(F.col("msg_ts")).alias("dt"), "channel", seconds.alias("seconds")).agg(F.count(F.lit(1)).alias("n"))
    return lengths.groupBy("dt", "channel").agg(
        F.sum("n").alias("waits"),
        F.sum(F.when(F.col("seconds").isNotNull(), F.col("n")).otherwise(0)).alias("answered"),
        F.percentile("seconds", 0.5, F.col("n")).alias("median_seconds"),
    )
