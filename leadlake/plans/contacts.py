"""What messages lead to: the last contact before a booking, the worth of a channel, and who is active."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions.timeparts import utc_date
from leadlake.operators.timeline import latest_before

#: Sketches of 2**14 registers tell a number of distinct leads within about 1 %.
SKETCH_BITS = 14
TRAILING_DAYS = (1, 7, 30)


def last_contact_before_booking(bookings: DataFrame, messages: DataFrame) -> DataFrame:
    """Each cleaned booking with the last message exchanged with its lead up to then.

    Any sender and channel counts, and a message at the very time of the booking
    does too; of several at one time, the largest id comes last, a missing one
    behind all. ``msg_id``, ``channel`` and ``from_side`` are the message's,
    ``seconds_before`` tells how long before the booking it was sent. All four are
    NULL for a booking without a lead or an earlier message.
    """
    booking = F.struct(*bookings.columns)
    contact = F.struct("msg_id", "channel", "from_side", "msg_ts")
    booked = bookings.filter("lead_id is not null").select("lead_id", F.col("booked_ts").alias("at"), booking.alias("booking"))
    # Looked up in a hash table, so the messages of a busy lead need not be sorted in one task.
    leads = booked.select("lead_id").distinct().hint("shuffle_hash")
    sent = messages.join(leads, "lead_id", "left_semi").select("lead_id", F.col("msg_ts").alias("at"), contact.alias("contact"))
    events = booked.unionByName(sent, allowMissingColumns=True)
    # At the same time, messages stand before bookings.
    order = [F.col("booking").isNotNull(), F.col("contact.msg_id").isNull(), F.col("contact.msg_id")]
    found = latest_before(events, "lead_id", "at", order, F.col("contact"), "last").filter("booking is not null").select("booking.*", "last")
    alone = bookings.filter("lead_id is null").withColumn("last", F.lit(None).cast(found.schema["last"].dataType))
    seconds = F.unix_seconds("booked_ts") - F.unix_seconds("last.msg_ts")
    return found.unionByName(alone).select("booking_id", "lead_id", "booked_ts", "last.msg_id", "last.channel", "last.from_side", seconds.alias("seconds_before"))


def channel_steps(messages: DataFrame, bookings: DataFrame) -> DataFrame:
    """How often leads step from one channel to the next: ``before``, ``after``, ``end`` and ``steps``.

    A lead's path holds the channels of its messages up to its first booking. A NULL
    ``before`` is the common start. A NULL ``after`` is the end of a path, and
    ``end`` tells whether it was a booking.
    """
    first = bookings.filter("lead_id is not null").groupBy("lead_id").agg(F.min("booked_ts").alias("booked_ts"))
    sent = messages.filter("lead_id is not null and channel is not null").join(first, "lead_id", "left").filter("booked_ts is null or msg_ts <= booked_ts")
    order = [F.col("msg_id").isNull(), F.col("msg_id")]
    steps = latest_before(sent, "lead_id", "msg_ts", order, F.col("channel"), "before").groupBy("before", F.col("channel").alias("after")).agg(F.count(F.lit(1)).alias("steps"))
    last = F.max(F.struct("msg_ts", *[c.alias(f"o{i}") for i, c in enumerate(order)], "channel"))["channel"]
    ends = sent.groupBy("lead_id").agg(last.alias("before"), F.max(F.col("booked_ts").isNotNull()).alias("end"))
    return steps.unionByName(ends.groupBy("before", "end").agg(F.count(F.lit(1)).alias("steps")), allowMissingColumns=True)


def channel_attribution(messages: DataFrame, bookings: DataFrame) -> DataFrame:
    """What each channel is worth: the share of bookings that would be lost without it.

    All paths together are taken as a Markov chain over channels. Without a
    channel, every step into it loses the lead. ``touches`` counts the channel's
    messages on paths, ``effect`` is the share of the chance to book that is lost
    without it, and ``share`` is its part of all effects; both are NULL if no path
    ends in a booking. Inputs are cleaned rows.

    Only the counts between pairs of channels reach the Spark driver. Channels are
    labels, and their number is that of a company's means of contact.
    """
    steps = channel_steps(messages, bookings).toPandas()
    channels = sorted(set(steps["after"].dropna()))
    ddl = "channel string, touches long, effect double, share double"
    if not channels:
        return messages.sparkSession.createDataFrame([], ddl)
    place = {channel: i for i, channel in enumerate(channels)}
    n = len(channels)
    # Row n is the start; column n a booking and column n + 1 a lost lead.
    counts = np.zeros((n + 1, n + 2))
    for before, after, end, number in steps[["before", "after", "end", "steps"]].itertuples(index=False):
        counts[place.get(before, n), place[after] if after in place else n + (not end)] += number
    chances = counts / counts.sum(axis=1, keepdims=True)
    visits = np.linalg.inv(np.eye(n) - chances[:n, :n])
    books = visits @ chances[:n, n]
    start = chances[n, :n]
    total = float(start @ books)
    # A lead lost without a channel is one that reaches it and books from there.
    effects = (start @ visits) / np.diag(visits) * books / total if total else None
    rows = [
        (channel, int(counts[:, i].sum()), *((None, None) if effects is None else (float(effects[i]), float(effects[i] / effects.sum()))))
        for i, channel in enumerate(channels)
    ]
    return messages.sparkSession.createDataFrame(rows, ddl)


def store_active_leads(messages: DataFrame, path: str) -> None:
    """Keep one small sketch of the active leads per day and channel at ``path``.

    A lead is active where it sent a message itself. Sketches can be merged, so the
    distinct leads of any range of days follow from them without the messages.
    """
    active = messages.filter(F.col("lead_id").isNotNull() & (F.lower("from_side") == "lead"))
    days = active.groupBy(utc_date(F.col("msg_ts")).alias("dt"), "channel").agg(F.hll_sketch_agg("lead_id", SKETCH_BITS).alias("leads"))
    days.write.mode("overwrite").parquet(path)


def active_leads_trailing(spark: SparkSession, path: str) -> DataFrame:
    """Distinct active leads per day and channel, and in the 7 and 30 days that end with it, from stored sketches."""
    stored = spark.read.schema("dt date, channel string, leads binary").parquet(path)
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(TRAILING_DAYS) - 1))).alias("days_ago")
    counted = stored.select("dt", "channel", "leads", ahead).withColumn("dt", F.date_add("dt", F.col("days_ago")))
    within = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("days_ago") < days, F.col("leads")))).cast("double").alias(f"leads_{days}d") for days in TRAILING_DAYS]
    # A day and channel has a row if someone was active then.
    ranges = counted.groupBy("dt", "channel").agg(*within, F.min("days_ago").alias("latest"))
    return ranges.filter("latest = 0").drop("latest")


def time_to_booking_curve(leads: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per lead channel, how the share of leads without a booking falls with the days since they came in.

    A Kaplan-Meier estimate over cleaned rows: leads that have not booked yet count
    for as long as they could be watched, up to the latest time found in either
    table. One row per channel and day on which a lead made its first booking:
    ``at_risk`` leads were still without one and watched, ``booked`` of them
    booked, and ``unbooked_share`` is the estimate after that day.
    """
    known = leads.filter("lead_id is not null").select("lead_id", "channel", "created_at")
    times = known.select(F.unix_micros("created_at").alias("at")).unionByName(bookings.select(F.unix_micros("booked_ts").alias("at")))
    watched_until = times.agg(F.max("at")).first()[0]
    after = known.join(bookings.select("lead_id", "booked_ts"), "lead_id").filter("booked_ts >= created_at")
    first = after.groupBy("lead_id").agg(F.min("booked_ts").alias("booked_ts"))
    seen = known.join(first, "lead_id", "left")
    until = F.coalesce(F.unix_micros("booked_ts"), F.lit(watched_until).cast("long"))
    day = F.floor((until - F.unix_micros("created_at")) / 86_400_000_000).cast("int")
    days = seen.groupBy("channel", day.alias("day")).agg(F.count(F.lit(1)).alias("leads"), F.count("booked_ts").alias("booked"))
    onwards = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = days.withColumn("at_risk", F.sum("leads").over(onwards)).filter("booked > 0")
    return risk.select("channel", "day", "at_risk", "booked", F.product(1 - F.col("booked") / F.col("at_risk")).over(so_far).alias("unbooked_share"))
