"""Corrections of the stored source layer: repaired days, erased leads and withdrawn landing files.

All replace whole day partitions and leave all other days untouched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.feeds import APPOINTMENTS, FEEDS, LEADS, MESSAGES, Feed
from leadlake.operators.sink import overwrite_partitions
from leadlake.plans.digests import differing_days
from leadlake.plans.loads import PARTITIONS, feed_folder, load_rows, read_source, remember_erased, remember_withdrawn

LEAD_FEEDS = (LEADS, MESSAGES, APPOINTMENTS)


def _replace_days(rows: DataFrame, days: DataFrame, feed: Feed, source_root: str, *, balance: bool = True) -> None:
    """Store ``rows`` as the new content of ``days`` (``event_date``, ``rows_after``).

    A day that keeps no row is overwritten by an empty file, as a partitioned
    write only touches days that it has rows for. ``balance`` as in ``overwrite_partitions``.
    """
    folder = feed_folder(source_root, feed)
    chosen = rows.join(days.select("event_date"), "event_date", "left_semi")
    overwrite_partitions(chosen.select(*rows.columns), folder, PARTITIONS, balance=balance)
    nothing = rows.drop(*PARTITIONS).limit(0)
    for day in days.filter("rows_after = 0").toLocalIterator():
        date = day["event_date"]
        nothing.write.mode("overwrite").parquet(f"{folder}/y={date.year}/m={date.month}/d={date.day}")


def repair_source_days(spark: SparkSession, cells: DataFrame, feed: Feed, source_root: str) -> DataFrame:
    """Replace the stored days that differ from the clean rows of ``cells``; returns these days.

    Incremental loads skip late rows and can store a key twice. Rows are compared
    whole, with repeats counted, by digests of the days. Returns ``event_date``, ``rows_before`` and
    ``rows_after`` for each repaired day; a second repair finds none.
    """
    # Kept as found: the stored rows change below.
    wrong = differing_days(spark, cells, feed, source_root).checkpoint()
    if not wrong.isEmpty():
        _replace_days(load_rows(cells, feed, source_root), wrong, feed, source_root)
    return wrong


def repair_source(spark: SparkSession, cells_by_feed, source_root: str) -> DataFrame:
    """Repair the days of all four feeds; returns the repaired days with their ``feed``."""
    parts = [repair_source_days(spark, cells_by_feed[name], feed, source_root).select(F.lit(name).alias("feed"), "*") for name, feed in FEEDS.items()]
    return reduce(DataFrame.unionByName, parts)


def erase_lead(spark: SparkSession, source_root: str, lead_id: str) -> list[tuple[str, int, int]]:
    """Delete a lead's rows from the stored leads, messages and appointments.

    The id (exact text) is remembered first, so that no later load brings the lead
    back, even if the run stops half-way. Returns ``(feed, rows removed, days
    they were in)``; erasing a lead again removes nothing.
    """
    remember_erased(spark, source_root, lead_id)
    own = F.col("lead_id").eqNullSafe(F.lit(lead_id))
    done = []
    for feed in LEAD_FEEDS:
        stored = read_source(spark, source_root, feed)
        days = stored.groupBy("event_date").agg(F.count_if(own).alias("removed"), F.count_if(~own).alias("rows_after"))
        days = days.filter("removed > 0").checkpoint()
        removed = days.agg(F.sum("removed").alias("rows"), F.count("*").alias("days")).first()
        if removed["days"]:
            # A stored file holds one day, so the rows read from it are written as they come, without a shuffle.
            _replace_days(stored.filter(~own), days, feed, source_root, balance=False)
        done.append((feed.name, removed["rows"] or 0, removed["days"]))
    return done


def withdraw_file(spark: SparkSession, cells: DataFrame, feed: Feed, source_root: str, src_file: str) -> DataFrame:
    """Bring the stored days of a feed to what they would be if a landing file had never arrived.

    ``cells`` are those of all landed files. A key whose stored row came from the file falls
    back to its best row elsewhere, maybe on another day. The file is remembered first, so
    no later load uses it, even if the run stops half-way; other days are not rewritten.

    Returns ``event_date``, ``removed_rows`` and ``added_rows`` (compared whole, repeats
    counted) of each day that changes; withdrawing the file again finds none.
    """
    remember_withdrawn(spark, source_root, src_file)
    days = differing_days(spark, cells, feed, source_root).checkpoint()
    rows = load_rows(cells, feed, source_root)
    # One value per calendar day at most; other stored days stay unread.
    stored = read_source(spark, source_root, feed).filter(F.make_date(*PARTITIONS).isin([r["event_date"] for r in days.collect()]))
    columns = ["event_date", *feed.columns]
    both = stored.select(*columns, F.lit(1).alias("side")).unionByName(
        rows.join(days, "event_date", "left_semi").select(*columns, F.lit(-1).alias("side"))
    )
    surplus = both.groupBy(*columns).agg(F.sum("side").alias("n"))
    counts = [F.sum(F.greatest(n, F.lit(0))).alias(name) for n, name in ((F.col("n"), "removed_rows"), (-F.col("n"), "added_rows"))]
    # Kept as found: the stored rows change below.
    changes = surplus.groupBy("event_date").agg(*counts).checkpoint()
    if not days.isEmpty():
        _replace_days(rows, days, feed, source_root)
    return changes
