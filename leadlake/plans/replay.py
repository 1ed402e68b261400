"""What an incremental load run after every landing file would store, without running it.

Running the load once per file re-cleans everything seen so far each time:
quadratic in the number of files. The stored rows can instead be derived in a
few grouped passes, because of three facts about the load:

* The clean set after file ``k`` keeps, per key, the smallest row among the
  files ``1..k``. A row can only be that winner from the file it first arrives
  in, so a row is ever appended only if it wins on arrival.
* The stored mark after file ``k`` is the running maximum, over ``j <= k``, of
  the latest event of the clean set after file ``j``. A key's winning event only
  moves earlier over time, so that maximum is reached by the first winner of
  the key that has an event: ``mark_k = max{ t_K : first timed winner of key K
  arrived at or before k }``.
* A winner arriving with file ``a`` is appended iff its event is after
  ``mark_{a-1}``; the mark never decreases, so later runs cannot append it.

Every step is a grouped aggregation or a window whose partitions hold one row
per (key, file) or per file, never one per landed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.feeds import Feed
from leadlake.operators.clean import fill_defaults, lowercase_columns, trim_blank_to_null
from leadlake.operators.filters import event_micros
from leadlake.operators.ranking import running_max_before, surrogate_key
from leadlake.operators.scan import strict_scan
from leadlake.plans.routes import clean_rows
from leadlake.session import new_run_folder


def arrival_order(landing_files: DataFrame, feed: Feed) -> DataFrame:
    """The feed's files numbered 1..n by arrival (``landed_at``, then name).

    Numbered from sorted ranges in parallel (``surrogate_key``), since the
    landing log grows with the number of files.
    """
    files = landing_files.filter(F.col("feed") == feed.name).select("src_file", "landed_at")
    return surrogate_key(files, ["landed_at", "src_file"], "arrival")


def _ordered(feed: Feed, columns: list[str]) -> tuple[F.Column, list[str]]:
    """A struct that sorts rows like the clean route's de-duplication (NULLs last).

    Returns the struct and the column behind each ``v<i>`` field.
    """
    rest = [c for c in columns if c not in feed.key]
    ranked = list(feed.order) + [c for c in rest if c not in feed.order]
    fields = []
    for i, c in enumerate(ranked):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*fields), ranked


def stored_after_replay(cells: DataFrame, landing_files: DataFrame, feed: Feed) -> DataFrame:
    """The rows a per-file incremental replay leaves in an empty source table."""
    files = arrival_order(landing_files, feed)
    scanned = strict_scan(cells, feed, keep=("src_file",))
    rows = fill_defaults(lowercase_columns(trim_blank_to_null(scanned, feed.text_columns), feed.lowercase), feed.defaults)
    order, ranked = _ordered(feed, list(feed.columns))
    keys = list(feed.key)

    # Smallest row of each key within each file: one row per (key, file), also in a file that holds much of the feed.
    per_file = rows.groupBy(*keys, "src_file").agg(F.min(order).alias("best")).join(files, "src_file")
    by_key = Window.partitionBy(*keys).orderBy("arrival")
    before = F.min("best").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    winners = per_file.withColumn("before", before).filter(
        F.col("before").isNull() | (F.col("best") < F.col("before"))
    )
    winners = winners.select(
        *keys, "arrival", *[F.col(f"best.v{i}").alias(c) for i, c in enumerate(ranked)]
    ).select(*feed.columns, "arrival")
    timed = winners.filter(F.col(feed.event).isNotNull()).withColumn("_ev", event_micros(winners, feed.event))
    # Read twice below, so the passes above are run once and their result is stored.
    folder = new_run_folder(cells.sparkSession, "replay")
    timed.write.option("compression", "zstd").parquet(folder)
    timed = cells.sparkSession.read.schema(timed.schema).parquet(folder)

    # Each key's first timed winner raises the mark from its file onwards.
    first = timed.groupBy(*keys).agg(F.min(F.struct("arrival", "_ev")).alias("f"))
    raised = first.groupBy(F.col("f.arrival").alias("arrival")).agg(F.max("f._ev").alias("raise"))
    per_file = files.select("arrival").join(raised, "arrival", "left")
    marks = running_max_before(per_file, ["arrival"], "raise", "mark_before").select("arrival", "mark_before")
    # Two numbers for each landing file; the rows stay where they are, also those of a file that holds much of the feed.
    kept = timed.join(F.broadcast(marks), "arrival").filter(F.col("mark_before").isNull() | (F.col("_ev") > F.col("mark_before")))
    return kept.select(*feed.columns)


def replay_summary(cells: DataFrame, landing_files: DataFrame, feed: Feed) -> DataFrame:
    """One row: files replayed, rows stored, and clean rows over all files never stored."""
    stored = stored_after_replay(cells, landing_files, feed).withColumn("stored", F.lit(1))
    clean = clean_rows(cells, feed).withColumn("stored", F.lit(0))
    # Equal rows of both sides meet in one group; NULLs count as equal.
    rows = stored.unionByName(clean).groupBy(*feed.columns).agg(F.sum("stored").alias("stored"))
    totals = rows.agg(
        F.coalesce(F.sum("stored"), F.lit(0)).alias("stored"),
        F.count_if(F.col("stored") == 0).alias("skipped"),
    )
    runs = landing_files.filter(F.col("feed") == feed.name).agg(F.count(F.lit(1)).alias("runs"))
    name = F.lit(feed.name).alias("feed")
    return runs.select(name, "runs").join(totals.select(name, "stored", "skipped"), "feed")
