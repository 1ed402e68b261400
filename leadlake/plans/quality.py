"""Data-quality reports over the landing feeds and the loads."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.feeds import FEEDS
from leadlake.functions.text import blank_to_null, trimmed_or_null
from leadlake.functions.timeparts import utc_date
from leadlake.operators.filters import event_micros
from leadlake.operators.scan import lenient_cast, malformed_columns, malformed_condition, strict_scan
from leadlake.plans.routes import clean_rows


def malformed_rows_report(cells_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Rows the strict scan drops, per feed and landing file (files with none omitted)."""
    parts = [
        cells_by_feed[name]
        .filter(malformed_condition(feed))
        .groupBy("src_file")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("feed"), "src_file", "rows")
        for name, feed in FEEDS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def malformed_rows(cells_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Every row the strict scan drops, as landed, with the columns that made it malformed.

    Returns ``feed``, ``src_file``, ``cells`` (texts in feed column order, an empty
    cell as NULL) and ``bad_columns``. Repeated rows are all kept.
    """
    parts = [
        cells_by_feed[name]
        .filter(malformed_condition(feed))
        .select(
            F.lit(name).alias("feed"),
            "src_file",
            F.array(*[blank_to_null(F.col(c)) for c in feed.columns]).alias("cells"),
            malformed_columns(feed).alias("bad_columns"),
        )
        for name, feed in FEEDS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def typed_conversion_losses(cells_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """The texts that the typed route turns into NULL, per feed and column.

    Cells that are NULL, empty or only spaces are no loss. ``rows`` counts the
    rows with a text and ``files`` the landing files it came in. Counts are taken
    per file first, so a text that is very frequent meets as one row per file.
    """
    parts = []
    for name, feed in FEEDS.items():
        typed = [c for c in feed.columns if feed.kind(c) != "string"]
        cells = cells_by_feed[name].select("src_file", *typed, *[F.col(c).alias(f"{c}_value") for c in typed])
        read = lenient_cast(cells, {f"{c}_value": feed.kind(c) for c in typed})
        lost = [
            F.when(trimmed_or_null(F.col(c)).isNotNull() & F.col(f"{c}_value").isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")))
            for c in typed
        ]
        losses = read.select("src_file", F.explode(F.array_compact(F.array(*lost))).alias("loss")).select("src_file", "loss.*")
        per_file = losses.groupBy("column_name", "cell", "src_file").agg(F.count(F.lit(1)).alias("n"))
        counts = per_file.groupBy("column_name", "cell").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"))
        parts.append(counts.select(F.lit(name).alias("feed"), "column_name", "cell", "rows", "files"))
    return reduce(DataFrame.unionByName, parts)


def feed_row_counts(cells_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per feed at each clean-route step: landed, strictly scanned, cleaned.

    The landed and scanned counts come from one pass over the cells; the clean
    count needs the de-duplication shuffle.
    """
    parts = []
    for name, feed in FEEDS.items():
        cells = cells_by_feed[name]
        first = cells.agg(
            F.count(F.lit(1)).alias("landing_rows"),
            F.count_if(~malformed_condition(feed)).alias("scanned_rows"),
        ).withColumn("feed", F.lit(name))
        cleaned = clean_rows(cells, feed).agg(F.count(F.lit(1)).alias("clean_rows")).withColumn("feed", F.lit(name))
        parts.append(first.join(cleaned, "feed"))
    return reduce(DataFrame.unionByName, parts).select("feed", "landing_rows", "scanned_rows", "clean_rows")


def duplicate_key_report(cells_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """How often keys repeat in each feed and how many rows cleaning drops for them.

    Over the strictly scanned rows with keys trimmed ('' as NULL, NULL being
    one key value): ``repeated_keys`` counts key values with more than one row,
    ``extra_rows`` is rows minus distinct keys, ``exact_repeats`` is rows minus
    distinct whole rows. Whole rows are counted first and keys from these counts,
    so each feed is scanned once and repeats are merged before the shuffle.
    """
    parts = []
    for name, feed in FEEDS.items():
        scanned = strict_scan(cells_by_feed[name], feed)
        keys = [trimmed_or_null(F.col(k)).alias(k) for k in feed.key]
        per_row = scanned.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = per_row.groupBy(*keys).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("different"))
        parts.append(
            per_key.agg(
                F.count_if(F.col("n") > 1).alias("repeated_keys"),
                (F.sum("n") - F.count(F.lit(1))).alias("extra_rows"),
                (F.sum("n") - F.sum("different")).alias("exact_repeats"),
            ).withColumn("feed", F.lit(name))
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "feed",
        F.col("repeated_keys").cast("long").alias("repeated_keys"),
        F.coalesce(F.col("extra_rows"), F.lit(0)).cast("long").alias("extra_rows"),
        F.coalesce(F.col("exact_repeats"), F.lit(0)).cast("long").alias("exact_repeats"),
    )


def late_rows_skipped(
    all_cells: Mapping[str, DataFrame], first_run_cells: Mapping[str, DataFrame]
) -> DataFrame:
    """Clean rows an incremental load skips because they arrived after its first run.

    A row is skipped when it is clean over all files, equal in all columns to
    no clean row of the first run, and its event is at or before the first
    run's mark (the latest event of the first run's clean rows, which is what
    that run stores into an empty target). Counted per feed and event date.
    """
    parts = []
    for name, feed in FEEDS.items():
        everything = clean_rows(all_cells[name], feed)
        first = clean_rows(first_run_cells[name], feed)
        mark = first.agg(F.max(event_micros(first, feed.event)).alias("mark")).first()["mark"]
        fresh = everything.subtract(first)
        late = fresh.filter(event_micros(fresh, feed.event) <= F.lit(mark).cast("long"))
        day = F.col(feed.event) if feed.kind(feed.event) == "date" else utc_date(F.col(feed.event))
        parts.append(
            late.groupBy(day.alias("event_date")).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("feed"), "event_date", "rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)
