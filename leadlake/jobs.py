"""Ready-to-run jobs over a folder of landed feed tables.

Each job takes a ``SparkSession`` and ``tables_dir``, a folder holding the
landed cells of the four feeds as Parquet tables (``lead_rows``,
``message_rows``, ``booking_rows``, ``spend_rows``; each the text cells of its
CSV files plus ``src_file``) and the landing log ``landing_files``. Jobs that
store tables write below a fresh folder inside ``spark.checkpoint.dir`` and
return what they stored, read back through Spark.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.feeds import ADS_SPEND, APPOINTMENTS, FEEDS, LEADS, MESSAGES
from leadlake.functions.parse import lenient_decimal
from leadlake.operators.aggregate import distinct_values
from leadlake.operators.clean import dedup_by_key, drop_null_event_time, fill_defaults, lowercase_columns, trim_blank_to_null
from leadlake.operators.filters import filter_after_watermark, filter_non_empty, filter_positive
from leadlake.operators.scan import strict_scan
from leadlake.operators.sink import (
    append_partitions,
    create_table,
    export_delimited,
    overwrite_partitions,
    overwrite_table,
    rebuild_table,
)
from leadlake.plans import campaigns, compaction, consumption as cons, contacts
from leadlake.plans import curated as cur
from leadlake.plans import funnel, journeys, loads, quality, replay, report, spellings, upkeep
from leadlake.plans.routes import clean_rows, clean_rows_with_calendar, typed_rows
from leadlake.plans.warehouse import (
    Warehouse,
    build_consumption_layer,
    build_curated_layer,
    build_source_typed,
    consumption_frames,
    curated_frames,
    kpi_preview as stored_kpi_preview,
)
from leadlake.session import OnDemand, new_run_folder
from leadlake.sources.landing import landed_before, landed_from, read_cells, read_landing_files
from leadlake.sources.parquet import parquet_scan

# The incremental scenarios split the landing log here: run 1 sees the files
# that landed before this instant, run 2 sees all of them.
FIRST_RUN_CUTOFF = _dt.datetime(2025, 2, 15, tzinfo=_dt.timezone.utc)


def _cells(spark: SparkSession, tables_dir: str) -> Mapping[str, DataFrame]:
    return OnDemand({name: partial(read_cells, spark, tables_dir, feed) for name, feed in FEEDS.items()})


def _typed(spark: SparkSession, tables_dir: str) -> Mapping[str, DataFrame]:
    cells = _cells(spark, tables_dir)
    return OnDemand({name: lambda feed=feed: typed_rows(cells[feed.name], feed) for name, feed in FEEDS.items()})


def _warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(new_run_folder(spark, label))


# ---------------------------------------------------------------- clean route


def strict_scan_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads read with the declared schema; malformed rows dropped whole."""
    return strict_scan(read_cells(spark, tables_dir, LEADS), LEADS)


def strict_scan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages read with the declared schema; malformed rows dropped whole."""
    return strict_scan(read_cells(spark, tables_dir, MESSAGES), MESSAGES)


def strict_scan_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointments read with the declared schema; malformed rows dropped whole."""
    return strict_scan(read_cells(spark, tables_dir, APPOINTMENTS), APPOINTMENTS)


def strict_scan_ads_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad spend read with the declared schema; malformed rows dropped whole."""
    return strict_scan(read_cells(spark, tables_dir, ADS_SPEND), ADS_SPEND)


def normalize_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned leads: one row per lead, earliest creation, rows without a time removed."""
    return clean_rows(read_cells(spark, tables_dir, LEADS), LEADS)


def normalize_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned messages: one row per message id."""
    return clean_rows(read_cells(spark, tables_dir, MESSAGES), MESSAGES)


def normalize_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned appointments: one row per booking id, numeric revenue."""
    return clean_rows(read_cells(spark, tables_dir, APPOINTMENTS), APPOINTMENTS)


def normalize_ads_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ad spend: one row per campaign and day, amounts not added."""
    return clean_rows(read_cells(spark, tables_dir, ADS_SPEND), ADS_SPEND)


def add_calendar_columns_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned leads with ``event_date`` and the ``y, m, d`` partition columns."""
    return clean_rows_with_calendar(read_cells(spark, tables_dir, LEADS), LEADS)


def malformed_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the strict scan drops, per feed and landing file."""
    return quality.malformed_rows_report(_cells(spark, tables_dir))


def typed_conversion_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that the typed route turns into NULL, with how often and in how many files."""
    return quality.typed_conversion_losses(_cells(spark, tables_dir))


def feed_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per feed: landed, after the strict scan, after cleaning."""
    return quality.feed_row_counts(_cells(spark, tables_dir))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys and exact repeats per feed."""
    return quality.duplicate_key_report(_cells(spark, tables_dir))


# ------------------------------------------------------- single-step operators


def trim_blank_to_null_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text column of the messages cells trimmed, '' turned into NULL."""
    return trim_blank_to_null(read_cells(spark, tables_dir, MESSAGES))


def lowercase_channel_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leads cells with the channel label lower-cased, nothing trimmed."""
    return lowercase_columns(read_cells(spark, tables_dir, LEADS), ["channel"])


def fill_default_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead source with blanks as NULL, then NULL replaced by ``Unknown``."""
    cells = read_cells(spark, tables_dir, LEADS).select("src_file", "lead_id", "source")
    return fill_defaults(trim_blank_to_null(cells, ["lead_id", "source"]), LEADS.defaults)


def lenient_cast_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointment revenue text and its numeric value (NULL when not a number)."""
    cells = read_cells(spark, tables_dir, APPOINTMENTS)
    return cells.select(
        "src_file", "booking_id", F.col("revenue").alias("revenue_text"), lenient_decimal(F.col("revenue")).alias("revenue")
    )


def drop_null_event_time_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed appointment rows whose booking time is present."""
    return drop_null_event_time(_typed(spark, tables_dir)["appointments"], APPOINTMENTS.event)


def filter_non_empty_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead cells whose campaign is present and not exactly ''."""
    return filter_non_empty(read_cells(spark, tables_dir, LEADS), "campaign")


def filter_positive_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ad spend rows with an amount above zero."""
    return filter_positive(_typed(spark, tables_dir)["ads_spend"], "spend")


def dedup_messages_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed messages, one per message id: the earliest, fixed tie-break, NULL time kept."""
    typed = _typed(spark, tables_dir)["messages"]
    return dedup_by_key(typed, MESSAGES.key, MESSAGES.order)


def dedup_spend_by_campaign_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ad spend, one row per campaign and day: the smallest amount, NULL last, not added."""
    typed = _typed(spark, tables_dir)["ads_spend"].select("campaign", "dt", "spend")
    return dedup_by_key(typed, ADS_SPEND.key, ADS_SPEND.order)


def distinct_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct campaign text of the leads cells, case and spaces kept."""
    return distinct_values(read_cells(spark, tables_dir, LEADS), "campaign")


# ------------------------------------------------------------- typed route


def source_typed_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed lead row with lenient times and calendar columns (typed route)."""
    return typed_rows(read_cells(spark, tables_dir, LEADS), LEADS)


def source_typed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed message row with lenient times and calendar columns (typed route)."""
    return typed_rows(read_cells(spark, tables_dir, MESSAGES), MESSAGES)


def source_typed_appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed appointment row with lenient times, revenue and calendar columns."""
    return typed_rows(read_cells(spark, tables_dir, APPOINTMENTS), APPOINTMENTS)


def source_typed_ads_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed spend row with lenient day, amount and calendar columns."""
    return typed_rows(read_cells(spark, tables_dir, ADS_SPEND), ADS_SPEND)


def _stored_curated(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    wh = _warehouse(spark, f"curated-{name}")
    wh.ensure(spark, wh.curated)
    frame = curated_frames(_typed(spark, tables_dir))[name]
    table = wh.name(wh.curated, name)
    if name == "d_campaign":
        create_table(spark, table, cur.D_CAMPAIGN_DDL, wh.location(wh.curated, name))
        overwrite_table(frame, table)
    else:
        rebuild_table(frame, table, wh.location(wh.curated, name))
    return spark.table(table)


def d_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated campaign list from the typed leads, stored and read back."""
    return _stored_curated(spark, tables_dir, "d_campaign")


def f_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated lead fact, stored and read back."""
    return _stored_curated(spark, tables_dir, "f_interactions")


def f_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated booking fact, stored and read back."""
    return _stored_curated(spark, tables_dir, "f_bookings")


def f_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated message fact with renamed columns, stored and read back."""
    return _stored_curated(spark, tables_dir, "f_messages")


def f_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated six-column spend fact of positive amounts, stored and read back."""
    return _stored_curated(spark, tables_dir, "f_ad_spend")


def _consumption(spark: SparkSession, tables_dir: str) -> Mapping[str, DataFrame]:
    return consumption_frames(curated_frames(_typed(spark, tables_dir)))


def _stored_consumption(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    wh = _warehouse(spark, f"consumption-{name}")
    wh.ensure(spark, wh.consumption)
    frame = _consumption(spark, tables_dir)[name]
    table = wh.name(wh.consumption, name)
    if name == "dim_campaign":
        create_table(spark, table, cons.DIM_CAMPAIGN_DDL, wh.location(wh.consumption, name))
        overwrite_table(frame, table)
    else:
        rebuild_table(frame, table, wh.location(wh.consumption, name))
    return spark.table(table)


def dim_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign dimension numbered 1..N, stored and read back."""
    return _stored_consumption(spark, tables_dir, "dim_campaign")


def fact_daily_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and revenue per booking date, stored and read back."""
    return _stored_consumption(spark, tables_dir, "fact_daily_bookings")


def fact_channel_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per day, channel and sender, stored and read back."""
    return _stored_consumption(spark, tables_dir, "fact_channel_messages")


def fact_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive spend per day and campaign, stored and read back."""
    return _stored_consumption(spark, tables_dir, "fact_daily_spend")


def consumption_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do the KPI tables add up to the curated facts?"""
    curated = curated_frames(_typed(spark, tables_dir))
    kpis = consumption_frames(curated)
    return cons.consistency_check(
        curated["f_bookings"],
        curated["f_messages"],
        curated["f_ad_spend"],
        curated["d_campaign"],
        kpis["fact_daily_bookings"],
        kpis["fact_channel_messages"],
        kpis["fact_daily_spend"],
        kpis["dim_campaign"],
    )


def export_dim_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign dimension exported as headerless delimited text, read back as lines."""
    folder = f"{new_run_folder(spark, 'export')}/dim_campaign"
    export_delimited(_consumption(spark, tables_dir)["dim_campaign"], folder)
    return spark.read.text(folder).select(F.col("value").alias("line"))


# ------------------------------------------------------------ warehouse jobs


def build_source_typed_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed source tables rebuilt from the landed cells."""
    return build_source_typed(spark, _warehouse(spark, "warehouse"), _cells(spark, tables_dir))


def build_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed source layer, then the curated layer; returns the curated row counts."""
    wh = _warehouse(spark, "warehouse")
    build_source_typed(spark, wh, _cells(spark, tables_dir))
    return build_curated_layer(spark, wh)


def build_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed source, curated and consumption layers; returns the consumption row counts."""
    wh = _warehouse(spark, "warehouse")
    build_source_typed(spark, wh, _cells(spark, tables_dir))
    build_curated_layer(spark, wh)
    return build_consumption_layer(spark, wh)


def kpi_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published daily booking KPIs read back from the consumption layer."""
    wh = _warehouse(spark, "warehouse")
    build_source_typed(spark, wh, _cells(spark, tables_dir))
    build_curated_layer(spark, wh)
    build_consumption_layer(spark, wh)
    return stored_kpi_preview(spark, wh)


def rebuild_table_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The booking fact built twice into the curated database; the rows stored once."""
    wh = _warehouse(spark, "rebuild")
    wh.ensure(spark, wh.curated)
    table = wh.name(wh.curated, "f_bookings")
    frame = cur.f_bookings(_typed(spark, tables_dir)["appointments"])
    for _ in range(2):
        rebuild_table(frame, table, wh.location(wh.curated, "f_bookings"))
    return spark.table(table)


def overwrite_table_by_position(spark: SparkSession, tables_dir: str, cutoff=FIRST_RUN_CUTOFF) -> DataFrame:
    """Insert-overwrite of the campaign dimension from a query whose columns bind by position.

    The table first holds an older dimension, built from the files landed
    before ``cutoff``; the new one, over all files, replaces every row.
    """
    wh = _warehouse(spark, "dimension")
    wh.ensure(spark, wh.consumption)
    table = wh.name(wh.consumption, "dim_campaign")
    create_table(spark, table, cons.DIM_CAMPAIGN_DDL, wh.location(wh.consumption, "dim_campaign"))
    earlier = _first_run_cells(spark, tables_dir, cutoff)["leads"]
    older = cons.dim_campaign(cur.d_campaign(typed_rows(earlier, LEADS)))
    older.select(F.concat(F.col("campaign"), F.lit(" (earlier)")), F.col("sk") + 1000).write.insertInto(table)
    dim = _consumption(spark, tables_dir)["dim_campaign"]
    overwrite_table(dim.select(F.col("campaign").alias("name"), F.col("sk").alias("number")), table)
    return spark.table(table)


# ----------------------------------------------------------------- loads


def ingest_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of the four feeds into a fresh clean source layer; rows per feed."""
    root = new_run_folder(spark, "source")
    done = loads.load_feeds(spark, _cells(spark, tables_dir), root, "full")
    return spark.createDataFrame(done, "feed string, rows bigint")


def _first_run_cells(spark: SparkSession, tables_dir: str, cutoff) -> dict[str, DataFrame]:
    log = read_landing_files(spark, tables_dir)
    return {name: landed_before(df, log, cutoff) for name, df in _cells(spark, tables_dir).items()}


def _two_incremental_runs(
    spark: SparkSession, tables_dir: str, cutoff, root: str, feeds: list[str] | None = None
) -> list[tuple[str, int, int]]:
    out = []
    for run, cells in ((1, _first_run_cells(spark, tables_dir, cutoff)), (2, _cells(spark, tables_dir))):
        out += [(feed, run, rows) for feed, rows in loads.load_feeds(spark, cells, root, "incremental", feeds)]
    return out


def ingest_incremental_load(spark: SparkSession, tables_dir: str, cutoff=FIRST_RUN_CUTOFF) -> DataFrame:
    """Two incremental runs (files landed before ``cutoff``, then all); rows appended per run."""
    done = _two_incremental_runs(spark, tables_dir, cutoff, new_run_folder(spark, "source"))
    return spark.createDataFrame(done, "feed string, run int, rows bigint")


def ingest_restart_after_stop(spark: SparkSession, tables_dir: str, cutoff=FIRST_RUN_CUTOFF) -> DataFrame:
    """Run 1, run 2 stopped after two feeds, then run 2 again; rows stored per feed."""
    root = new_run_folder(spark, "source")
    loads.load_feeds(spark, _first_run_cells(spark, tables_dir, cutoff), root, "incremental")
    everything = _cells(spark, tables_dir)
    loads.load_feeds(spark, everything, root, "incremental", feeds=["leads", "messages"])
    loads.load_feeds(spark, everything, root, "incremental")
    parts = [
        loads.read_source(spark, root, feed).agg(F.count(F.lit(1)).alias("stored")).select(
            F.lit(name).alias("feed"), "stored"
        )
        for name, feed in FEEDS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def repair_source_days(spark: SparkSession, tables_dir: str, cutoff=FIRST_RUN_CUTOFF) -> DataFrame:
    """The days that two incremental runs leave wrong, after they were replaced by their clean rows."""
    root, cells = new_run_folder(spark, "source"), _cells(spark, tables_dir)
    with loads.cleaned_once(cells, root):
        _two_incremental_runs(spark, tables_dir, cutoff, root)
        return upkeep.repair_source(spark, cells, root)


def erase_lead(spark: SparkSession, tables_dir: str, lead_id: str = "LD200000000001") -> DataFrame:
    """Full load, one lead erased, full load again: rows and days removed, rows stored at the end."""
    root = new_run_folder(spark, "source")
    feeds = [feed.name for feed in upkeep.LEAD_FEEDS]
    loads.load_feeds(spark, _cells(spark, tables_dir), root, "full", feeds)
    removed = upkeep.erase_lead(spark, root, lead_id)
    loads.load_feeds(spark, _cells(spark, tables_dir), root, "full", feeds)
    done = [(name, rows, days, loads.read_source(spark, root, FEEDS[name]).count()) for name, rows, days in removed]
    return spark.createDataFrame(done, "feed string, removed_rows bigint, removed_days bigint, stored_rows bigint")


def withdraw_landing_file(spark: SparkSession, tables_dir: str, cutoff=FIRST_RUN_CUTOFF) -> DataFrame:
    """Full load of the leads, then the last file that landed before ``cutoff`` is withdrawn: rows that change per day."""
    root, cells = new_run_folder(spark, "source"), read_cells(spark, tables_dir, LEADS)
    loads.full_load(cells, LEADS, root)
    landed = read_landing_files(spark, tables_dir).filter((F.col("feed") == LEADS.name) & (F.col("landed_at") < F.lit(cutoff)))
    last = landed.agg(F.max(F.struct("landed_at", "src_file")).alias("last")).select("last.src_file").first()[0]
    return upkeep.withdraw_file(spark, cells, LEADS, root, last)


def compact_source_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing file loaded by itself, then the files of each day merged: rows and files per feed and day."""
    root = new_run_folder(spark, "source")
    parts = []
    for name, feed in FEEDS.items():
        cells = read_cells(spark, tables_dir, feed)
        loads.append_each_file(spark, cells, feed, root)
        parts.append(compaction.compact_days(spark, root, feed).select(F.lit(name).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, parts)


def high_watermark(spark: SparkSession, tables_dir: str, cutoff=FIRST_RUN_CUTOFF) -> DataFrame:
    """Each feed's stored mark after an incremental run over the files landed before ``cutoff``."""
    root = new_run_folder(spark, "source")
    loads.load_feeds(spark, _first_run_cells(spark, tables_dir, cutoff), root, "incremental")
    marks = [(name, loads.high_watermark(spark, root, feed)) for name, feed in FEEDS.items()]
    df = spark.createDataFrame(marks, "feed string, mark_micros bigint")
    return df.select("feed", F.timestamp_micros("mark_micros").alias("mark"))


def filter_after_watermark_leads(spark: SparkSession, tables_dir: str, cutoff=FIRST_RUN_CUTOFF) -> DataFrame:
    """Cleaned leads strictly after the leads mark left by the first incremental run."""
    root = new_run_folder(spark, "source")
    loads.load_feeds(spark, _first_run_cells(spark, tables_dir, cutoff), root, "incremental", feeds=["leads"])
    mark = loads.high_watermark(spark, root, LEADS)
    return filter_after_watermark(normalize_leads(spark, tables_dir), LEADS.event, mark)


def late_rows_skipped(spark: SparkSession, tables_dir: str, cutoff=FIRST_RUN_CUTOFF) -> DataFrame:
    """Clean rows that arrive after the first run with a time at or before its mark."""
    return quality.late_rows_skipped(_cells(spark, tables_dir), _first_run_cells(spark, tables_dir, cutoff))


def overwrite_partitions_replay(spark: SparkSession, tables_dir: str, cutoff=FIRST_RUN_CUTOFF) -> DataFrame:
    """Two full loads of leads from disjoint batches of files; the days of the second replace."""
    root = new_run_folder(spark, "source")
    log = read_landing_files(spark, tables_dir)
    cells = read_cells(spark, tables_dir, LEADS)
    loads.full_load(landed_before(cells, log, cutoff), LEADS, root)
    loads.full_load(landed_from(cells, log, cutoff), LEADS, root)
    return loads.read_source(spark, root, LEADS)


def append_partitions_leads(spark: SparkSession, tables_dir: str, cutoff=FIRST_RUN_CUTOFF) -> DataFrame:
    """Two cleaned lead batches appended to one partitioned folder; every row of both kept."""
    root = new_run_folder(spark, "source")
    log = read_landing_files(spark, tables_dir)
    cells = read_cells(spark, tables_dir, LEADS)
    folder = loads.feed_folder(root, LEADS)
    for batch in (landed_before(cells, log, cutoff), landed_from(cells, log, cutoff)):
        append_partitions(clean_rows_with_calendar(batch, LEADS), folder, loads.PARTITIONS)
    return loads.read_source(spark, root, LEADS)


def parquet_scan_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned appointments written partitioned by day and read back by path."""
    folder = f"{new_run_folder(spark, 'source')}/appointments"
    rows = clean_rows_with_calendar(read_cells(spark, tables_dir, APPOINTMENTS), APPOINTMENTS)
    overwrite_partitions(rows, folder, loads.PARTITIONS)
    return parquet_scan(spark, folder, loads.source_ddl(APPOINTMENTS))


def register_source_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load, then the clean source folders registered as partitioned tables."""
    root = new_run_folder(spark, "source")
    loads.load_feeds(spark, _cells(spark, tables_dir), root, "full")
    names = loads.register_source_tables(spark, root)
    return _source_table_summary(spark, names)


def _source_table_summary(spark: SparkSession, names: list[str]) -> DataFrame:
    """Per registered table: the partitions the catalog knows and the rows read through it."""
    parts = []
    for n in names:
        table = f"`{loads.SOURCE_DATABASE}`.`{n}`"
        known = spark.sql(f"SHOW PARTITIONS {table}").agg(F.count(F.lit(1)).alias("partitions"))
        rows = spark.table(table).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            known.withColumn("table_name", F.lit(n)).join(rows.withColumn("table_name", F.lit(n)), "table_name")
        )
    return reduce(DataFrame.unionByName, parts).select("table_name", "partitions", "rows")


def scheduled_ingest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hand-triggered ingest: full load, registration, then the listed source tables.

    Runs with the session time zone pinned to UTC and restores it afterwards.
    A failing step raises before the next starts.
    """
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        root = new_run_folder(spark, "source")
        loads.load_feeds(spark, _cells(spark, tables_dir), root, "full")
        registered = set(loads.register_source_tables(spark, root))
        listed = [t.name for t in spark.catalog.listTables(loads.SOURCE_DATABASE) if t.name in registered]
        summary = _source_table_summary(spark, sorted(listed)).select("table_name", "rows")
        return spark.createDataFrame(summary.collect(), "table_name string, rows bigint")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def incremental_replay_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an incremental load after every landing file leaves stored, per feed.

    Files are taken in arrival order (ties by name); after each one the load
    would clean all files seen so far and append the rows after the stored
    mark. The result is derived in grouped passes instead of one load per file,
    see ``leadlake.plans.replay``. Returns the runs (files), the rows stored,
    and the clean rows over all files that are never stored.
    """
    log = read_landing_files(spark, tables_dir)
    parts = [replay.replay_summary(read_cells(spark, tables_dir, feed), log, feed) for feed in FEEDS.values()]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ reports


def daily_summary_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily campaign report on the cleaned feeds."""
    cells = _cells(spark, tables_dir)
    return report.daily_summary_clean(cells["ads_spend"], cells["leads"], cells["messages"])


def daily_summary_incremental(spark: SparkSession, tables_dir: str, cutoff=FIRST_RUN_CUTOFF) -> DataFrame:
    """The clean report over what two incremental runs leave in the source layer."""
    root = new_run_folder(spark, "source")
    used = ["leads", "messages", "ads_spend"]
    _two_incremental_runs(spark, tables_dir, cutoff, root, used)
    stored = {name: loads.read_source(spark, root, FEEDS[name]) for name in used}
    return report.daily_summary_from_clean(stored["ads_spend"], stored["leads"], stored["messages"])


def campaign_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns with cleaned leads but no spend, or spend but no leads."""
    cells = _cells(spark, tables_dir)
    return report.campaign_coverage(clean_rows(cells["leads"], LEADS), clean_rows(cells["ads_spend"], ADS_SPEND))


def _clean(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: clean_rows(read_cells(spark, tables_dir, feed), feed) for name, feed in FEEDS.items()}


def lead_funnel_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, messaged leads, booked leads and booking revenue per lead campaign."""
    c = _clean(spark, tables_dir)
    return funnel.lead_funnel_by_campaign(c["leads"], c["messages"], c["appointments"])


def orphan_activity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned messages and bookings of leads that do not exist, per day."""
    c = _clean(spark, tables_dir)
    return funnel.orphan_activity_by_day(c["leads"], c["messages"], c["appointments"])


def cost_per_lead_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned spend, leads and spend per lead per campaign and month."""
    c = _clean(spark, tables_dir)
    return funnel.cost_per_lead_by_month(c["leads"], c["ads_spend"])


def booking_show_rate_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of bookings that end done, per service and month."""
    return journeys.booking_show_rate_by_service(normalize_appointments(spark, tables_dir))


def booking_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking's statuses over the landing files, with the time they held."""
    scanned = strict_scan(read_cells(spark, tables_dir, APPOINTMENTS), APPOINTMENTS, keep=("src_file",))
    return journeys.booking_status_history(scanned, read_landing_files(spark, tables_dir))


def campaign_return_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and booking revenue of each campaign up to each day."""
    c = _clean(spark, tables_dir)
    return journeys.campaign_return_to_date(c["ads_spend"], c["leads"], c["appointments"])


def response_time_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long leads wait for an agent's answer, per day and channel."""
    return journeys.response_time_by_channel(normalize_messages(spark, tables_dir))


def last_contact_before_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking with the last message exchanged with its lead before it."""
    bookings = clean_rows(read_cells(spark, tables_dir, APPOINTMENTS), APPOINTMENTS, ["booking_id", "lead_id", "booked_ts"])
    return contacts.last_contact_before_booking(bookings, normalize_messages(spark, tables_dir))


def channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of bookings that would be lost without each message channel."""
    bookings = clean_rows(read_cells(spark, tables_dir, APPOINTMENTS), APPOINTMENTS, ["lead_id", "booked_ts"])
    sent = clean_rows(read_cells(spark, tables_dir, MESSAGES), MESSAGES, ["msg_id", "lead_id", "channel", "msg_ts"])
    return contacts.channel_attribution(sent, bookings)


def active_leads_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active leads per day and channel and in the 7 and 30 days up to it, from stored daily summaries."""
    folder = new_run_folder(spark, "active-leads")
    contacts.store_active_leads(normalize_messages(spark, tables_dir), folder)
    return contacts.active_leads_trailing(spark, folder)


def time_to_booking_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the share of leads without a booking falls with the days since they came in, per lead channel."""
    leads = clean_rows(read_cells(spark, tables_dir, LEADS), LEADS, ["lead_id", "created_at", "channel"])
    return contacts.time_to_booking_curve(leads, clean_rows(read_cells(spark, tables_dir, APPOINTMENTS), APPOINTMENTS, ["lead_id", "booked_ts"]))


def lasting_campaign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register of campaign keys after all leads files."""
    keys = campaigns.CampaignKeys(spark, new_run_folder(spark, "campaign-keys"))
    files = read_landing_files(spark, tables_dir).filter(F.col("feed") == LEADS.name)
    keys.register(campaigns.first_seen(read_cells(spark, tables_dir, LEADS), files))
    return keys.read()


def spend_breaks_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of days over which each campaign's daily spend keeps its level."""
    return campaigns.spend_breaks_by_campaign(fact_daily_spend(spark, tables_dir))


def unify_campaign_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign names of cleaned leads and spend, each with the main spelling of its group."""
    named = [clean_rows(read_cells(spark, tables_dir, feed), feed, ["campaign"]) for feed in (LEADS, ADS_SPEND)]
    return spellings.main_names(reduce(DataFrame.unionByName, named), "campaign")
