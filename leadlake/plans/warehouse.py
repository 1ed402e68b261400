"""The warehouse: typed and raw source layers, curated and consumption tables.

A ``Warehouse`` names a root folder; every table is an external Parquet table
at ``<root>/<database>/<table>`` registered in Spark's catalog, so dropping a
table entry never loses files that another session may read, and a rebuild
overwrites its own folder.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.feeds import ADS_SPEND, APPOINTMENTS, FEEDS, LEADS, MESSAGES, Feed
from leadlake.operators.aggregate import fact_channel_messages, fact_daily_bookings, fact_daily_spend
from leadlake.operators.sink import (
    create_table,
    ensure_database,
    export_delimited,
    overwrite_partitions,
    overwrite_table,
    read_delimited_export,
    rebuild_table,
)
from leadlake.plans import consumption as cons
from leadlake.plans import curated as cur
from leadlake.plans.report import REPORT_DDL, daily_summary_raw
from leadlake.plans.routes import raw_rows, typed_rows
from leadlake.session import OnDemand, qualified_path

PARTITIONS = ("y", "m", "d")


@dataclass(frozen=True)
class Warehouse:
    """A warehouse root and the database name of each layer."""

    root: str
    source: str = "source"
    curated: str = "curated"
    consumption: str = "consumption"
    default: str = "default"

    def location(self, database: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{database}/{table}"

    @staticmethod
    def name(database: str, table: str) -> str:
        return f"`{database}`.`{table}`"

    def layers(self) -> tuple[str, ...]:
        return (self.source, self.curated, self.consumption)

    def ensure(self, spark: SparkSession, database: str) -> None:
        """Create a layer's database if missing, located under the warehouse root."""
        ensure_database(spark, database, f"{self.root.rstrip('/')}/{database}")


def _counts(spark: SparkSession, tables: list[tuple[str, str]], extra=None) -> DataFrame:
    """One row per ``(label, table)`` with its row count, read back through the catalog."""
    parts = []
    for label, table in tables:
        aggs = [F.count(F.lit(1)).alias("rows")] + (extra or [])
        parts.append(spark.table(table).agg(*aggs).select(F.lit(label).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def raw_ddl(feed: Feed) -> str:
    """Schema of a raw source table: text columns (spend numeric), partition ``dt`` last."""
    if feed is ADS_SPEND:
        return "campaign string, spend double, dt date"
    return f"{feed.ddl(text=True)}, dt date"


def build_source_typed(spark: SparkSession, wh: Warehouse, cells_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Drop and rebuild the typed source tables, partitioned by ``y/m/d``.

    Returns per table the stored rows and the rows stored with a NULL date
    (they sit in the NULL partition and read back with NULL ``y, m, d``).
    """
    wh.ensure(spark, wh.source)
    tables = []
    for name, feed in FEEDS.items():
        table = wh.name(wh.source, feed.typed_table)
        rebuild_table(typed_rows(cells_by_feed[name], feed), table, wh.location(wh.source, feed.typed_table), PARTITIONS)
        tables.append((feed.typed_table, table))
    nulls = F.count_if(F.col("event_date").isNull()).alias("null_date_rows")
    return _counts(spark, tables, [nulls])


def build_source_raw(spark: SparkSession, wh: Warehouse, fields_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Load the raw source tables, partitioned by ``dt``, replacing only the days present.

    Each table is declared over its folder, the batch is written with dynamic
    partition overwrite, and partitions are recovered from the folder after the
    load. Returns per table the stored rows and the distinct non-NULL days.
    """
    tables = []
    for name, feed in FEEDS.items():
        table = wh.name(wh.default, feed.raw_table)
        location = wh.location(wh.default, feed.raw_table)
        create_table(spark, table, raw_ddl(feed), location, ("dt",))
        overwrite_partitions(raw_rows(fields_by_feed[name], feed), location, ("dt",))
        spark.catalog.recoverPartitions(table)
        tables.append((feed.raw_table, table))
    days = F.count_distinct(F.col("dt")).alias("days")
    return _counts(spark, tables, [days])


def raw_tables(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """The stored raw source tables by feed name."""
    return {name: spark.table(wh.name(wh.default, feed.raw_table)) for name, feed in FEEDS.items()}


def typed_tables(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """The stored typed source tables by feed name."""
    return {name: spark.table(wh.name(wh.source, feed.typed_table)) for name, feed in FEEDS.items()}


CURATED_TABLES = ("d_campaign", "f_interactions", "f_bookings", "f_messages", "f_ad_spend")
CONSUMPTION_TABLES = ("dim_campaign", "fact_daily_bookings", "fact_channel_messages", "fact_daily_spend")


def curated_frames(typed: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """The curated tables as DataFrames over typed source rows, each made when it is asked for."""
    return OnDemand(
        {
            "d_campaign": lambda: cur.d_campaign(typed[LEADS.name]),
            "f_interactions": lambda: cur.f_interactions(typed[LEADS.name]),
            "f_bookings": lambda: cur.f_bookings(typed[APPOINTMENTS.name]),
            "f_messages": lambda: cur.f_messages(typed[MESSAGES.name]),
            "f_ad_spend": lambda: cur.f_ad_spend(typed[ADS_SPEND.name]),
        }
    )


def build_curated_layer(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Rebuild the five curated tables from the stored typed source tables."""
    wh.ensure(spark, wh.curated)
    frames = curated_frames(typed_tables(spark, wh))
    tables = []
    for name in CURATED_TABLES:
        table = wh.name(wh.curated, name)
        if name == "d_campaign":
            create_table(spark, table, cur.D_CAMPAIGN_DDL, wh.location(wh.curated, name))
            overwrite_table(frames[name], table)
        else:
            rebuild_table(frames[name], table, wh.location(wh.curated, name))
        tables.append((name, table))
    return _counts(spark, tables)


def curated_tables(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """The stored curated tables by name."""
    return {name: spark.table(wh.name(wh.curated, name)) for name in CURATED_TABLES}


def consumption_frames(curated: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    """The consumption tables as DataFrames over curated rows, each made when it is asked for."""
    return OnDemand(
        {
            "dim_campaign": lambda: cons.dim_campaign(curated["d_campaign"]),
            "fact_daily_bookings": lambda: fact_daily_bookings(curated["f_bookings"]),
            "fact_channel_messages": lambda: fact_channel_messages(curated["f_messages"]),
            "fact_daily_spend": lambda: fact_daily_spend(curated["f_ad_spend"]),
        }
    )


def build_consumption_layer(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Replace the dimension and the three KPI tables from the stored curated tables."""
    wh.ensure(spark, wh.consumption)
    frames = consumption_frames(curated_tables(spark, wh))
    tables = []
    for name in CONSUMPTION_TABLES:
        table = wh.name(wh.consumption, name)
        if name == "dim_campaign":
            create_table(spark, table, cons.DIM_CAMPAIGN_DDL, wh.location(wh.consumption, name))
            overwrite_table(frames[name], table)
        else:
            rebuild_table(frames[name], table, wh.location(wh.consumption, name))
        tables.append((name, table))
    return _counts(spark, tables)


def export_daily_summary(spark: SparkSession, wh: Warehouse, folder: str) -> DataFrame:
    """Write the raw-route report as one headerless file and read it back in file order."""
    report = daily_summary_raw(*[raw_tables(spark, wh)[n] for n in ("ads_spend", "leads", "messages")])
    export_delimited(report, folder, order_by=("dt", "campaign"))
    return read_delimited_export(spark, folder, REPORT_DDL)


def warehouse_end_to_end(
    spark: SparkSession,
    wh: Warehouse,
    cells_by_feed: Mapping[str, DataFrame],
    fields_by_feed: Mapping[str, DataFrame],
    report_folder: str,
) -> DataFrame:
    """Typed source, curated, consumption, raw source and the report export, in order.

    Returns one row per table or export written with its row count. Each layer
    is stored before the next one reads it; a rerun rebuilds the same tables.
    """
    typed = build_source_typed(spark, wh, cells_by_feed).select("table_name", "rows")
    curated = build_curated_layer(spark, wh)
    consumption = build_consumption_layer(spark, wh)
    raw = build_source_raw(spark, wh, fields_by_feed).select("table_name", "rows")
    export = export_daily_summary(spark, wh, report_folder).agg(F.count(F.lit(1)).alias("rows"))
    export = export.select(F.lit("daily_summary").alias("table_name"), "rows")
    return reduce(DataFrame.unionByName, [typed, curated, consumption, raw, export])


def _location(spark: SparkSession, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location")
    row = described.select("data_type").first()
    return row[0] if row else ""


def _under(spark: SparkSession, location: str, root: str) -> bool:
    """Whether a folder is ``root`` or lies below it, both with their file system's full address."""
    inner, outer = (qualified_path(spark, path) for path in (location, root))
    return inner == outer or inner.startswith(f"{outer}/")


def layer_audit(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every table of the warehouse's layers with its columns and row count.

    Lists the source, curated and consumption databases and the raw ``src_``
    tables of the default database, keeping the tables stored under this
    warehouse's root. Columns are listed in order with partition columns last.
    """
    found: list[tuple[str, str, str]] = []
    for db in (*wh.layers(), wh.default):
        if not spark.catalog.databaseExists(db):
            continue
        for t in spark.catalog.listTables(db):
            if t.isTemporary or (db == wh.default and not t.name.startswith("src_")):
                continue
            full = wh.name(db, t.name)
            if not _under(spark, _location(spark, full), wh.root):
                continue
            cols = spark.catalog.listColumns(f"{db}.{t.name}")
            names = [c.name for c in cols if not c.isPartition] + [c.name for c in cols if c.isPartition]
            found.append((db, t.name, ",".join(names)))
    if not found:
        return spark.createDataFrame([], "layer string, table_name string, columns string, rows bigint")
    parts = [
        spark.table(wh.name(db, name)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(db).alias("layer"), F.lit(name).alias("table_name"), F.lit(cols).alias("columns"), "rows"
        )
        for db, name, cols in found
    ]
    return reduce(DataFrame.unionByName, parts)


def kpi_preview(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The stored daily booking KPIs as published, oldest day first (NULL day first)."""
    table = spark.table(wh.name(wh.consumption, "fact_daily_bookings"))
    return table.select("dt", "total_bookings", "total_revenue").orderBy(F.col("dt").asc_nulls_first())
