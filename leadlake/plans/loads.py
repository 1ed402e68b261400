"""Loading the clean route into the day-partitioned source layer.

``full_load`` replaces the day partitions present in the batch and keeps the
others. ``incremental_load`` appends the clean rows strictly after the feed's
stored high-water mark. Both count the rows they write inside the write.
The source layer keeps one folder per feed below a source root, partitioned
by ``y/m/d``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import islice

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.feeds import CALENDAR_COLUMNS, FEEDS, Feed
from leadlake.operators.filters import event_micros, filter_after_watermark
from leadlake.operators.sink import append_partitions, ensure_database, overwrite_partitions, rebuild_table, register_partitioned
from leadlake.plans.quality import malformed_rows
from leadlake.plans.routes import clean_rows_with_calendar
from leadlake.session import child_folders, path_exists
from leadlake.sources.parquet import parquet_scan

PARTITIONS = ("y", "m", "d")
MODES = ("full", "incremental")
SOURCE_DATABASE = "source"
#: So many landing files are loaded side by side, and a task takes so many rows of a file.
FILES_AT_ONCE, TASK_ROWS = 5000, 2_000_000


def source_ddl(feed: Feed) -> str:
    """Schema of a clean source folder: the feed columns, event date and day parts."""
    return f"{feed.ddl()}, event_date date, y int, m int, d int"


def feed_folder(source_root: str, feed: Feed) -> str:
    """The clean source folder of a feed below the source root."""
    return f"{source_root.rstrip('/')}/{feed.name}"


def read_source(spark: SparkSession, source_root: str, feed: Feed) -> DataFrame:
    """The stored clean rows of a feed, partition columns restored."""
    return parquet_scan(spark, feed_folder(source_root, feed), source_ddl(feed))


def _erased_folder(source_root: str) -> str:
    return f"{source_root.rstrip('/')}/erased_leads"


def remember_erased(spark: SparkSession, source_root: str, lead_id: str) -> None:
    """Note a lead that no later load below this source root may store."""
    spark.createDataFrame([(lead_id,)], "lead_id string").coalesce(1).write.mode("append").parquet(_erased_folder(source_root))


def _withdrawn_folder(source_root: str) -> str:
    return f"{source_root.rstrip('/')}/withdrawn_files"


def remember_withdrawn(spark: SparkSession, source_root: str, src_file: str) -> None:
    """Note a landing file whose rows no later load below this source root may use."""
    spark.createDataFrame([(src_file,)], "src_file string").coalesce(1).write.mode("append").parquet(_withdrawn_folder(source_root))


def load_rows(cells: DataFrame, feed: Feed, source_root: str, per: tuple[str, ...] = ()) -> DataFrame:
    """The clean rows of a batch with calendar columns, without withdrawn files and erased leads; ``per`` as in ``clean_rows``."""
    spark, folder = cells.sparkSession, _withdrawn_folder(source_root)
    if "src_file" in cells.columns and path_exists(spark, folder):
        cells = cells.join(spark.read.schema("src_file string").parquet(folder), "src_file", "left_anti")
    rows = clean_rows_with_calendar(cells, feed, per)
    folder = _erased_folder(source_root)
    if "lead_id" not in feed.columns or not path_exists(spark, folder):
        return rows
    erased = spark.read.schema("lead_id string").parquet(folder)
    return rows.join(erased, "lead_id", "left_anti").select(*rows.columns)


@contextmanager
def cleaned_once(cells_by_feed: Mapping[str, DataFrame], source_root: str) -> Iterator[None]:
    """Inside the block, loads and repairs of these same batches clean them only once.

    The clean rows are kept on the executors' disks from their first use to the end
    of the block. Leads erased or files withdrawn inside it are still left out.
    """
    kept = [load_rows(cells_by_feed[name], feed, source_root).persist(StorageLevel.DISK_ONLY) for name, feed in FEEDS.items()]
    try:
        yield
    finally:
        for rows in kept:
            rows.unpersist()


def full_load(cells: DataFrame, feed: Feed, source_root: str) -> int:
    """Clean a batch and replace the day partitions it holds; returns rows written."""
    return overwrite_partitions(load_rows(cells, feed, source_root), feed_folder(source_root, feed), PARTITIONS)


def append_each_file(spark: SparkSession, cells: DataFrame, feed: Feed, source_root: str) -> int:
    """Load every landing file of ``cells`` by itself and append its rows; returns the rows appended.

    Stores what one load after another would: each file is cleaned alone, keys that
    repeat across files stay, and each file adds data files of its own to its days.
    The loads run side by side, a task or more for each file.
    """
    sizes = cells.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows")).orderBy("src_file").toLocalIterator()
    appended = 0
    while files := list(islice(sizes, FILES_AT_ONCE)):
        plan, tasks = [], 0
        for file in files:
            count = -(-file["rows"] // TASK_ROWS)
            plan.append((file["src_file"], tasks, count))
            tasks += count
        places = F.broadcast(spark.createDataFrame(plan, "src_file string, first int, tasks int"))
        rows = load_rows(cells.join(places.select("src_file"), "src_file", "left_semi"), feed, source_root, per=("src_file",))
        task = F.col("first") + F.pmod(F.xxhash64(*feed.columns), F.col("tasks"))
        placed = rows.join(places, "src_file").repartitionById(tasks, task.cast("int"))
        appended += append_partitions(placed.drop("src_file", "first", "tasks"), feed_folder(source_root, feed), PARTITIONS, balance=False)
    return appended


def _partition_values(spark: SparkSession, folder: str, name: str) -> list[int]:
    """Values of ``name=<int>`` sub-folders, newest first; the NULL partition is skipped."""
    values = []
    for child in child_folders(spark, folder):
        key, _, value = child.partition("=")
        if key == name and value.lstrip("-").isdigit():
            values.append(int(value))
    return sorted(values, reverse=True)


def newest_days(spark: SparkSession, folder: str):
    """Day partitions ``(y, m, d)`` of a source folder, newest first, found by listing folders.

    Only the folders along the way are listed (years, then the months of a
    year, then its days), never the data files, so the cost does not grow
    with the rows stored.
    """
    for y in _partition_values(spark, folder, "y"):
        for m in _partition_values(spark, f"{folder}/y={y}", "m"):
            for d in _partition_values(spark, f"{folder}/y={y}/m={m}", "d"):
                yield y, m, d


def high_watermark(spark: SparkSession, source_root: str, feed: Feed) -> int | None:
    """Latest event already stored for a feed, as epoch microseconds, or None.

    A date-valued feed's mark is midnight UTC of its latest day. None means the
    folder is missing or holds no row; any other read failure propagates. The
    newest day partition is found from the folder names, and only that day is
    read for the maximum (the next older day if it holds no row).
    """
    folder = feed_folder(source_root, feed)
    if not path_exists(spark, folder):
        return None
    stored = read_source(spark, source_root, feed)
    for y, m, d in newest_days(spark, folder):
        day = stored.where((F.col("y") == y) & (F.col("m") == m) & (F.col("d") == d))
        mark = day.agg(F.max(event_micros(day, feed.event)).alias("mark")).first()["mark"]
        if mark is not None:
            return mark
    return None


def incremental_load(spark: SparkSession, cells: DataFrame, feed: Feed, source_root: str) -> int:
    """Append the clean rows strictly after the stored mark; returns rows appended.

    The mark is fixed before the write starts, and de-duplication runs before
    the mark filter. Rows equal to the mark and late rows are skipped; a key
    already stored may be appended again with a later time.
    """
    mark = high_watermark(spark, source_root, feed)
    batch = filter_after_watermark(load_rows(cells, feed, source_root), feed.event, mark)
    return append_partitions(batch, feed_folder(source_root, feed), PARTITIONS)


def load_feeds(
    spark: SparkSession,
    cells_by_feed: Mapping[str, DataFrame],
    source_root: str,
    mode: str,
    feeds: Iterable[str] | None = None,
) -> list[tuple[str, int]]:
    """Load the feeds one after another in ``full`` or ``incremental`` mode.

    Returns ``(feed, rows written)`` in load order. Any other mode is rejected
    before anything is read. A failing feed stops the run; feeds already loaded
    stay loaded, and a restart of an incremental run appends nothing to them
    because their mark has moved past every row.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    names = list(feeds) if feeds is not None else list(FEEDS)
    done = []
    for name in names:
        feed = FEEDS[name]
        if mode == "full":
            rows = full_load(cells_by_feed[name], feed, source_root)
        else:
            rows = incremental_load(spark, cells_by_feed[name], feed, source_root)
        done.append((name, rows))
    return done


def load_all(spark: SparkSession, cells_by_feed: Mapping[str, DataFrame], source_root: str, mode: str) -> DataFrame:
    """Load all four feeds in ``full`` or ``incremental`` mode; ``(feed, rows)`` per feed plus the total."""
    done = load_feeds(spark, cells_by_feed, source_root, mode)
    rows = done + [("total", sum(n for _, n in done))]
    return spark.createDataFrame(rows, "feed string, rows bigint")


def load_with_quarantine(
    spark: SparkSession, cells_by_feed: Mapping[str, DataFrame], source_root: str, database: str = SOURCE_DATABASE
) -> DataFrame:
    """Full load of all feeds that keeps the malformed rows, with their reasons, in ``<database>.quarantine``.

    The quarantine is rebuilt by every run, so it never holds a row twice. See
    ``leadlake.plans.quality.malformed_rows`` for its columns.
    """
    load_feeds(spark, cells_by_feed, source_root, "full")
    root = source_root.rstrip("/")
    ensure_database(spark, database, f"{root}/_database")
    table = f"`{database}`.`quarantine`"
    rebuild_table(malformed_rows(cells_by_feed), table, f"{root}/quarantine")
    return spark.table(table)


def register_source_tables(spark: SparkSession, source_root: str, database: str = SOURCE_DATABASE) -> list[str]:
    """Expose each clean feed folder as ``<database>.<feed>_src`` and discover its days."""
    ensure_database(spark, database, f"{source_root.rstrip('/')}/_database")
    names = []
    for feed in FEEDS.values():
        table = f"`{database}`.`{feed.source_table}`"
        register_partitioned(spark, table, source_ddl(feed), feed_folder(source_root, feed), PARTITIONS)
        names.append(feed.source_table)
    return names


__all__ = [
    "CALENDAR_COLUMNS",
    "MODES",
    "PARTITIONS",
    "append_each_file",
    "cleaned_once",
    "feed_folder",
    "full_load",
    "high_watermark",
    "incremental_load",
    "load_all",
    "load_feeds",
    "load_rows",
    "load_with_quarantine",
    "read_source",
    "register_source_tables",
    "remember_erased",
    "remember_withdrawn",
    "source_ddl",
]
