"""Landing-area readers.

The landing area holds one folder per feed (``leads/``, ``messages/``,
``appointments/``, ``ads_spend/``) of CSV files with one header line each.
Two readers cover the routes:

* ``read_landing_cells`` - quote-aware, all text, nothing dropped. This is the
  input of the clean and typed routes. A folder of already landed cells (one
  Parquet table per feed with ``src_file``) is equivalent, see ``read_cells``.
* ``read_landing_fields`` - splits every line on every comma, quotes being
  ordinary characters; the raw route.

Both skip exactly the first line of every file and never infer a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from leadlake.feeds import Feed
from leadlake.operators.scan import strict_scan


def _src_file(feed: Feed) -> F.Column:
    """The landing file of a row as ``<feed folder>/<file name>``."""
    return F.concat(F.lit(f"{feed.name}/"), F.col("_metadata.file_name"))


def _feed_folder(landing_root: str, feed: Feed) -> str:
    return f"{landing_root.rstrip('/')}/{feed.name}"


def _csv_files(spark: SparkSession, feed: Feed, **options: object) -> DataFrameReader:
    """A reader of a feed's landing files, its columns as text."""
    shared = {"header": True, "mode": "PERMISSIVE", "recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
    return spark.read.schema(feed.ddl(text=True)).options(**shared, **options)


def files_with_line_breaks(spark: SparkSession, landing_root: str, feed: Feed) -> list[str]:
    """The landing files of a feed that can hold a quoted cell with a line break.

    Doubled quotes inside a cell keep a line's number of quotes even, so only a
    line on which a cell is left open, or a stray quote, makes it odd. Lines are
    only counted, and large files are cut across many tasks.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(_feed_folder(landing_root, feed))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return [r[0] for r in lines.filter(quotes % 2 == 1).select("_metadata.file_path").distinct().collect()]


def read_landing_cells(spark: SparkSession, landing_root: str, feed: Feed, *, with_source: bool = True) -> DataFrame:
    """Quote-aware all-text read of a feed folder, plus ``src_file``.

    Quoted cells may hold commas, doubled quotes and line breaks. An empty field
    reads as NULL. Malformed lines are kept (PERMISSIVE). A file with line breaks
    in cells is read as a whole by one task; all others are cut across many.
    ``with_source=False`` leaves out ``src_file``.
    """
    columns = [_src_file(feed).alias("src_file"), *feed.columns] if with_source else feed.columns
    folder = _feed_folder(landing_root, feed)
    whole_files = files_with_line_breaks(spark, landing_root, feed)
    by_line = _csv_files(spark, feed, quote='"', escape='"').csv(folder)
    if not whole_files:
        return by_line.select(*columns)
    in_whole_file = F.col("_metadata.file_path").isin(whole_files)
    whole = _csv_files(spark, feed, quote='"', escape='"', multiLine=True).csv(folder)
    return by_line.filter(~in_whole_file).select(*columns).unionByName(whole.filter(in_whole_file).select(*columns))


def read_landing_fields(spark: SparkSession, landing_root: str, feed: Feed, *, with_source: bool = True) -> DataFrame:
    """Split each data line of a feed folder on every comma, quotes kept as text.

    Field i fills column i; missing fields are NULL, extra fields are dropped,
    empty fields are NULL. The read is line-based and splittable, so large
    files are cut across many tasks.
    """
    df = _csv_files(spark, feed, quote="").csv(_feed_folder(landing_root, feed))
    return df.select(_src_file(feed).alias("src_file"), *feed.columns) if with_source else df


def read_cells(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """A feed's landed cells stored as a Parquet table ``<tables_dir>/<cells_table>.parquet``.

    Such a table holds the output of ``read_landing_cells`` (``src_file`` plus
    the feed's text columns), so every transform accepts either.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{feed.cells_table}.parquet")


def read_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing log: one row per file with its feed and arrival time."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/landing_files.parquet")


def landed_before(cells: DataFrame, landing_files: DataFrame, cutoff) -> DataFrame:
    """The cells of the files that had landed strictly before ``cutoff``.

    Replays the landing area as it stood at a point in time. The landing log
    has one row per file, so the semi join's build side grows with files, not
    rows.
    """
    seen = landing_files.filter(F.col("landed_at") < F.lit(cutoff)).select("src_file")
    return cells.join(seen, "src_file", "left_semi")


def landed_from(cells: DataFrame, landing_files: DataFrame, cutoff) -> DataFrame:
    """The cells of the files that landed at or after ``cutoff``."""
    seen = landing_files.filter(F.col("landed_at") >= F.lit(cutoff)).select("src_file")
    return cells.join(seen, "src_file", "left_semi")


def csv_quoted_scan(spark: SparkSession, landing_root: str, feed: Feed) -> DataFrame:
    """Quote-aware all-text landing table of a feed; every record kept."""
    return read_landing_cells(spark, landing_root, feed)


def csv_delimited_scan(spark: SparkSession, landing_root: str, feed: Feed) -> DataFrame:
    """Landing lines of a feed split on every comma, quotes kept as text."""
    return read_landing_fields(spark, landing_root, feed)


def csv_strict_scan(spark: SparkSession, landing_root: str, feed: Feed) -> DataFrame:
    """Landing files read with the declared schema; malformed rows dropped whole.

    The files are read as text cells and typed by ``strict_scan``, so the rows
    kept never depend on which columns a later step selects.
    """
    return strict_scan(csv_quoted_scan(spark, landing_root, feed), feed, keep=("src_file",))
