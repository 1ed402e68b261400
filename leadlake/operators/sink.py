"""Writers: partitioned Parquet, catalog tables and the delimited export.

Writers count the rows they write with an ``Observation`` attached to the
write itself, so a reported count is never a second evaluation of the plan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation, df: DataFrame) -> int:
    try:
        metrics = obs.get
    except Py4JJavaError as err:
        # Adaptive execution replaces a plan whose input turned out empty by an
        # empty relation, and the observation node goes with it; no metric row
        # then exists. Any other failure is passed on.
        if "assertion failed" in str(err.java_exception) and df.isEmpty():
            return 0
        raise
    return int(metrics.get("rows") or 0)


def _observed_writer(df: DataFrame, parts: Sequence[str], balance: bool = True):
    """A Parquet writer for ``df`` and the observation that counts what it writes.

    The rebalance hint lets adaptive execution cut large days into several
    tasks and merge small ones, so a busy day is not written by one task and a
    quiet one does not become hundreds of tiny files. The count is observed
    after that shuffle, in the stage that writes: its tasks' updates are
    applied once even when an earlier stage is re-run after a lost executor.
    Keys are mostly digits, which zstd stores in far fewer bytes than snappy.
    """
    balanced = df.hint("rebalance", *parts) if parts and balance else df
    observed, obs = _observed(balanced)
    writer = observed.write.format("parquet").option("compression", "zstd")
    return (writer.partitionBy(*parts) if parts else writer), obs


def overwrite_partitions(df: DataFrame, path: str, parts: Sequence[str], *, balance: bool = True) -> int:
    """Replace only the partitions present in ``df``; other partitions stay.

    Uses dynamic partition overwrite as a write option, so the session default
    (static, which would wipe the whole folder) does not matter. Old files go only
    after all new ones are written, so ``df`` may read from ``path``. Without
    ``balance``, each task writes the rows that it has.
    """
    writer, obs = _observed_writer(df, parts, balance)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
    return _rows(obs, df)


def append_partitions(df: DataFrame, path: str, parts: Sequence[str], *, balance: bool = True) -> int:
    """Add the rows of ``df`` as new files in their partitions; returns the row count.

    Existing files are never touched, so an empty batch leaves the folder's data
    as it was. Without ``balance``, each task writes the rows that it has.
    """
    writer, obs = _observed_writer(df, parts, balance)
    writer.mode("append").save(path)
    return _rows(obs, df)


def ensure_database(spark, name: str, location: str | None = None) -> None:
    """Create a catalog database if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def rebuild_table(
    df: DataFrame, table: str, location: str, partition_by: Sequence[str] = ()
) -> int:
    """Drop a table and recreate it from ``df`` as Parquet at an explicit location.

    The table is external: dropping it removes only the catalog entry, and the
    overwrite of the location replaces the old files, so repeated builds never
    add up rows. Returns the rows written.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    writer, obs = _observed_writer(df, partition_by)
    writer.mode("overwrite").option("path", location).saveAsTable(table)
    return _rows(obs, df)


def create_table(spark, table: str, ddl: str, location: str, partition_by: Sequence[str] = ()) -> None:
    """Declare an external Parquet table with a fixed schema at a location."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet{parts} LOCATION '{location}'")


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace all rows of an existing table; columns bind by position, not name."""
    df.write.insertInto(table, overwrite=True)


def register_partitioned(spark, table: str, ddl: str, location: str, partition_by: Sequence[str]) -> None:
    """Expose a partitioned folder as a table and discover its partitions.

    Registration is repeatable: the entry is recreated over the same location
    and partitions are recovered from the folder each time, so days added by a
    later load appear.
    """
    create_table(spark, table, ddl, location, partition_by)
    spark.catalog.recoverPartitions(table)


def _field(name: str) -> Column:
    text = F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('\\"')), F.lit('"'))
    return F.when(text.isNull(), F.lit("\\N")).when((text == "") | text.contains(",") | text.contains('"'), quoted).otherwise(text)


def export_delimited(df: DataFrame, folder: str, *, order_by: Sequence[str] = ()) -> None:
    """Write headerless comma-separated text, replacing the folder.

    NULL is written as ``\\N``; a value holding a comma or a double quote is
    quoted with inner quotes escaped by a backslash, and '' is written as "".
    All else is written as it is. With ``order_by`` the rows go to one file, and
    the task that writes it sorts them.
    """
    lines = df.repartition(1).sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_by]) if order_by else df
    lines.select(F.concat_ws(",", *[_field(c) for c in df.columns]).alias("line")).write.mode("overwrite").option("lineSep", "\n").text(folder)


def read_delimited_export(spark, folder: str, ddl: str) -> DataFrame:
    """Read an export written by ``export_delimited`` back, with at most one text column.

    Numbers and dates hold no comma, so they are taken from both ends of a line,
    and all between them is the text. Every text without a line break comes back
    as it was, but for ``\\N``, which the format cannot tell from NULL.
    """
    fields = StructType.fromDDL(ddl).fields
    if sum(isinstance(f.dataType, StringType) for f in fields) > 1:
        raise ValueError("an export with several text columns cannot be told apart")
    line = "(?s)^" + ",".join("(.*)" if isinstance(f.dataType, StringType) else "([^,]*)" for f in fields) + "$"
    columns = []
    for i, field in enumerate(fields, 1):
        cell = F.regexp_extract("value", line, i)
        inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('\\"'), F.lit('"'))
        value = F.when(cell.startswith('"'), inner).otherwise(cell)
        columns.append(F.when(cell != "\\N", value).cast(field.dataType).alias(field.name))
    return spark.read.option("lineSep", "\n").text(folder).select(*columns)
