"""Parquet layer readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parquet_scan(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a (possibly partitioned) Parquet folder by path with a declared schema.

    Partition folders ``y=.../m=.../d=...`` come back as typed columns when the
    schema names them; no schema inference or file sampling happens.
    """
    return spark.read.schema(ddl).option("basePath", path).parquet(path)
