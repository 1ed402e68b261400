"""Projection with renaming."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns named as keys, in that order, each renamed to its value."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
