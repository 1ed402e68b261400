"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """An empty string becomes NULL; anything else is kept as is."""
    return F.nullif(c, F.lit(""))


def trimmed_or_null(c: Column) -> Column:
    """Trim spaces, then turn a value left empty into NULL."""
    return F.nullif(F.trim(c), F.lit(""))
