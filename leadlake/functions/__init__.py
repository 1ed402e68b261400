"""Column expressions: text cleanup, strict and lenient parsing, UTC calendar parts.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and never depends on the session time zone.
"""

from leadlake.functions.parse import (
    is_empty,
    leading_date,
    lenient_decimal,
    lenient_timestamp,
    strict_date,
    strict_decimal,
    strict_timestamp,
)
from leadlake.functions.text import blank_to_null, trim_spaces, trimmed_or_null
from leadlake.functions.timeparts import midnight_utc, utc_date

__all__ = [
    "blank_to_null",
    "is_empty",
    "leading_date",
    "lenient_decimal",
    "lenient_timestamp",
    "midnight_utc",
    "strict_date",
    "strict_decimal",
    "strict_timestamp",
    "trim_spaces",
    "trimmed_or_null",
    "utc_date",
]
