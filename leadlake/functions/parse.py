"""Strict and lenient parsers for the text cells of the landing feeds.

Strict parsers decide whether a CSV row is malformed on the clean route: a
cell must be empty or match the declared format exactly. Lenient parsers
implement the typed and raw routes, where bad text turns into NULL and never
fails the job. All patterns are Java regular expressions evaluated by Spark; they
end in ``\\z``, as ``$`` would also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ssZ, the only timestamp form the clean route accepts.
STRICT_TIMESTAMP_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
# yyyy-MM-dd, the only date form the clean route accepts.
STRICT_DATE_RE = r"^\d{4}-\d{2}-\d{2}\z"
# Plain decimal: optional minus, digits, optional fraction, optional exponent.
STRICT_DECIMAL_RE = r"^-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
# Lenient decimal: as above with an optional plus or minus sign.
LENIENT_DECIMAL_RE = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"
# Lenient timestamp: date, optional T/space + HH:mm[:ss[.fraction]], optional Z or +-HH:mm.
LENIENT_TIMESTAMP_RE = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?)?"
    r"(Z|[+-](?:0\d|1[0-7]):[0-5]\d|[+-]18:00)?\z"
)
# A real date at the start of the text, followed by nothing, T or a space.
LEADING_DATE_RE = r"^(\d{4})-(\d{2})-(\d{2})(?:\z|[T ])"


def is_empty(c: Column) -> Column:
    """True for NULL and for the empty string, the two spellings of an empty CSV field."""
    return c.isNull() | (c == "")


def strict_timestamp(c: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` naming a real instant, read as UTC; NULL otherwise.

    The layout is checked first, so a plain cast, far cheaper than a pattern, reads the rest.
    """
    return F.when(c.rlike(STRICT_TIMESTAMP_RE), c.try_cast("timestamp"))


def strict_date(c: Column) -> Column:
    """``yyyy-MM-dd`` naming a real date; NULL otherwise."""
    return F.when(c.rlike(STRICT_DATE_RE), _make_date(c))


def strict_decimal(c: Column) -> Column:
    """A plain decimal number (no spaces, letters or separators) as DOUBLE; NULL otherwise."""
    return F.when(c.rlike(STRICT_DECIMAL_RE), c.try_cast("double"))


def lenient_decimal(c: Column) -> Column:
    """Surrounding spaces removed, a signed decimal with optional exponent; NULL otherwise."""
    t = F.trim(c)
    return F.when(t.rlike(LENIENT_DECIMAL_RE), t.try_cast("double"))


def lenient_timestamp(c: Column) -> Column:
    """The typed-route timestamp reader.

    After trimming spaces, accepts ``yyyy-MM-dd`` optionally followed by ``T`` or a
    space and ``HH:mm[:ss[.fraction]]``, optionally ending in ``Z`` or ``+-HH:mm``.
    Text without a zone is UTC. Impossible dates and any other text give NULL.

    One regular expression validates the layout; the parts are then cut at
    fixed positions, which is far cheaper than extracting each group by regex.
    """
    t = F.trim(c)
    n = F.length(t)
    zoned = (F.substring(t, -6, 1).isin("+", "-")) & (F.substring(t, -3, 1) == ":") & (n >= 16)
    offset_minutes = F.when(
        zoned,
        F.when(F.substring(t, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(t, -5, 2).try_cast("int") * 60 + F.substring(t, -2, 2).try_cast("int")),
    ).otherwise(F.lit(0))
    body_len = n - F.when(t.endswith("Z"), F.lit(1)).when(zoned, F.lit(6)).otherwise(F.lit(0))
    body = F.substring(t, F.lit(1), body_len)
    timed = body_len >= 16
    hours = F.when(timed, F.substring(body, 12, 2)).otherwise(F.lit("0")).try_cast("int")
    minutes = F.when(timed, F.substring(body, 15, 2)).otherwise(F.lit("0")).try_cast("int")
    whole = F.when(body_len >= 19, F.substring(body, 18, 2)).otherwise(F.lit("00"))
    fraction = F.when(body_len >= 21, F.substring(body, F.lit(21), body_len - 20)).otherwise(F.lit(""))
    seconds = F.concat(whole, F.lit("."), F.substring(F.concat(fraction, F.lit("000000")), 1, 6)).try_cast("decimal(8,6)")
    # Build the wall-clock time in UTC (a literal zone, resolved once), then
    # shift by the written offset: local = UTC + offset.
    wall = F.try_make_timestamp(
        F.substring(t, 1, 4).try_cast("int"),
        F.substring(t, 6, 2).try_cast("int"),
        F.substring(t, 9, 2).try_cast("int"),
        hours,
        minutes,
        seconds,
        F.lit("UTC"),
    )
    made = F.timestamp_micros(F.unix_micros(wall) - offset_minutes.cast("long") * 60_000_000)
    return F.when(t.rlike(LENIENT_TIMESTAMP_RE), made)


def leading_date(c: Column) -> Column:
    """The date written at the start of the text (after trimming spaces), offsets ignored.

    ``2025-01-05``, ``2025-01-05T23:10:00+07:00`` and ``2025-01-05 08:00`` all give
    2025-01-05; ``2025/01/05``, junk and impossible dates give NULL.
    """
    t = F.trim(c)
    return F.when(t.rlike(LEADING_DATE_RE), _make_date(t))


def _make_date(t: Column) -> Column:
    """The date in the first ten characters ``yyyy-MM-dd``; NULL when it does not exist."""
    y = F.substring(t, 1, 4).try_cast("int")
    m = F.substring(t, 6, 2).try_cast("int")
    d = F.substring(t, 9, 2).try_cast("int")
    return F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")
