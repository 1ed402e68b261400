"""Small hand-written landing cells for edge-case tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlake.feeds import Feed


def cells(spark: SparkSession, feed: Feed, rows: list[tuple], src_file: str | None = None) -> DataFrame:
    """A cell table for ``feed``: ``src_file`` plus one text column per feed column."""
    name = src_file or f"{feed.name}/{feed.name}_0001.csv"
    return spark.createDataFrame([(name, *r) for r in rows], f"src_file string, {feed.ddl(text=True)}")


# A four-feed scenario with duplicates, blanks, mixed case, NULL times, a junk
# time, a quoted comma and junk revenue. Made up for the tests.
LEADS_ROWS = [
    ("L1", "2024-01-01T09:00:00Z", " WEB ", "", "alpha"),
    ("L1", "2024-01-01T10:00:00Z", "chat", "ads", "alpha"),
    ("L2", "", "chat", "ads", "beta"),
    ("L2", "2024-01-02T23:59:59Z", "Chat", "ads", "beta"),
    ("L3", "not-a-time", "web", "ads", "alpha"),
    ("", "2024-01-01T11:00:00Z", "web", "ads", "gamma"),
    ("", "2024-01-02T11:00:00Z", "web", "ads", "gamma"),
]
MESSAGES_ROWS = [
    ("M1", "L1", "WEB", "2024-01-01T09:05:00Z", "lead"),
    ("M1", "L1", "WEB", "2024-01-01T09:05:00Z", "lead"),
    ("M2", "L1", "web", "2024-01-01T09:06:00Z", "agent"),
    ("M3", "L2", "chat", "", "lead"),
]
APPOINTMENTS_ROWS = [
    ("B1", "L1", "2024-01-01T12:00:00Z", "done", "cut, colour", "100.5"),
    ("B2", "L1", "2024-01-01T13:00:00Z", "cancelled", "cut", "20"),
    ("B3", "L2", "2024-01-02T12:00:00Z", "booked", "cut", ""),
    ("B4", "L2", "2024-01-02T13:00:00Z", "done", "cut", "abc"),
]
SPEND_ROWS = [
    ("alpha", "2024-01-01", "10"),
    ("alpha", "2024-01-01", "15"),
    ("beta", "2024-01-01", "0"),
    ("beta", "2024-01-02", "-5"),
    ("", "2024-01-02", "7"),
]
