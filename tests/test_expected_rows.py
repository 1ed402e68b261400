"""Reports and corrections against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from leadlake.feeds import ADS_SPEND, APPOINTMENTS, FEEDS, LEADS, MESSAGES
from leadlake.operators.scan import strict_scan
from leadlake.plans import journeys, loads, quality, upkeep
from leadlake.plans.routes import clean_rows
from tests.cells import APPOINTMENTS_ROWS, LEADS_ROWS, MESSAGES_ROWS, SPEND_ROWS, cells

JAN = dt.date(2024, 1, 1)
JAN_2 = dt.date(2024, 1, 2)


@pytest.fixture(scope="module")
def landed(spark):
    feeds = [(LEADS, LEADS_ROWS), (MESSAGES, MESSAGES_ROWS), (APPOINTMENTS, APPOINTMENTS_ROWS), (ADS_SPEND, SPEND_ROWS)]
    return {feed.name: cells(spark, feed, made) for feed, made in feeds}


@pytest.fixture(scope="module")
def clean(landed):
    return {feed.name: clean_rows(landed[feed.name], feed) for feed in (LEADS, MESSAGES, APPOINTMENTS, ADS_SPEND)}


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, expected: list[tuple]) -> bool:
    return rows(df) == sorted(expected, key=repr)


def test_quality_reports(landed):
    leads_file, bookings_file = "leads/leads_0001.csv", "appointments/appointments_0001.csv"
    assert same(quality.malformed_rows_report(landed), [("leads", leads_file, 1), ("appointments", bookings_file, 1)])
    assert same(
        quality.malformed_rows(landed),
        [
            ("leads", leads_file, ["L3", "not-a-time", "web", "ads", "alpha"], ["created_at"]),
            ("appointments", bookings_file, ["B4", "L2", "2024-01-02T13:00:00Z", "done", "cut", "abc"], ["revenue"]),
        ],
    )
    assert same(quality.feed_row_counts(landed), [("leads", 7, 6, 3), ("messages", 4, 4, 2), ("appointments", 4, 3, 3), ("ads_spend", 5, 5, 4)])
    assert same(quality.duplicate_key_report(landed), [("leads", 3, 3, 0), ("messages", 1, 1, 1), ("appointments", 0, 0, 0), ("ads_spend", 1, 1, 0)])
    assert same(quality.typed_conversion_losses(landed), [("leads", "created_at", "not-a-time", 1, 1), ("appointments", "revenue", "abc", 1, 1)])


def test_late_rows(spark, landed):
    first = {name: df.limit(0) for name, df in landed.items()}
    first["leads"] = cells(spark, LEADS, LEADS_ROWS[1:2])
    assert same(quality.late_rows_skipped(landed, first), [("leads", JAN, 1)])


def test_outcomes_and_payback(clean):
    leads, bookings, spend = clean["leads"], clean["appointments"], clean["ads_spend"]
    assert same(journeys.booking_show_rate_by_service(bookings), [("cut, colour", JAN, 1, 1, 0, 0, 1.0), ("cut", JAN, 2, 0, 0, 1, 0.0)])
    assert same(journeys.campaign_return_to_date(spend, leads, bookings), [("alpha", JAN, 10.0, 120.5), ("beta", JAN, 0.0, 0.0), ("beta", JAN_2, -5.0, 0.0)])


def test_waits_cross_hours_and_system_messages(spark):
    # Made-up message times; M5 and M6 are sent in the same second.
    sent = [
        ("M1", "L1", "web", "2024-01-01T08:00:00Z", "agent"),
        ("M2", "L1", "web", "2024-01-01T08:10:00Z", "LEAD"),
        ("M3", "L1", "chat", "2024-01-01T09:20:00Z", "lead"),
        ("M4", "L1", "chat", "2024-01-01T09:25:00Z", "system"),
        ("M5", "L1", "sms", "2024-01-01T12:00:00Z", "4711"),
        ("M6", "L1", "chat", "2024-01-01T12:00:00Z", "lead"),
        ("M7", "L2", "web", "2024-01-01T12:00:00Z", "lead"),
        ("M8", "L2", "web", "2024-01-01T12:00:10Z", "agent"),
        ("M9", "", "web", "2024-01-01T13:00:00Z", "lead"),
    ]
    found = journeys.response_time_by_channel(clean_rows(cells(spark, MESSAGES, sent), MESSAGES))
    assert same(found, [(JAN, "web", 2, 2, (13800 + 10) / 2), (JAN, "chat", 1, 0, None)])


def test_status_history_follows_the_files(spark):
    def file(name: str, *statuses: str):
        made = [(b, "L1", "", status, "cut", "") for b, status in (s.split(":") for s in statuses)]
        return cells(spark, APPOINTMENTS, made, name)

    landed = file("c", "B1:booked", "B1: Done ").union(file("a", "B1:booked", "B1:booked", "B2:booked"))
    landed = landed.union(file("b", "B1:BOOKED", "B2:")).union(file("d", "B1:booked")).union(file("lost", "B1:done"))
    hours = {"a": 1, "b": 2, "c": 2, "d": 3}
    log = spark.createDataFrame([(f, h * 3600) for f, h in hours.items()], "src_file string, s long").selectExpr("src_file", "timestamp_seconds(s) landed_at")
    history = journeys.booking_status_history(strict_scan(landed, APPOINTMENTS, keep=("src_file",)), log)
    found = history.selectExpr("booking_id", "version", "status", "unix_seconds(valid_from) / 3600", "unix_seconds(valid_to) / 3600")
    assert same(found, [("B1", 1, "booked", 1.0, 2.0), ("B1", 2, "done", 2.0, 3.0), ("B1", 3, "booked", 3.0, None), ("B2", 1, "booked", 1.0, None)])


def test_quarantine_is_rebuilt(spark, landed, tmp_path):
    for _ in range(2):
        kept = loads.load_with_quarantine(spark, landed, str(tmp_path), "quarantine_test")
        assert kept.count() == 2
    assert loads.read_source(spark, str(tmp_path), LEADS).count() == 3


def test_erased_lead_stays_erased(spark, landed, tmp_path):
    root, feeds = str(tmp_path), ["leads", "messages", "appointments"]
    loads.load_feeds(spark, landed, root, "full", feeds)
    assert upkeep.erase_lead(spark, root, "L1") == [("leads", 1, 1), ("messages", 2, 1), ("appointments", 2, 1)]
    for mode in ("full", "incremental"):
        loads.load_feeds(spark, landed, root, mode, feeds)
        assert {r["lead_id"] for r in loads.read_source(spark, root, LEADS).collect()} == {"L2", None}
        assert loads.read_source(spark, root, MESSAGES).count() == 0
        assert [r["booking_id"] for r in loads.read_source(spark, root, APPOINTMENTS).collect()] == ["B3"]
    assert upkeep.erase_lead(spark, root, "L1") == [("leads", 0, 0), ("messages", 0, 0), ("appointments", 0, 0)]


def test_repair_replaces_only_wrong_days(spark, tmp_path):
    root = str(tmp_path)
    first = [("L1", "2024-01-05T10:00:00Z", "web", "ads", "alpha"), ("L2", "2024-01-04T10:00:00Z", "web", "ads", "alpha")]
    late = [("L1", "2024-01-03T10:00:00Z", "web", "ads", "alpha")]
    loads.incremental_load(spark, cells(spark, LEADS, first), LEADS, root)
    everything = cells(spark, LEADS, first + late)
    loads.incremental_load(spark, everything, LEADS, root)
    repaired = upkeep.repair_source_days(spark, everything, LEADS, root)
    assert same(repaired, [(dt.date(2024, 1, 3), 0, 1), (dt.date(2024, 1, 5), 1, 0)])
    stored = loads.read_source(spark, root, LEADS)
    assert same(stored.select("lead_id", "event_date"), [("L1", dt.date(2024, 1, 3)), ("L2", dt.date(2024, 1, 4))])
    assert upkeep.repair_source_days(spark, everything, LEADS, root).count() == 0


def test_loads_and_repair_share_clean_rows(spark, tmp_path):
    root = str(tmp_path)
    late = [("L1", "2024-01-05T10:00:00Z", "web", "ads", "alpha"), ("L1", "2024-01-03T10:00:00Z", "web", "ads", "alpha")]
    batches = {name: cells(spark, feed, late if feed is LEADS else []) for name, feed in FEEDS.items()}
    with loads.cleaned_once(batches, root):
        assert loads.load_rows(batches["leads"], LEADS, root).storageLevel.useDisk
        loads.incremental_load(spark, cells(spark, LEADS, late[:1]), LEADS, root)
        repaired = upkeep.repair_source_days(spark, batches["leads"], LEADS, root)
        loads.remember_erased(spark, root, "L1")
        assert loads.load_rows(batches["leads"], LEADS, root).count() == 0
    assert same(repaired, [(dt.date(2024, 1, 3), 0, 1), (dt.date(2024, 1, 5), 1, 0)])
    assert not loads.load_rows(batches["leads"], LEADS, root).storageLevel.useDisk
