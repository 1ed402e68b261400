"""Full and incremental loads over two hand-built batches."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from leadlake.feeds import ADS_SPEND, LEADS
from leadlake.plans import loads
from leadlake.session import work_root
from tests.cells import LEADS_ROWS, SPEND_ROWS, cells


@pytest.fixture()
def root(spark):
    return f"{work_root(spark)}/loads-{uuid.uuid4().hex[:8]}"


def _stored(spark, root, feed):
    return loads.read_source(spark, root, feed).select(*feed.columns).collect()


def test_incremental_skips_mark_and_late_rows_but_appends_newer_copy(spark, root):
    assert loads.incremental_load(spark, cells(spark, LEADS, LEADS_ROWS), LEADS, root) == 3
    second = [
        ("L9", "2024-01-02T23:59:59Z", "web", "ads", "alpha"),
        ("L8", "2024-01-01T00:00:00Z", "web", "ads", "alpha"),
        ("L1", "2024-01-03T00:00:00Z", "web", "ads", "alpha"),
    ]
    assert loads.incremental_load(spark, cells(spark, LEADS, second), LEADS, root) == 1
    ids = sorted(r["lead_id"] or "" for r in _stored(spark, root, LEADS))
    assert ids == ["", "L1", "L1", "L2"]


def test_incremental_spend_skips_new_campaign_on_last_loaded_day(spark, root):
    loads.incremental_load(spark, cells(spark, ADS_SPEND, SPEND_ROWS), ADS_SPEND, root)
    assert loads.incremental_load(spark, cells(spark, ADS_SPEND, [("delta", "2024-01-02", "9")]), ADS_SPEND, root) == 0


def test_repeated_incremental_run_adds_nothing(spark, root):
    batch = cells(spark, LEADS, LEADS_ROWS)
    loads.incremental_load(spark, batch, LEADS, root)
    assert loads.incremental_load(spark, batch, LEADS, root) == 0
    assert len(_stored(spark, root, LEADS)) == 3


def test_full_load_replaces_only_days_present(spark, root):
    loads.full_load(cells(spark, LEADS, LEADS_ROWS), LEADS, root)
    second = [("L7", "2024-01-02T08:00:00Z", "web", "ads", "beta")]
    assert loads.full_load(cells(spark, LEADS, second), LEADS, root) == 1
    by_day = {}
    for r in _stored(spark, root, LEADS):
        by_day.setdefault(r["created_at"].date(), []).append(r["lead_id"])
    assert sorted(by_day[dt.date(2024, 1, 2)]) == ["L7"]
    assert sorted(x or "" for x in by_day[dt.date(2024, 1, 1)]) == ["", "L1"]


def test_header_only_batch_writes_nothing(spark, root):
    loads.full_load(cells(spark, LEADS, LEADS_ROWS), LEADS, root)
    empty = cells(spark, LEADS, []).limit(0)
    assert loads.full_load(empty, LEADS, root) == 0
    assert loads.incremental_load(spark, empty, LEADS, root) == 0
    assert len(_stored(spark, root, LEADS)) == 3


def test_mark_missing_target_is_none_and_empty_target_is_none(spark, root):
    assert loads.high_watermark(spark, root, LEADS) is None
    loads.incremental_load(spark, cells(spark, LEADS, []).limit(0), LEADS, root)
    assert loads.high_watermark(spark, root, LEADS) is None


def test_unknown_mode_is_rejected(spark, root):
    with pytest.raises(ValueError):
        loads.load_feeds(spark, {}, root, "FullLoadNow")


def test_unreadable_target_fails_instead_of_meaning_no_mark(spark, root):
    loads.full_load(cells(spark, LEADS, LEADS_ROWS), LEADS, root)
    folder = loads.feed_folder(root, LEADS).split(":", 1)[-1]
    day = f"{folder}/y=2024/m=1/d=2"
    # A made-up damaged file in the newest day partition.
    with open(f"{day}/part-99999-damaged.parquet", "wb") as fh:
        fh.write(b"this is not parquet")
    with pytest.raises(Exception):
        loads.high_watermark(spark, root, LEADS)


def test_repeated_full_load_stores_the_same_rows(spark, root):
    batch = cells(spark, LEADS, LEADS_ROWS)
    first = loads.full_load(batch, LEADS, root)
    stored_once = sorted(map(tuple, _stored(spark, root, LEADS)), key=repr)
    assert loads.full_load(batch, LEADS, root) == first
    assert sorted(map(tuple, _stored(spark, root, LEADS)), key=repr) == stored_once
