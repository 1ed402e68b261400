"""Small operators on hand-built rows."""

from __future__ import annotations

import datetime as dt
import uuid

from leadlake.feeds import ADS_SPEND, APPOINTMENTS
from leadlake.operators.aggregate import row_count
from leadlake.operators.clean import dedup_by_composite_key, dedup_by_key
from leadlake.operators.project import project_rename
from leadlake.operators.scan import lenient_cast, strict_scan
from leadlake.plans import loads
from leadlake.session import work_root
from tests.cells import APPOINTMENTS_ROWS, SPEND_ROWS, cells


def test_lenient_cast_never_fails(spark):
    df = spark.createDataFrame([("2024-01-01 10:00", "1e3"), ("junk", "85 USD"), (None, "")], "t string, v string")
    got = lenient_cast(df, {"t": "timestamp", "v": "double"}).collect()
    assert [tuple(r) for r in got] == [(dt.datetime(2024, 1, 1, 10, 0), 1000.0), (None, None), (None, None)]


def test_composite_dedup_keeps_smallest_amount(spark):
    scanned = strict_scan(cells(spark, ADS_SPEND, SPEND_ROWS + [("alpha", "2024-01-01", "")]), ADS_SPEND)
    got = {(r["campaign"], r["dt"]): r["spend"] for r in dedup_by_composite_key(scanned, ADS_SPEND.key, ADS_SPEND.order).collect()}
    assert got[("alpha", dt.date(2024, 1, 1))] == 10.0
    assert row_count(scanned) == 6


def test_project_rename_orders_and_renames(spark):
    df = strict_scan(cells(spark, APPOINTMENTS, APPOINTMENTS_ROWS), APPOINTMENTS)
    out = project_rename(df, {"revenue": "amount", "booking_id": "id"})
    assert out.columns == ["amount", "id"]


def test_load_all_reports_a_total(spark):
    root = f"{work_root(spark)}/loads-{uuid.uuid4().hex[:8]}"
    feeds = {n: cells(spark, f, []).limit(0) for n, f in loads.FEEDS.items()}
    feeds["ads_spend"] = cells(spark, ADS_SPEND, SPEND_ROWS)
    got = {r["feed"]: r["rows"] for r in loads.load_all(spark, feeds, root, "full").collect()}
    assert got == {"leads": 0, "messages": 0, "appointments": 0, "ads_spend": 4, "total": 4}


def test_running_max_before_and_multi_column_numbering(spark):
    import random

    from leadlake.operators.ranking import running_max_before, surrogate_key

    rng = random.Random(3)
    rows = [(i, rng.choice([None, rng.randint(0, 50)])) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(5)
    got = {r["k"]: r["m"] for r in running_max_before(df, ["k"], "v", "m").collect()}
    best = None
    for k, v in rows:
        assert got[k] == best
        if v is not None:
            best = v if best is None else max(best, v)
    pairs = spark.createDataFrame([(x % 7, f"n{x:03d}") for x in range(200)], "a long, b string")
    numbered = sorted((r["a"], r["b"], r["sk"]) for r in surrogate_key(pairs, ["a", "b"]).collect())
    assert [sk for _, _, sk in numbered] == list(range(1, 201))


def test_single_column_dedup_needs_no_sort(spark):
    rows = [("a", dt.date(2024, 1, 2)), ("a", None), ("a", dt.date(2024, 1, 1)), ("b", None), (None, dt.date(2024, 1, 3))]
    best = dedup_by_key(spark.createDataFrame(rows, "k string, day date"), ["k"], ["day"])
    assert {tuple(r) for r in best.collect()} == {("a", dt.date(2024, 1, 1)), ("b", None), (None, dt.date(2024, 1, 3))}
    assert "SortAggregate" not in best._jdf.queryExecution().toString()
