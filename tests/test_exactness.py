"""Exact text rules: final line breaks, export quoting and order, old files, and what a job reads."""

from __future__ import annotations

import datetime as dt
import os

from leadlake import jobs
from leadlake.feeds import ADS_SPEND, APPOINTMENTS, LEADS
from leadlake.operators.scan import strict_scan, typed_scan
from leadlake.operators.sink import export_delimited
from leadlake.plans.warehouse import _under


def test_a_final_line_break_makes_a_cell_malformed(spark):
    good = {"lead_id": "a", "created_at": "2025-01-05T06:03:06Z", "channel": "web", "source": "ads", "campaign": "c"}
    leads = spark.createDataFrame([good, *({**good, "created_at": good["created_at"] + end} for end in ("\n", "\r", "\r\n"))], LEADS.ddl(text=True))
    assert strict_scan(leads, LEADS).count() == 1
    assert [r["created_at"] is None for r in typed_scan(leads, LEADS).collect()] == [False, True, True, True]
    spend = [("c", "2025-01-05", "1.5"), ("c", "2025-01-05\n", "1.5"), ("c", "2025-01-05", "1.5\n"), ("c", "2025-01-05\r", "1e3\r")]
    spend = spark.createDataFrame(spend, ADS_SPEND.ddl(text=True))
    assert strict_scan(spend, ADS_SPEND).count() == 1
    assert [(r["dt"] is None, r["spend"] is None) for r in typed_scan(spend, ADS_SPEND).collect()] == [(False, False), (True, False), (False, True), (True, True)]
    booking = dict.fromkeys(APPOINTMENTS.columns, "x") | {"booked_ts": "2025-01-05T06:03:06Z", "revenue": "1\n"}
    assert strict_scan(spark.createDataFrame([booking], APPOINTMENTS.ddl(text=True)), APPOINTMENTS).count() == 0


def test_export_quotes_only_commas_and_quotes_and_sorts_in_the_writing_task(spark, tmp_path):
    rows = [(5, "#x"), (4, "a\\b"), (3, 'say "hi"'), (2, "a,b\\"), (1, ""), (0, None), (6, " p ")]
    df = spark.createDataFrame(rows, "n int, text string").repartition(5)
    export_delimited(df, str(tmp_path / "out"), order_by=("n",))
    (part,) = (tmp_path / "out").glob("part-*")
    assert part.read_text().splitlines() == ["0,\\N", '1,""', '2,"a,b\\"', '3,"say \\"hi\\""', "4,a\\b", "5,#x", "6, p "]


def test_one_fact_reads_one_feed(spark, data_dir, monkeypatch):
    read = []
    monkeypatch.setattr(jobs, "read_cells", lambda s, d, feed, f=jobs.read_cells: read.append(feed.name) or f(s, d, feed))
    assert jobs.fact_channel_messages(spark, f"{data_dir}/sf0.001").count() > 0
    assert read == ["messages"]


def test_tables_are_matched_on_whole_folder_names(spark):
    assert _under(spark, "file:/lake/wh/source/t", "/lake/wh/") and _under(spark, "/lake/wh", "file:///lake/wh")
    assert not _under(spark, "/lake/wh2/source/t", "/lake/wh")
