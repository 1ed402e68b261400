"""Hand-built cases for the clean, typed and report rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadlake.feeds import ADS_SPEND, APPOINTMENTS, LEADS, MESSAGES
from leadlake.operators.aggregate import fact_channel_messages, fact_daily_bookings
from leadlake.operators.clean import dedup_by_key
from leadlake.operators.scan import strict_scan
from leadlake.plans import curated
from leadlake.plans.consumption import dim_campaign
from leadlake.plans.routes import clean_rows, typed_rows
from tests.cells import APPOINTMENTS_ROWS, LEADS_ROWS, MESSAGES_ROWS, SPEND_ROWS, cells

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _scenario(spark):
    return {
        "leads": cells(spark, LEADS, LEADS_ROWS),
        "messages": cells(spark, MESSAGES, MESSAGES_ROWS),
        "appointments": cells(spark, APPOINTMENTS, APPOINTMENTS_ROWS),
        "ads_spend": cells(spark, ADS_SPEND, SPEND_ROWS),
    }


def test_clean_leads_keep_earliest_and_one_null_key(spark):
    rows = {r["lead_id"]: r for r in clean_rows(_scenario(spark)["leads"], LEADS).collect()}
    assert set(rows) == {"L1", "L2", None}
    assert rows["L1"]["created_at"] == dt.datetime(2024, 1, 1, 9, 0)
    assert rows["L1"]["channel"] == "web" and rows["L1"]["source"] == "Unknown"
    assert rows["L2"]["created_at"].date() == D2
    assert rows[None]["campaign"] == "gamma" and rows[None]["created_at"].date() == D1


def test_malformed_row_dropped_whole_even_under_pruning(spark):
    appts = _scenario(spark)["appointments"]
    scanned = strict_scan(appts, APPOINTMENTS)
    assert sorted(r[0] for r in scanned.select("booking_id").collect()) == ["B1", "B2", "B3"]
    assert scanned.select("status").count() == 3
    assert scanned.count() == 3


def test_clean_messages_and_spend_do_not_add_amounts(spark):
    s = _scenario(spark)
    assert sorted(r[0] for r in clean_rows(s["messages"], MESSAGES).select("msg_id").collect()) == ["M1", "M2"]
    spend = {(r["campaign"], r["dt"]): r["spend"] for r in clean_rows(s["ads_spend"], ADS_SPEND).collect()}
    assert spend == {("alpha", D1): 10.0, ("beta", D1): 0.0, ("beta", D2): -5.0, (None, D2): 7.0}


def test_typed_route_keeps_every_row(spark):
    s = _scenario(spark)
    leads = typed_rows(s["leads"], LEADS)
    assert leads.count() == 7
    assert leads.filter(F.col("event_date").isNull()).count() == 2
    bookings = fact_daily_bookings(curated.f_bookings(typed_rows(s["appointments"], APPOINTMENTS)))
    assert {r["dt"]: (r["total_bookings"], r["total_revenue"]) for r in bookings.collect()} == {
        D1: (2, 120.5),
        D2: (2, None),
    }


def test_dimension_and_spend_fact(spark):
    typed_leads = typed_rows(_scenario(spark)["leads"], LEADS)
    dim = dim_campaign(curated.d_campaign(typed_leads)).orderBy("sk").collect()
    assert [(r["campaign"], r["sk"]) for r in dim] == [("alpha", 1), ("beta", 2), ("gamma", 3)]
    typed_spend = typed_rows(_scenario(spark)["ads_spend"], ADS_SPEND)
    fact = curated.f_ad_spend(typed_spend).collect()
    assert sorted((r["campaign"] or "", r["spend_amount"]) for r in fact) == [("", 7.0), ("alpha", 10.0), ("alpha", 15.0)]
    assert all(r["spend_date_ts"] == dt.datetime.combine(r["spend_date"], dt.time()) for r in fact)


def test_message_kpi_groups_null_and_exact_text(spark):
    typed = typed_rows(_scenario(spark)["messages"], MESSAGES)
    got = {tuple(r) for r in fact_channel_messages(curated.f_messages(typed)).collect()}
    assert got == {(D1, "WEB", "lead", 2), (D1, "web", "agent", 1), (None, "chat", "lead", 1)}


def test_dedup_does_not_depend_on_partitioning(spark):
    df = strict_scan(cells(spark, LEADS, LEADS_ROWS * 5), LEADS)
    a = sorted(map(tuple, dedup_by_key(df, LEADS.key, LEADS.order).collect()), key=repr)
    b = sorted(map(tuple, dedup_by_key(df.repartition(7, "channel"), LEADS.key, LEADS.order).collect()), key=repr)
    assert a == b


def test_normalize_is_idempotent(spark):
    once = clean_rows(_scenario(spark)["leads"], LEADS)
    as_text = once.select(
        "lead_id",
        F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("created_at"),
        "channel",
        "source",
        "campaign",
    ).withColumn("src_file", F.lit("again.csv"))
    twice = clean_rows(as_text, LEADS)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_report_does_not_depend_on_session_zone(spark, data_dir):
    from leadlake import jobs

    tables = f"{data_dir}/sf0.001"
    in_utc = jobs.daily_summary_clean(spark, tables).collect()
    typed_utc = jobs.source_typed_leads(spark, tables).selectExpr("unix_micros(created_at)", "event_date").collect()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = jobs.daily_summary_clean(spark, tables).collect()
        typed_elsewhere = jobs.source_typed_leads(spark, tables).selectExpr("unix_micros(created_at)", "event_date").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_utc == elsewhere
    assert sorted(map(tuple, typed_utc), key=repr) == sorted(map(tuple, typed_elsewhere), key=repr)
