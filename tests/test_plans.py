"""Physical plans: no Python in the hot path, filters and columns reach the scan."""

from __future__ import annotations

import pytest

from leadlake import jobs
from leadlake.feeds import LEADS, MESSAGES
from leadlake.plans import loads, replay
from leadlake.sources.landing import read_landing_files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_route_has_no_python_evaluation(spark, data_dir):
    plan = _plan(jobs.daily_summary_clean(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_projection_is_pruned_at_the_scan(spark, data_dir):
    df = jobs.distinct_campaigns(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "ReadSchema: struct<campaign:string>" in plan


def test_the_report_reads_two_message_columns(spark, data_dir):
    plan = _plan(jobs.daily_summary_clean(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<msg_id:string,msg_ts:string>" in plan


def test_day_filter_prunes_partitions(spark, data_dir):
    root = f"{spark.sparkContext.getCheckpointDir()}/plan-check"
    loads.full_load(jobs.read_cells(spark, f"{data_dir}/sf0.001", LEADS), LEADS, root)
    stored = loads.read_source(spark, root, LEADS).where("y = 2025 AND m = 1 AND d = 5")
    plan = _plan(stored)
    assert "PartitionFilters" in plan and "isnotnull(d" in plan


def test_dedup_aggregates_partially_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.normalize_messages(spark, f"{data_dir}/sf0.001"))
    assert "partial_min(" in plan
    assert "Window" not in plan


def test_report_broadcasts_the_per_day_messages(spark, data_dir):
    plan = _plan(jobs.daily_summary_clean(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastExchange" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_replayed_rows_stay_in_place_to_meet_their_mark(spark, data_dir, large_tables):
    tables = f"{data_dir}/sf0.001"
    plan = _plan(replay.stored_after_replay(jobs.read_cells(spark, tables, MESSAGES), read_landing_files(spark, tables), MESSAGES))
    assert "BroadcastHashJoin [arrival#" in plan and "SortMergeJoin [arrival#" not in plan


def test_messages_of_a_busy_lead_are_not_gathered_in_one_sort(spark, data_dir, large_tables):
    plan = _plan(jobs.last_contact_before_booking(spark, f"{data_dir}/sf0.001"))
    semi_joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi_joins and all("ShuffledHashJoin" in line for line in semi_joins)
    # Before rows are summed up by slice, they are dealt out by slice.
    assert "REPARTITION_BY_COL" in plan
