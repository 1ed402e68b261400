"""Every job with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from leadlake import jobs
from leadlake.duckdb_sql import SQL_BY_JOB
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

JOB_FUNCTIONS = {
    "strict_scan_leads": jobs.strict_scan_leads,
    "strict_scan_messages": jobs.strict_scan_messages,
    "strict_scan_appointments": jobs.strict_scan_appointments,
    "strict_scan_ads_spend": jobs.strict_scan_ads_spend,
    "normalize_leads": jobs.normalize_leads,
    "normalize_messages": jobs.normalize_messages,
    "normalize_appointments": jobs.normalize_appointments,
    "normalize_ads_spend": jobs.normalize_ads_spend,
    "add_calendar_columns": jobs.add_calendar_columns_leads,
    "malformed_rows_report": jobs.malformed_rows_report,
    "d_campaign": jobs.d_campaign,
    "f_interactions": jobs.f_interactions,
    "f_bookings": jobs.f_bookings,
    "f_messages": jobs.f_messages,
    "f_ad_spend": jobs.f_ad_spend,
    "dim_campaign": jobs.dim_campaign,
    "fact_daily_bookings": jobs.fact_daily_bookings,
    "fact_channel_messages": jobs.fact_channel_messages,
    "fact_daily_spend": jobs.fact_daily_spend,
    "consumption_consistency_check": jobs.consumption_consistency_check,
    "register_source_tables": jobs.register_source_tables,
    "build_source_typed": jobs.build_source_typed_layer,
    "build_curated_layer": jobs.build_curated,
    "build_consumption_layer": jobs.build_consumption,
    "export_delimited": jobs.export_dim_campaign,
    "scheduled_ingest_run": jobs.scheduled_ingest_run,
    "kpi_preview": jobs.kpi_preview,
    "rebuild_table": jobs.rebuild_table_twice,
    "ingest_full_load": jobs.ingest_full_load,
    "ingest_incremental_load": jobs.ingest_incremental_load,
    "ingest_restart_after_stop": jobs.ingest_restart_after_stop,
    "high_watermark": jobs.high_watermark,
    "filter_after_watermark": jobs.filter_after_watermark_leads,
    "late_rows_skipped": jobs.late_rows_skipped,
    "overwrite_partitions_replay": jobs.overwrite_partitions_replay,
    "append_partitions": jobs.append_partitions_leads,
    "parquet_scan_round_trip": jobs.parquet_scan_round_trip,
    "feed_row_counts": jobs.feed_row_counts,
    "trim_blank_to_null": jobs.trim_blank_to_null_messages,
    "lowercase_channel": jobs.lowercase_channel_leads,
    "fill_default_source": jobs.fill_default_source,
    "lenient_cast_revenue": jobs.lenient_cast_revenue,
    "drop_null_event_time": jobs.drop_null_event_time_appointments,
    "filter_non_empty_campaign": jobs.filter_non_empty_campaign,
    "filter_positive_spend": jobs.filter_positive_spend,
    "dedup_messages_by_key": jobs.dedup_messages_by_key,
    "dedup_spend_by_campaign_day": jobs.dedup_spend_by_campaign_day,
    "distinct_campaigns": jobs.distinct_campaigns,
    "daily_summary_clean": jobs.daily_summary_clean,
    "daily_summary_incremental": jobs.daily_summary_incremental,
    "campaign_coverage": jobs.campaign_coverage,
    "source_typed_leads": jobs.source_typed_leads,
    "source_typed_messages": jobs.source_typed_messages,
    "source_typed_appointments": jobs.source_typed_appointments,
    "source_typed_ads_spend": jobs.source_typed_ads_spend,
    "duplicate_key_report": jobs.duplicate_key_report,
    "overwrite_table_by_position": jobs.overwrite_table_by_position,
    "lead_funnel_by_campaign": jobs.lead_funnel_by_campaign,
    "orphan_activity_by_day": jobs.orphan_activity_by_day,
    "cost_per_lead_by_month": jobs.cost_per_lead_by_month,
    "booking_show_rate_by_service": jobs.booking_show_rate_by_service,
    "booking_status_history": jobs.booking_status_history,
    "campaign_return_to_date": jobs.campaign_return_to_date,
    "response_time_by_channel": jobs.response_time_by_channel,
    "typed_conversion_losses": jobs.typed_conversion_losses,
    "repair_source_days": jobs.repair_source_days,
    "erase_lead": jobs.erase_lead,
    "last_contact_before_booking": jobs.last_contact_before_booking,
    "time_to_booking_curve": jobs.time_to_booking_curve,
    "lasting_campaign_keys": jobs.lasting_campaign_keys,
}


def test_every_statement_has_a_job():
    assert set(SQL_BY_JOB) == set(JOB_FUNCTIONS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOB_FUNCTIONS))
def test_job_matches_sql(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    got = rows_of_spark(JOB_FUNCTIONS[name](spark, tables))
    want = rows_of_duck(duck(tables), SQL_BY_JOB[name])
    assert not diff(got, want), diff(got, want)
