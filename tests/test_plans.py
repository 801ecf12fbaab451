"""Compare every plan with an exact result to its reference SQL on recorded and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from adstrata.plans import (
    analysis,
    analysis_sql,
    gold,
    gold_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    messages,
    messages_sql,
    recovery,
    recovery_sql,
    silver,
    silver_sql,
)
from tests.comparing import assert_matches_sql

PLAN_CASES = [
    (messages.decode_messages, messages_sql.DECODED_EVENTS),
    (messages.coerce_event_time, messages_sql.EXPORT_WITH_TIMES),
    (messages.message_repair, messages_sql.REPAIRED_EVENTS),
    (messages.message_quality_hourly, messages_sql.HOURLY_QUALITY),
    (messages.payload_schema_drift, messages_sql.PAYLOAD_FIELD_USAGE),
    (messages.topic_offset_audit, messages_sql.OFFSET_AUDIT),
    (messages.message_quarantine, messages_sql.QUARANTINED_MESSAGES),
    (messages.quarantine_recovery, messages_sql.RECOVERED_EVENTS),
    (messages.event_archive, messages_sql.ARCHIVED_EVENTS),
    (ingest.silver_stream_local, ingest_sql.DEFAULT_SILVER),
    (ingest.silver_stream_cloud, ingest_sql.PRODUCTION_SILVER),
    (ingest.silver_stream_restart, ingest_sql.RESTARTED_SILVER),
    (ingest.stream_start_at_latest, ingest_sql.SILVER_WITHOUT_BACKLOG),
    (ingest.stream_future_guard, ingest_sql.GUARDED_SILVER),
    (ingest.stream_named_columns, ingest_sql.SILVER_BY_ROUTE),
    (recovery.stream_replayed_batch, recovery_sql.UNINTERRUPTED_SILVER),
    (recovery.stream_lost_checkpoint, recovery_sql.REFILLED_SILVER),
    (recovery.silver_window_change, recovery_sql.SILVER_ACROSS_CUTOVER),
    (recovery.stream_late_rows, recovery_sql.LATE_EVENTS),
    (recovery.stream_batch_reconcile, recovery_sql.RECONCILIATION),
    (recovery.silver_late_correction, recovery_sql.UNINTERRUPTED_SILVER),
    (recovery.stream_open_windows, recovery_sql.OPEN_WINDOWS),
    (recovery.stream_row_counts, recovery_sql.ROW_COUNTS_BY_RUN),
    (live.stream_dedup_windows, live_sql.DEDUPLICATED_SILVER),
    (live.stream_sliding_windows, live_sql.SLIDING_SILVER),
    (live.stream_window_upsert, live_sql.LIVE_WINDOWS),
    (live.stream_sessions, live_sql.SESSIONS),
    (live.stream_hourly_gold, live_sql.HOURLY_GOLD),
    (live.stream_burst_alerts, live_sql.BURSTS),
    (live.stream_leaderboard, live_sql.LEADERBOARD),
    (live.stream_value_alerts, live_sql.VALUE_ALERTS),
    (silver.window_metrics_batch, silver_sql.MINUTE_WINDOWS),
    (silver.window_metrics_by_type, silver_sql.HOURS_BY_TYPE),
    (silver.silver_audit, silver_sql.DAILY_AUDIT),
    (silver.silver_overlaps, silver_sql.OVERLAPS),
    (silver.silver_outages, silver_sql.OUTAGES),
    (silver.silver_compaction, silver_sql.COMPACTED),
    (silver.silver_incremental_compaction, silver_sql.COMPACTED),
    (silver.silver_rebuild_day, silver_sql.WITH_REBUILT_DAY),
    (silver.silver_merge_backfill, silver_sql.WITH_BACKFILL),
    (silver.silver_retention, silver_sql.GOLD_AFTER_EXPIRY),
    (gold.user_rollup, gold_sql.GOLD_FROM_EVENTS),
    (gold.gold_refresh, gold_sql.GOLD_FROM_SILVER),
    (gold.gold_catalog_publish, gold_sql.GOLD_FROM_SILVER),
    (gold.gold_hourly_runs, gold_sql.SUMMARIES_BY_RUN),
    (gold.gold_incremental, gold_sql.INCREMENTAL_GOLD),
    (gold.gold_upsert, gold_sql.MERGED_GOLD),
    (gold.topic_to_gold, gold_sql.GOLD_FROM_TOPIC),
    (gold.events_to_headline, gold_sql.SUMMARY_FROM_EVENTS),
    (gold.job_lifetime_totals, gold_sql.TOTALS_BY_ROUND),
    (gold.gold_restatement, gold_sql.RESTATED_GOLD),
    (gold.dashboard_report, gold_sql.RANKING_WITH_SUMMARY),
    (gold.report_headline, gold_sql.SUMMARY_TOTALS),
    (gold.revenue_series, gold_sql.REVENUE_SERIES),
    (gold.top_users, gold_sql.TOP_USERS),
    (gold.revenue_concentration, gold_sql.REVENUE_DECILES),
    (analysis.event_dedup, analysis_sql.DISTINCT_EVENTS),
    (analysis.arrival_delay_profile, analysis_sql.DAILY_DELAYS),
    (analysis.watermark_sweep, analysis_sql.LOSSES_BY_WATERMARK),
    (analysis.watermark_costs, analysis_sql.COSTS_BY_WATERMARK),
    (analysis.revenue_definitions, analysis_sql.REVENUE_BY_METHOD),
    (analysis.window_size_comparison, analysis_sql.GOLD_BY_WINDOW_SIZE),
    (analysis.clipped_user_value, analysis_sql.CLIPPED_MEANS),
    (analysis.traffic_summary, analysis_sql.TRAFFIC_BY_PERIOD),
    (analysis.silver_to_hourly, analysis_sql.HOURLY_SILVER),
    (analysis.gold_daily_history, analysis_sql.GOLD_VERSIONS),
    (analysis.top_users_daily, analysis_sql.DAILY_TOP_USERS),
    (analysis.user_weekly_change, analysis_sql.WEEK_OVER_WEEK),
    (analysis.user_trailing_hour, analysis_sql.TRAILING_HOURS),
    (analysis.weekly_retention, analysis_sql.RETENTION_COHORTS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, recorded_dir, awkward_dir):
    """Run the selected comparisons concurrently, since plans on small tables are mostly idle."""
    data_dirs = {"recorded": recorded_dir, "awkward": awkward_dir}

    def compare(plan, sql, tables):
        return assert_matches_sql(
            plan(spark, data_dirs[tables]), sql, data_dirs[tables]
        )

    pool = ThreadPoolExecutor(max_workers=4)
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    yield {
        test: pool.submit(compare, **test.callspec.params) for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["recorded", "awkward"])
@pytest.mark.parametrize(
    ("plan", "sql"), PLAN_CASES, ids=[plan.__name__ for plan, _ in PLAN_CASES]
)
def test_plan_matches_reference_sql(request, comparisons, plan, sql, tables):
    row_count = comparisons[request.node].result()
    assert (
        row_count > 0 or tables == "recorded"
    ), "the awkward tables must give every plan work"
