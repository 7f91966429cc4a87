"""Each query whose result is fully determined, checked against its SQL twin."""

from __future__ import annotations

import pytest
from oracle import assert_same

from meterflow.plans import audits, items, layers, replacements, reports, stream_jobs, trip_history, validation

CASES = [
    (validation.quality_gate, validation.QUALITY_GATE_SQL),
    (validation.validation_summary, validation.VALIDATION_SUMMARY_SQL),
    (validation.schema_contract_check, validation.SCHEMA_CONTRACT_CHECK_SQL),
    (validation.not_null_check, validation.NOT_NULL_CHECK_SQL),
    (validation.non_negative_expectation, validation.NON_NEGATIVE_EXPECTATION_SQL),
    (validation.datetime_format_expectation, validation.DATETIME_FORMAT_EXPECTATION_SQL),
    (validation.column_profile, validation.COLUMN_PROFILE_SQL),
    (validation.strict_type_check, validation.STRICT_TYPE_CHECK_SQL),
    (validation.saved_suite_replay, validation.SAVED_SUITE_REPLAY_SQL),
    (layers.bronze_accumulate, layers.BRONZE_ACCUMULATE_SQL),
    (layers.silver_cleaned, layers.SILVER_CLEANED_SQL),
    (layers.gold_ai_source, layers.GOLD_AI_SOURCE_SQL),
    (layers.gold_bi_source, layers.GOLD_BI_SOURCE_SQL),
    (layers.gold_bi_corrected, layers.GOLD_BI_CORRECTED_SQL),
    (layers.silver_quarantine, layers.SILVER_QUARANTINE_SQL),
    (layers.month_availability, layers.MONTH_AVAILABILITY_SQL),
    (layers.backfill_months, layers.BACKFILL_MONTHS_SQL),
    (layers.layer_reconciliation, layers.LAYER_RECONCILIATION_SQL),
    (layers.batch_preview, layers.BATCH_PREVIEW_SQL),
    (layers.stage_month, layers.STAGE_MONTH_SQL),
    (layers.monthly_load, layers.MONTHLY_LOAD_SQL),
    (audits.silver_drop_reasons, audits.SILVER_DROP_REASONS_SQL),
    (audits.vendor_quality_score, audits.VENDOR_QUALITY_SCORE_SQL),
    (audits.duplicate_trip_groups, audits.DUPLICATE_TRIP_GROUPS_SQL),
    (audits.trip_time_anomalies, audits.TRIP_TIME_ANOMALIES_SQL),
    (audits.fare_component_mismatch, audits.FARE_COMPONENT_MISMATCH_SQL),
    (audits.month_reload_diff, audits.MONTH_RELOAD_DIFF_SQL),
    (trip_history.trip_history_features, trip_history.TRIP_HISTORY_FEATURES_SQL),
    (replacements.month_replace_history, replacements.MONTH_REPLACE_HISTORY_SQL),
    (replacements.month_rollback, replacements.MONTH_ROLLBACK_SQL),
    (reports.monthly_trip_summary, reports.MONTHLY_TRIP_SUMMARY_SQL),
    (reports.speed_class_counts, reports.SPEED_CLASS_COUNTS_SQL),
    (reports.payment_mix_by_month, reports.PAYMENT_MIX_BY_MONTH_SQL),
    (reports.vendor_monthly_share, reports.VENDOR_MONTHLY_SHARE_SQL),
    (reports.fare_per_mile_by_ratecode, reports.FARE_PER_MILE_BY_RATECODE_SQL),
    (reports.tip_rate_by_payment, reports.TIP_RATE_BY_PAYMENT_SQL),
    (reports.zone_pickup_summary, reports.ZONE_PICKUP_SUMMARY_SQL),
    (reports.borough_flow_matrix, reports.BOROUGH_FLOW_MATRIX_SQL),
    (reports.top_routes_by_month, reports.TOP_ROUTES_BY_MONTH_SQL),
    (reports.zone_rank_by_month, reports.ZONE_RANK_BY_MONTH_SQL),
    (reports.zone_month_growth, reports.ZONE_MONTH_GROWTH_SQL),
    (reports.hourly_demand_profile, reports.HOURLY_DEMAND_PROFILE_SQL),
    (reports.daily_revenue_rolling, reports.DAILY_REVENUE_ROLLING_SQL),
    (reports.month_to_date_revenue, reports.MONTH_TO_DATE_REVENUE_SQL),
    (reports.duration_percentiles, reports.DURATION_PERCENTILES_SQL),
    (reports.revenue_cube, reports.REVENUE_CUBE_SQL),
    (reports.long_trip_outliers, reports.LONG_TRIP_OUTLIERS_SQL),
    (items.keyed_item_daily_loads, items.KEYED_ITEM_DAILY_LOADS_SQL),
    (stream_jobs.stream_trips_to_lake, stream_jobs.STREAM_TRIPS_TO_LAKE_SQL),
    (stream_jobs.stream_zone_window_counts, stream_jobs.STREAM_ZONE_WINDOW_COUNTS_SQL),
    (stream_jobs.stream_sliding_revenue, stream_jobs.STREAM_SLIDING_REVENUE_SQL),
    (stream_jobs.stream_late_messages, stream_jobs.STREAM_LATE_MESSAGES_SQL),
    (stream_jobs.stream_daily_vendor_totals, stream_jobs.STREAM_DAILY_VENDOR_TOTALS_SQL),
    (stream_jobs.provisional_gold_month, stream_jobs.PROVISIONAL_GOLD_MONTH_SQL),
    (stream_jobs.stream_zone_sessions, stream_jobs.STREAM_ZONE_SESSIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, small_root, query, sql):
    assert_same(query(spark, small_root), small_root, sql)
