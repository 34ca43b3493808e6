"""Compare each query with its reference SQL on the provided and edge-case snapshots."""

from pathcast.queries import (
    accuracy,
    accuracy_sql,
    audit,
    audit_sql,
    backfill,
    backfill_sql,
    estimates,
    estimates_sql,
    forecasting,
    forecasting_sql,
    ingest,
    ingest_sql,
    models,
    models_sql,
    registry,
    registry_sql,
    reports,
    reports_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)
from tests.support import assert_results_equal, parametrize_queries, run_sql

SQL_BY_QUERY = {
    ingest.load_staging_files: ingest_sql.NEW_STAGING_ROWS,
    ingest.load_archive_file: ingest_sql.STAGING_AFTER_NAMED_FILES,
    ingest.insert_nodes: ingest_sql.NODES_AFTER_DISCOVERY,
    ingest.name_nodes: ingest_sql.NAMED_NODES,
    ingest.update_archive: ingest_sql.UPDATED_ARCHIVE,
    ingest.ingest_drop_files: ingest_sql.INGESTED_TESTS,
    ingest.read_archive_since: ingest_sql.LAST_WEEK_OF_MAIN_ARCHIVE,
    ingest.lookup_host_measurements: ingest_sql.WATCHLIST_HOST_TESTS,
    ingest.quarantine_drop_lines: ingest_sql.INVALID_LINES,
    ingest.drop_file_load_log: ingest_sql.LOAD_LOG,
    ingest.conflicting_redeliveries: ingest_sql.CONFLICTING_DELIVERIES,
    registry.register_archives: registry_sql.ARCHIVES_AFTER_REQUESTS,
    registry.register_groups: registry_sql.GROUPS_AFTER_REQUESTS,
    registry.register_models: registry_sql.SETS_AFTER_REQUESTS,
    registry.check_models: registry_sql.SET_CHECKS,
    registry.drop_models: registry_sql.DROP_IMPACT,
    forecasting.roll_default: forecasting_sql.DEFAULT_STEP,
    forecasting.roll_catchup: forecasting_sql.CATCHUP_STEP,
    forecasting.roll_catchup_only: forecasting_sql.FORECASTS_AFTER_IDLE_CATCHUP,
    forecasting.match_pending_forecasts: forecasting_sql.PENDING_MATCHES,
    forecasting.apply_named_models: forecasting_sql.PLUG_IN_FORECASTS,
    forecasting.named_model_horizons: forecasting_sql.PLUG_IN_HORIZONS,
    forecasting.catchup_until_drained: forecasting_sql.DRAINED_BACKLOG,
    forecasting.consecutive_runs: forecasting_sql.SECOND_CATCHUP_STEP,
    forecasting.skip_backlog: forecasting_sql.RESTARTED_SERIES,
    forecasting.forecast_in_local_time: backfill_sql.LOCAL_TIME_BACKFILL,
    series.series_states: series_sql.SERIES_STATES,
    series.series_frontiers: series_sql.SERIES_FRONTIERS,
    series.frontiers_after_settling: series_sql.FRONTIERS_AFTER_MATCHING,
    series.frontiers_after_expiry: series_sql.FRONTIERS_AFTER_EXPIRY,
    series.roll_summary: series_sql.RUN_PREVIEW,
    series.backlog_outlook: series_sql.BACKLOG_PROJECTION,
    series.due_histories: series_sql.DUE_HISTORIES,
    series.unmatched_measurements: series_sql.UNMATCHED_ROWS,
    series.calendar_blocks: series_sql.LOCAL_CALENDAR_FIELDS,
    series.group_series: series_sql.SERIES_BY_GROUP,
    series.late_measurements: series_sql.LATE_ROWS,
    series.group_clause_check: series_sql.CLAUSE_AGREEMENT,
    reports.report_by_time: reports_sql.CHRONOLOGICAL_REPORT,
    reports.report_by_hour: reports_sql.HOURLY_REPORT,
    reports.report_by_hour_per_path: reports_sql.HOURLY_REPORT_PER_PATH,
    reports.report_csv: reports_sql.CSV_LINES,
    reports.report_json: reports_sql.JSON_ELEMENTS,
    reports.report_from_measurements: reports_sql.REPORT_FROM_MEASUREMENTS,
    reports.ranked_forecast_per_path: reports_sql.RANKED_CANDIDATES,
    reports.best_sources_per_destination: reports_sql.BEST_SOURCES,
    reports.best_hour_per_path: reports_sql.BEST_HOURS,
    reports.best_relay_per_path: reports_sql.BEST_RELAYS,
    backfill.backfill_forecasts: backfill_sql.GROUP_BACKFILL,
    backfill.backfill_merge_new_rows: backfill_sql.BACKFILL_CHANGES,
    backfill.rebuild_at_hourly_cadence: backfill_sql.HOURLY_CADENCE,
    backfill.backfill_keyed_series: backfill_sql.EVENT_BACKFILL,
    accuracy.forecast_actuals: accuracy_sql.FORECASTS_WITH_ACTUALS,
    accuracy.forecast_accuracy: accuracy_sql.ACCURACY_BY_CYCLE,
    accuracy.best_set_per_path: accuracy_sql.MOST_ACCURATE_SETS,
    accuracy.shortfall_streaks: accuracy_sql.SHORTFALL_STREAKS,
    accuracy.history_length_backtest: accuracy_sql.HISTORY_LENGTH_ERRORS,
    accuracy.grouping_backtest: accuracy_sql.GROUPING_ERRORS,
    accuracy.forecast_error_bands: accuracy_sql.BANDED_FORECASTS,
    audit.forecast_store_faults: audit_sql.STORE_FAULTS,
    audit.migrate_forecast_store: audit_sql.FOLDED_FORECASTS,
    audit.expire_settled_forecasts: audit_sql.EXPIRY_OUTCOMES,
    audit.merge_duplicate_nodes: audit_sql.NODE_MERGE_CHANGES,
    audit.unreported_paths: audit_sql.UNREPORTED_PATHS,
    audit.monitor_disagreement: audit_sql.MONITOR_SPREADS,
    audit.measurement_gaps: audit_sql.SCHEDULE_GAPS,
    audit.level_shifts: audit_sql.LEVEL_SHIFTS,
    models.smoothing_weight_fit: models_sql.BEST_SMOOTHING_WEIGHTS,
    estimates.approx_busiest_paths: estimates_sql.BUSIEST_PATHS,
    streams.stream_ingest: streams_sql.STREAMED_TESTS,
    streams.stream_dedup: streams_sql.FIRST_DELIVERIES,
    streams.stream_current_forecasts: streams_sql.LATEST_HOURLY_FORECASTS,
    streams.stream_overdue_forecasts: streams_sql.OVERDUE_FORECASTS,
    streams.stream_late_measurements: streams_sql.LABELLED_ARRIVALS,
    streams.stream_forecast_accuracy: streams_sql.DAILY_ERRORS,
}


@parametrize_queries(*SQL_BY_QUERY)
def test_query_matches_reference_sql(result, snapshot, query):
    assert result.num_rows, "two empty results prove nothing"
    assert_results_equal(result, run_sql(snapshot, SQL_BY_QUERY[query]))
