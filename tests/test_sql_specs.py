"""Every job with an SQL spec matches the result of running that spec in DuckDB."""

import pytest

from lagwise.cli import jobs
from lagwise.specs import sql_specs
from tests.compare import assert_same_rows, run_sql

SPECS = sql_specs()

# Jobs that use a separate code path for groups above the size limit.
SIZE_AWARE_JOBS = """
    actual_vs_predicted_grid autocorrelation baseline_metrics box_statistics csv_upload_changes density_curves
    detrended_series draw_slot_autocorrelation duplicate_rows empirical_forecast_bands event_hourly_windows
    forecast_band_coverage forward_fill horizon_windows incremental_window_refresh iterative_outlier_trim
    lag_feature_correlations linear_interpolation minmax_scale mixed_table_profile preprocess_run residual_histograms
    rolling_bands saved_scaler_on_new_rows seasonal_profiles series_gap_check series_repair_run series_row_index
    significant_lags spearman_matrix split_plan_by_config stationarity_test stream_outlier_alerts stuck_stretches
    summary_statistics train_test_drift value_histograms""".split()


def check(spark, name, data_dir):
    result = jobs()[name](spark, data_dir)
    expected = run_sql(SPECS[name], data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", SPECS)
def test_job_matches_sql(spark, any_tables, name):
    check(spark, name, any_tables)


@pytest.mark.parametrize(
    "name", ["event_hourly_windows", "stream_daily_quality", "crawl_calendar"]
)
def test_results_are_independent_of_session_time_zone(spark, odd_tables, name):
    # The edge-case tables span the start of daylight saving time in this zone.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        check(spark, name, odd_tables)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
