"""Trip jobs compared with independent SQL run by DuckDB over the same tables."""

import pytest

from strata.plans import gold, trip_reports, trips
from strata.plans import trip_sql as sql
from tests.conftest import assert_same_rows

CASES = [
    (trips.holiday_trip_summary, sql.HOLIDAY_TRIP_SUMMARY_SQL),
    (trips.build_trip_fact, sql.TRIP_FACT_SQL),
    (trips.build_holiday_dim, sql.HOLIDAY_DIM_SQL),
    (trips.raw_to_bronze, sql.BRONZE_ROWS_SQL),
    (trips.bronze_to_silver, sql.SILVER_ROW_COUNT_SQL),
    (trips.select_trip_files, sql.SELECT_TRIP_FILES_SQL),
    (trips.bronze_file_inventory, sql.BRONZE_FILE_INVENTORY_SQL),
    (trips.trip_quality_report, sql.TRIP_QUALITY_REPORT_SQL),
    (trips.quarantine_invalid_trips, sql.QUARANTINE_SQL),
    (trips.late_trip_rows, sql.LATE_TRIP_ROWS_SQL),
    (trip_reports.trips_by_zone_daily, sql.TRIPS_BY_ZONE_DAILY_SQL),
    (trip_reports.payment_mix_monthly, sql.PAYMENT_MIX_MONTHLY_SQL),
    (trip_reports.airport_pickup_share, sql.AIRPORT_PICKUP_SHARE_SQL),
    (trip_reports.top_zone_pairs_monthly, sql.TOP_ZONE_PAIRS_MONTHLY_SQL),
    (trip_reports.hourly_pickup_profile, sql.HOURLY_PICKUP_PROFILE_SQL),
    (trip_reports.tip_rate_by_borough, sql.TIP_RATE_BY_BOROUGH_SQL),
    (trip_reports.vendor_revenue_monthly, sql.VENDOR_REVENUE_MONTHLY_SQL),
    (trip_reports.trip_speed_outliers, sql.TRIP_SPEED_OUTLIERS_SQL),
    (trip_reports.borough_flow_matrix, sql.BOROUGH_FLOW_MATRIX_SQL),
    (trip_reports.holiday_uplift_by_zone, sql.HOLIDAY_UPLIFT_BY_ZONE_SQL),
    (gold.enriched_trip_fact, sql.ENRICHED_TRIP_FACT_SQL),
    (gold.build_lookup_dims, sql.LOOKUP_DIM_COUNTS_SQL),
    (gold.refresh_gold, sql.GOLD_COUNTS_SQL),
    (trip_reports.holiday_trips_by_name, sql.HOLIDAY_TRIPS_BY_NAME_SQL),
]


@pytest.mark.parametrize("job,expected_sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_independent_sql(spark, duck, sf001, job, expected_sql):
    assert_same_rows(job(spark, sf001), duck, expected_sql)
