"""Physical plans stay on the JVM and never pair rows without a join key."""

import pytest

from innkeep.plans import jobs

# Jobs that only build a lazy plan (the write runs and streams execute while they are built).
LAZY = [
    "top_hotels", "top_spenders", "free_rooms", "rank_hotels_by_stars", "peak_months",
    "cancellation_rates", "luxury_bookings", "average_stay", "service_price_ratio", "spa_clients",
    "above_average_hotels", "booking_client_view", "hotel_rating_view", "is_room_available",
    "count_client_bookings", "search_available_rooms", "bookings_in_period", "double_bookings",
    "booking_facts", "review_facts", "rating_distribution", "cancellations_by_price",
    "monthly_seasonality", "approx_price_quartiles", "approx_distinct_guests_by_month",
    "cancellation_price_trend", "daily_occupancy", "guest_summary", "hotel_scorecard",
    "payment_balance", "monthly_revenue_by_hotel", "hotel_kpis_by_month", "repeat_guests_by_hotel", "current_room_status",
    "room_status_as_of", "check_primary_keys", "check_unique", "check_not_null", "check_row_rules",
    "check_foreign_keys", "check_enums", "check_lengths", "guard_booking_dates",
    "guard_client_emails", "check_history_intervals", "blocked_deletes",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_python_and_no_cartesian_product(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_scans_read_only_the_needed_columns(spark, data_dir):
    plan = jobs.top_hotels(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<room_id:bigint>" in plan
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        df = jobs.search_available_rooms(spark, f"{data_dir}/sf0.001")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThan(check_out_date,2025-08-01)" in plan and "LessThan(check_in_date,2025-08-08)" in plan


def test_rows_that_name_a_parent_are_not_sorted(spark, data_dir):
    """All rows of one guest or room come to one task, which would have to hold them to sort them."""
    plan = jobs.check_foreign_keys(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
