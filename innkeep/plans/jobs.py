"""Runnable jobs: each reads the tables of a folder, runs one operator with its standard
parameters and returns the result DataFrame. These are the library's entry points for
scheduled runs; the operators themselves take DataFrames and parameters.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators import analyses, changes, history, integrity, lookups, reports, views
from innkeep.operators import generate as gen
from innkeep.operators.forecast import forecast_hotel_demand as forecast
from innkeep.operators.guest_names import similar_guest_names as similar_names
from innkeep.operators.guests import guest_lifetime_value as lifetime_value
from innkeep.operators.price_breaks import price_breaks_by_hotel as price_breaks
from innkeep.operators.recommend import recommend_hotels as recommended
from innkeep.operators.revenue import revenue_cube as cube
from innkeep.operators.review_stays import match_reviews_to_stays as match_reviews
from innkeep.plans import runs
from innkeep.session import checkpoint_root, scratch_path
from innkeep.sources.tables import read_table, read_tables, table_path
from innkeep.streaming import jobs as streams


def top_hotels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_hotels(read_tables(spark, folder, ["hotels", "rooms", "bookings"]))


def top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_spenders(read_tables(spark, folder, ["guests", "bookings", "payments"]))


def free_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return reports.free_rooms(read_tables(spark, folder, ["rooms", "hotels", "bookings"]))


def rank_hotels_by_stars(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank_hotels_by_stars(read_tables(spark, folder, ["hotels", "reviews"]))


def peak_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peak_months(read_tables(spark, folder, ["bookings"]))


def cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cancellation_rates(read_tables(spark, folder, ["hotels", "rooms", "bookings"]))


def luxury_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.luxury_bookings(read_tables(spark, folder, ["bookings", "rooms", "hotels", "guests"]))


def average_stay(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_stay(read_tables(spark, folder, ["hotels", "rooms", "bookings"]))


def service_price_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return reports.service_price_ratio(read_tables(spark, folder, ["hotels", "hotel_services", "rooms"]))


def spa_clients(spark: SparkSession, folder: str) -> DataFrame:
    return reports.spa_clients(
        read_tables(spark, folder, ["guests", "bookings", "rooms", "hotels", "hotel_services"])
    )


def above_average_hotels(spark: SparkSession, folder: str) -> DataFrame:
    return reports.above_average_hotels(read_tables(spark, folder, ["hotels", "reviews"]))


def booking_client_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.booking_client_view(read_tables(spark, folder, ["bookings", "guests"]))


def hotel_rating_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.hotel_rating_view(read_tables(spark, folder, ["hotels", "reviews"]))


def is_room_available(spark: SparkSession, folder: str) -> DataFrame:
    db = read_tables(spark, folder, ["bookings"])
    requests = lookups.feed_requests(read_table(spark, folder, "booking_changes"))
    return lookups.is_room_available(db, requests)


def count_client_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.count_client_bookings(read_tables(spark, folder, ["guests", "bookings"]))


def search_available_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.search_available_rooms(read_tables(spark, folder, ["rooms", "hotels", "bookings"]))


def bookings_in_period(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.bookings_in_period(read_tables(spark, folder, ["bookings"]))


def double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.double_bookings(read_tables(spark, folder, ["bookings"]))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_primary_keys(read_tables(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_unique(read_tables(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_not_null(read_tables(spark, folder))


def check_row_rules(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_row_rules(read_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_foreign_keys(read_tables(spark, folder))


def check_enums(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_enums(read_tables(spark, folder))


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_lengths(read_tables(spark, folder))


def guard_booking_dates(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.guard_booking_dates(read_table(spark, folder, "booking_changes"))


def guard_client_emails(spark: SparkSession, folder: str) -> DataFrame:
    db = read_tables(spark, folder, ["guests"])
    return integrity.guard_client_emails(db, read_table(spark, folder, "guest_changes"))


def check_history_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.check_history_intervals(read_table(spark, folder, "room_status_history"))


# Room status history ---------------------------------------------------------------------------


def current_room_status(spark: SparkSession, folder: str) -> DataFrame:
    return history.current_room_status(read_table(spark, folder, "room_status_history"))


def room_status_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return history.room_status_as_of(read_table(spark, folder, "room_status_history"))


# Analyses --------------------------------------------------------------------------------------


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.booking_facts(read_tables(spark, folder, ["bookings", "rooms", "hotels"]))


def booking_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _facts(spark, folder)


def review_facts(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.review_facts(read_tables(spark, folder, ["reviews", "hotels"]))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    db = read_tables(spark, folder, ["reviews", "hotels"])
    return analyses.box_plot_stats(analyses.rating_frequencies_by_hotel(db))


def cancellations_by_price(spark: SparkSession, folder: str) -> DataFrame:
    db = read_tables(spark, folder, ["bookings", "rooms", "hotels"])
    return analyses.cancellation_bands(spark, analyses.price_counts_by_room(db))


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.monthly_seasonality(_facts(spark, folder))


def approx_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.approx_price_quartiles(_facts(spark, folder))


def approx_distinct_guests_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.approx_distinct_guests_by_month(read_table(spark, folder, "bookings"))


def cancellation_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    db = read_tables(spark, folder, ["bookings", "rooms", "hotels"])
    return analyses.trend_from_counts(analyses.price_counts_by_room(db))


def daily_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.daily_occupancy(read_tables(spark, folder, ["bookings", "rooms"]))


def guest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.guest_summary(read_tables(spark, folder, ["guests", "bookings", "payments", "reviews"]))


def hotel_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.hotel_scorecard(read_tables(spark, folder, ["hotels", "rooms", "bookings", "reviews"]))


def payment_balance(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.payment_balance(read_tables(spark, folder, ["bookings", "payments"]))


def monthly_revenue_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.monthly_revenue_by_hotel(read_tables(spark, folder, ["payments", "bookings", "rooms"]))


def hypothesis_charts(spark: SparkSession, folder: str) -> DataFrame:
    return runs.hypothesis_charts_run(spark, folder, scratch_path(spark, "hypothesis_charts"))


# Changes and deletes ---------------------------------------------------------------------------


def blocked_deletes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.blocked_deletes(read_tables(spark, folder, ["hotels", "rooms", "guests", "bookings", "reviews",
                                                               "payments", "hotel_services", "room_status_history"]))


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    return runs.cascade_delete_run(spark, folder, scratch_path(spark, "cascade_delete"))


def cancel_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return runs.cancel_bookings_run(spark, folder, scratch_path(spark, "cancel_bookings"))


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    return runs.append_rows_run(spark, folder, scratch_path(spark, "append_rows"))


def add_clients(spark: SparkSession, folder: str) -> DataFrame:
    return runs.add_clients_run(spark, folder, scratch_path(spark, "add_clients"))


def update_room_history(spark: SparkSession, folder: str) -> DataFrame:
    return runs.update_room_history_run(spark, folder, scratch_path(spark, "update_room_history"))


def write_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return runs.write_bookings_run(spark, folder, scratch_path(spark, "write_bookings"))


def data_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return runs.data_quality_audit_run(spark, folder, scratch_path(spark, "data_quality_audit"))


# Generation, loads and layouts -----------------------------------------------------------------


def generate_clients(spark: SparkSession, folder: str) -> DataFrame:
    return runs.generate_clients_run(spark, folder)


def generate_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings over the stored rooms and the 200 guests with the largest client_ids."""
    return runs.generate_bookings_run(spark, folder)


def generate_data(spark: SparkSession, folder: str) -> DataFrame:
    return runs.generate_data_run(spark, folder, scratch_path(spark, "generate_data"))


def load_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Loads into one database of the session, so that another call replaces its tables."""
    return runs.load_tables_run(spark, folder, f"{checkpoint_root(spark).rstrip('/')}/load_tables")


def cluster_bookings_by_dates(spark: SparkSession, folder: str) -> DataFrame:
    return runs.cluster_bookings_run(spark, folder, scratch_path(spark, "cluster_bookings_by_dates"))


def cluster_reviews_by_hotel_rating(spark: SparkSession, folder: str) -> DataFrame:
    return runs.cluster_reviews_run(spark, folder, scratch_path(spark, "cluster_reviews_by_hotel_rating"))


def cluster_rooms_by_type_price(spark: SparkSession, folder: str) -> DataFrame:
    return runs.cluster_rooms_run(spark, folder, scratch_path(spark, "cluster_rooms_by_type_price"))


# Streams ---------------------------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_booking_guard(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream_booking_guard")
    return streams.stream_booking_guard(spark, table_path(folder, "booking_changes"), out, checkpoint)


def stream_monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream_monthly_seasonality")
    return streams.stream_monthly_seasonality(spark, table_path(folder, "booking_changes"), out, checkpoint)


def stream_room_history(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream_room_history")
    db = read_tables(spark, folder, ["room_status_history", "rooms"])
    return streams.stream_room_history(spark, db, table_path(folder, "booking_changes"), out, checkpoint)


def stream_write_bookings(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream_write_bookings")
    db = read_tables(spark, folder, ["bookings", "guests", "rooms", "room_status_history"])
    return streams.stream_write_bookings(spark, db, table_path(folder, "booking_changes"), out, checkpoint)


def stream_hotel_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream_hotel_occupancy")
    db = read_tables(spark, folder, ["bookings", "guests", "rooms", "room_status_history"])
    return streams.stream_hotel_occupancy(spark, db, table_path(folder, "booking_changes"), out, checkpoint)


def stream_client_guard(spark: SparkSession, folder: str) -> DataFrame:
    out, checkpoint = _stream_dirs(spark, "stream_client_guard")
    db = read_tables(spark, folder, ["guests"])
    return streams.stream_client_guard(spark, db, table_path(folder, "guest_changes"), out, checkpoint)


def hotel_kpis_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.hotel_kpis_by_month(read_tables(spark, folder, ["bookings", "rooms"]))


def repeat_guests_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.repeat_guests_by_hotel(read_tables(spark, folder, ["bookings", "rooms"]))


def guest_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return lifetime_value(read_tables(spark, folder, ["guests", "bookings", "payments"]))


def forecast_hotel_demand(spark: SparkSession, folder: str) -> DataFrame:
    return forecast(read_tables(spark, folder, ["bookings", "rooms"]))


def merge_duplicate_guests(spark: SparkSession, folder: str) -> DataFrame:
    return runs.merge_duplicate_guests_run(spark, folder, scratch_path(spark, "merge_duplicate_guests"))


def rebuild_room_history(spark: SparkSession, folder: str) -> DataFrame:
    return runs.rebuild_room_history_run(spark, folder, scratch_path(spark, "rebuild_room_history"))


def resolve_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return runs.resolve_double_bookings_run(spark, folder, scratch_path(spark, "resolve_double_bookings"))


def booking_history(spark: SparkSession, folder: str) -> DataFrame:
    return runs.booking_history_run(spark, folder, scratch_path(spark, "booking_history"))


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    return cube(read_tables(spark, folder, ["payments", "bookings", "rooms", "hotels"]))


def match_reviews_to_stays(spark: SparkSession, folder: str) -> DataFrame:
    return match_reviews(read_tables(spark, folder, ["reviews", "bookings", "rooms"]))


def similar_guest_names(spark: SparkSession, folder: str) -> DataFrame:
    return similar_names(read_tables(spark, folder, ["guests", "bookings", "rooms"]))


def price_breaks_by_hotel(spark: SparkSession, folder: str) -> DataFrame:
    return price_breaks(read_tables(spark, folder, ["bookings", "rooms"]))


def recommend_hotels(spark: SparkSession, folder: str) -> DataFrame:
    return recommended(read_tables(spark, folder, ["bookings", "rooms", "hotels"]))


def anonymise_guests(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Without a key, a new one is drawn, and nobody can make the same stand-ins again."""
    return runs.anonymise_guests_run(spark, folder, scratch_path(spark, "anonymise_guests"), key or secrets.token_hex(16))
