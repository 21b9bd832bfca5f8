"""Edge cases with exact answers on small invented tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from innkeep.operators import analyses, changes, integrity, lookups, reports, views
from innkeep.operators.history import room_status_as_of, update_room_history
from innkeep.schema import CANCELLED, COMPLETED, CONFIRMED, FREE, OCCUPIED

from fixtures import BOOKINGS, GUESTS, HOTELS, ROOMS, D, frame, make_db


@pytest.fixture()
def db(spark):
    return make_db(spark, hotels=HOTELS, guests=GUESTS, rooms=ROOMS, bookings=BOOKINGS)


def test_top_hotels_keeps_namesakes_apart_and_breaks_ties_by_id(spark, db):
    got = [tuple(r) for r in reports.top_hotels(db, n=2).collect()]
    # hotel 1: bookings 1000, 1003 twice, 1004 -> 4; hotel 2: 1; hotel 3: 1 (tie, lower id wins)
    assert got == [("Alpha", 4), ("Alpha", 1)]


def test_free_rooms_counts_check_out_day_and_cancelled_stays_as_busy(spark, db):
    got = [r.room_id for r in reports.free_rooms(db, on="2023-07-15").collect()]
    # 100 ends that day, 102 is cancelled but covers it, 103 starts that day; 105 has no hotel
    assert got == [101, 104]


def test_availability_uses_half_open_stays_and_ignores_cancelled_and_null(spark, db):
    requests = spark.createDataFrame(
        [
            (1, 100, D(2023, 7, 15), D(2023, 7, 16)),  # after a stay ending that day: free
            (2, 102, D(2023, 7, 15), D(2023, 7, 16)),  # inside a cancelled stay: free
            (3, 103, D(2023, 7, 15), D(2023, 7, 16)),  # inside a NULL-status stay: free
            (4, 100, D(2023, 7, 12), D(2023, 7, 13)),  # inside a confirmed stay: busy
            (5, 555, D(2023, 7, 12), D(2023, 7, 13)),  # unknown room: free
            (6, 100, D(2023, 7, 13), D(2023, 7, 11)),  # reversed range inside a stay: busy
            (7, 100, D(2023, 7, 16), D(2023, 7, 16)),  # empty range after the stay: free
        ],
        "seq BIGINT, room_id BIGINT, check_in_date DATE, check_out_date DATE",
    )
    got = {r.seq: r.available for r in lookups.is_room_available(db, requests).collect()}
    assert got == {1: True, 2: True, 3: True, 4: False, 5: True, 6: False, 7: True}


def test_degenerate_blocking_booking_overlaps_a_covering_request(spark):
    db = make_db(
        spark,
        bookings=[(1, 1, 7, D(2023, 7, 13), D(2023, 7, 12), 1, CONFIRMED)],  # check-out before check-in
    )
    requests = spark.createDataFrame(
        [(1, 7, D(2023, 7, 10), D(2023, 7, 20)), (2, 7, D(2023, 7, 12), D(2023, 7, 13))],
        "seq BIGINT, room_id BIGINT, check_in_date DATE, check_out_date DATE",
    )
    got = {r.seq: r.available for r in lookups.is_room_available(db, requests).collect()}
    # overlap test: booking in < request out and booking out > request in
    assert got == {1: False, 2: True}


def test_count_client_bookings_gives_zero_for_unknown_and_null_ids(spark, db):
    ids = spark.createDataFrame([(10,), (77,), (None,), (10,)], "client_id BIGINT")
    got = sorted(
        (r.client_id if r.client_id is not None else -1, r.booking_count)
        for r in lookups.count_client_bookings(db, ids).collect()
    )
    assert got == [(-1, 0), (10, 3), (10, 3), (77, 0)]


def test_rank_puts_unreviewed_first_and_separates_means_that_round_alike(spark):
    hotels = [(i, name, 5, "c", name) for i, name in enumerate("ABCDE", start=1)]
    reviews = [(i, 1, 1, r, None) for i, r in enumerate([4, 4, 5], start=1)]  # A: 13/3
    reviews += [(10 + i, 2, 1, r, None) for i, r in enumerate([4, 5, 4, 4], start=1)]  # B: 17/4
    reviews += [(20 + i, 3, 1, r, None) for i, r in enumerate([4, 5, 4], start=1)]  # C: 13/3, tied with A
    reviews += [(100 + i, 5, 1, 5 if i < 33 else 4, None) for i in range(100)]  # E: 4.33 exactly
    db = make_db(spark, hotels=hotels, reviews=reviews)
    rows = reports.rank_hotels_by_stars(db).collect()
    got = {r.hotel_name: (r.avg_rating, r.rank_in_category) for r in rows}
    # D has no reviews and ranks first; A and C tie; E rounds like A but is lower
    assert got == {"D": (None, 1), "A": (4.33, 2), "C": (4.33, 2), "E": (4.33, 4), "B": (4.25, 5)}
    assert [r.hotel_name for r in rows][0] == "D"


def test_cancellation_rate_rounds_the_exact_fraction(spark):
    bookings = [(i, 1, 1, D(2023, 1, 1), D(2023, 1, 2), 1, CANCELLED if i < 23 else COMPLETED) for i in range(160)]
    db = make_db(spark, hotels=[(1, "H", 3, "c", "e")], rooms=[(1, 1, "x", 1, 1)], bookings=bookings)
    (row,) = reports.cancellation_rates(db).collect()
    assert (row.cancelled_bookings, row.total_bookings, row.cancellation_rate) == (23, 160, 14.38)


def test_top_spenders_excludes_a_total_exactly_at_the_threshold(spark):
    guests = [(1, "A", "X", "a"), (2, "B", "Y", "b"), (3, "C", "Z", "c")]
    bookings = [(10 + g, g, 1, D(2023, 1, 1), D(2023, 1, 2), 1, CONFIRMED) for g in (1, 2, 3)]
    # six payments of 100 and one of 1100: mean 1700/7, threshold 3 * 1700 / 7 = 728.57...
    payments = [(i, 11, 100, None) for i in range(6)] + [(9, 12, 1100, None)]
    db = make_db(spark, guests=guests, bookings=bookings, payments=payments)
    assert [tuple(r) for r in reports.top_spenders(db).collect()] == [("B", "Y", 1100)]
    # exactly at the threshold: totals 300 and 300 against mean 100 -> 3 * 100 = 300 is excluded
    payments = [(1, 11, 100, None), (2, 11, 100, None), (3, 11, 100, None), (4, 12, 100, None)] * 1
    db = make_db(spark, guests=guests, bookings=bookings, payments=payments)
    assert reports.top_spenders(db).collect() == []


def test_luxury_and_spa_use_plain_substrings(spark, db):
    got = sorted(r.room_type for r in reports.luxury_bookings(db).collect())
    assert got == ["ДЕЛЮКС-твин", "Люкс", "Люкс", "Люкс"]
    services = [(1, 1, "Day SPA", 10), (2, 1, "Espadrille rental", 5), (3, 1, "спа-зона", 7)]
    db2 = {**db, "hotel_services": frame(spark, "hotel_services", services)}
    rows = reports.spa_clients(db2).collect()
    # hotel 1 bookings with known guests: 1000 (Petrov), 1003 twice (Sidorov, NULL first name)
    assert sorted((r.client_name, r.service_available) for r in rows if r.client_name) == [
        ("Ivan Petrov", "Day SPA"),
        ("Ivan Petrov", "Espadrille rental"),
    ]
    assert len(rows) == 6
    assert [r.client_name for r in rows][:2] == ["Ivan Petrov", "Ivan Petrov"]


def test_service_ratio_drops_hotels_whose_services_are_free(spark, db):
    services = [(1, 1, "a", 0), (2, 1, "b", 0), (3, 3, "c", 100), (4, 3, "d", -20)]
    db2 = {**db, "hotel_services": frame(spark, "hotel_services", services)}
    got = [tuple(r) for r in reports.service_price_ratio(db2).collect()]
    assert got == [("Gamma", 40.0, 6500.0, 0.01)]


def test_above_average_uses_the_mean_of_all_reviews(spark):
    hotels = [(1, "A", 5, "c", "a"), (2, "B", 5, "c", "b")]
    reviews = [(1, 1, 1, 5, None), (2, 2, 1, 4, None), (3, 2, 1, 4, None), (4, 2, 1, 4, None), (5, 9, 1, 1, None)]
    db = make_db(spark, hotels=hotels, reviews=reviews)
    # all reviews: 18 / 5 = 3.6; mean of hotel means would be 4.5
    assert sorted(tuple(r) for r in reports.above_average_hotels(db).collect()) == [("A", 5.0), ("B", 4.0)]


def test_hotel_rating_view_counts_zero_for_unreviewed(spark, db):
    reviews = [(1, 1, 10, 4, None), (2, 1, 11, 5, None)]
    db2 = {**db, "reviews": frame(spark, "reviews", reviews)}
    got = {r.hotel_id: (r.avg_rating, r.review_count) for r in views.hotel_rating_view(db2).collect()}
    assert got[1] == (4.5, 2) and got[5] == (None, 0)


def test_peak_months_keeps_years_apart_and_breaks_ties_by_month(spark):
    bookings = [
        (1, 1, 1, D(2023, 7, 1), D(2023, 7, 2), 100, None),
        (2, 1, 1, D(2024, 7, 1), D(2024, 7, 2), 101, None),
        (3, 1, 1, D(2024, 7, 9), D(2024, 7, 10), 100, None),
        (4, 1, 1, D(2023, 5, 1), D(2023, 5, 2), 100, None),
    ]
    db = make_db(spark, bookings=bookings)
    got = [tuple(r) for r in reports.peak_months(db, n=2).collect()]
    assert got == [("2024-07", 2, 100.5), ("2023-05", 1, 100.0)]


def test_rating_distribution_matches_numpy_and_the_box_plot_rule(spark):
    ratings = [1, 3, 3, 4, 4, 4, 4, 5, 5, 5]
    facts = spark.createDataFrame([(r, 4, "c") for r in ratings] + [(2, None, "c")], "rating INT, stars INT, city STRING")
    (row,) = analyses.rating_distribution(facts).collect()
    assert (row.q1, row.median, row.q3) == tuple(np.percentile(ratings, [25, 50, 75]))
    assert (row.q1, row.median, row.q3) == (3.25, 4.0, 4.75)
    assert (row.whisker_low, row.whisker_high, row.outliers) == (1.0, 5.0, [])


def test_rating_distribution_reports_outliers(spark):
    ratings = [4] * 10 + [5] * 10 + [1, 0]
    facts = spark.createDataFrame([(r, 3, "c") for r in ratings], "rating INT, stars INT, city STRING")
    (row,) = analyses.rating_distribution(facts).collect()
    q1, q3 = np.percentile(ratings, [25, 75])
    assert (row.q1, row.q3) == (q1, q3)
    assert row.outliers == [0, 1]
    assert (row.whisker_low, row.whisker_high) == (4.0, 5.0)


@pytest.mark.parametrize(
    "prices",
    [
        [1000, 1000, 2000, 3000, 3000, 5000, 9000, 11000],  # 1000 is the minimum, 3000 an edge
        [5000, 5000, 5000],  # all equal
        [0, 0, 0],  # all zero
        [100, 200, 10000],  # empty middle bands
    ],
)
def test_cancellations_by_price_matches_pandas_cut(spark, prices):
    statuses = [CANCELLED if i % 3 == 0 else (None if i % 3 == 1 else COMPLETED) for i in range(len(prices))]
    facts = spark.createDataFrame(
        [(p, s) for p, s in zip(prices, statuses)], "room_price INT, status STRING"
    )
    got = {r.band: r for r in analyses.cancellations_by_price(spark, facts).collect()}
    frame_ = pd.DataFrame({"p": prices, "c": [s == CANCELLED for s in statuses]})
    frame_["band"], edges = pd.cut(frame_["p"], bins=5, retbins=True)
    grouped = frame_.groupby("band", observed=False)["c"]
    for k, (count, share) in enumerate(zip(grouped.count(), grouped.mean()), start=1):
        row = got[k]
        assert row.low == pytest.approx(edges[k - 1], rel=1e-12, abs=1e-12)
        assert row.high == pytest.approx(edges[k], rel=1e-12, abs=1e-12)
        assert row.bookings_count == count
        assert row.label == f"{int(edges[k - 1])}-{int(edges[k])} руб."
        if count:
            assert row.cancellation_pct == pytest.approx(share * 100)
        else:
            assert row.cancellation_pct is None


def test_monthly_seasonality_pools_years_and_keeps_only_confirmed(spark):
    facts = spark.createDataFrame(
        [(D(2023, 6, 1), CONFIRMED), (D(2024, 6, 3), CONFIRMED), (D(2024, 5, 3), CANCELLED), (D(2024, 7, 3), None)],
        "check_in_date DATE, status STRING",
    )
    assert [tuple(r) for r in analyses.monthly_seasonality(facts).collect()] == [(6, 2)]


def test_cancellation_trend_handles_constant_price(spark):
    facts = spark.createDataFrame(
        [(100, CANCELLED), (100, COMPLETED), (100, None), (100, CONFIRMED)], "room_price INT, status STRING"
    )
    (row,) = analyses.cancellation_price_trend(facts).collect()
    assert (row.n, row.slope, row.intercept, row.r) == (4, None, 0.25, None)


def test_cancellation_trend_matches_least_squares(spark):
    prices = [1000, 2000, 3000, 4000, 5000, 6000]
    statuses = [COMPLETED, CANCELLED, COMPLETED, CANCELLED, CANCELLED, CANCELLED]
    facts = spark.createDataFrame(list(zip(prices, statuses)), "room_price INT, status STRING")
    (row,) = analyses.cancellation_price_trend(facts).collect()
    y = np.array([1.0 if s == CANCELLED else 0.0 for s in statuses])
    slope, intercept = np.polyfit(np.array(prices, dtype=float), y, 1)
    assert row.slope == pytest.approx(slope)
    assert row.intercept == pytest.approx(intercept)
    assert row.r == pytest.approx(np.corrcoef(prices, y)[0, 1])


def test_check_rules_pass_nulls_and_catch_out_of_range(spark):
    hotels = [(1, "A", None, "c", "a"), (2, "B", 0, "c", "b"), (3, "C", 6, "c", "c"), (4, "D", 5, "c", "d")]
    db = make_db(spark, hotels=hotels)
    got = sorted((r.row_key, r.rule) for r in integrity.check_row_rules(db).collect())
    assert got == [(2, "stars_range"), (3, "stars_range")]


def test_lengths_ignore_trailing_spaces_and_count_characters(spark):
    hotels = [
        (1, "Ж" * 200, 5, "c", "a"),  # 200 characters, 400 bytes
        (2, "x" * 200 + "   ", 5, "c", "b"),  # trailing spaces only
        (3, "y" * 201, 5, "c", "c"),
        (4, " " + "z" * 200, 5, "c", "d"),  # a leading space counts
    ]
    db = make_db(spark, hotels=hotels)
    got = sorted((r.row_key, r.rule) for r in integrity.check_lengths(db).collect())
    assert got == [(3, "length:name"), (4, "length:name")]


def test_unique_emails_are_case_sensitive_and_ignore_nulls(spark):
    guests = [(1, "a", "b", "x@y.test"), (2, "a", "b", "X@y.test"), (3, "a", "b", "x@y.test"), (4, "a", "b", None),
              (5, "a", "b", None)]
    db = make_db(spark, guests=guests)
    got = sorted((r.table_name, r.row_key) for r in integrity.check_unique(db).collect())
    assert got == [("guests", 1), ("guests", 3)]


def test_keys_and_foreign_keys(spark, db):
    pk = sorted((r.table_name, r.row_key, r.rule) for r in integrity.check_primary_keys(db).collect())
    assert pk == [("bookings", 1003, "primary_key_repeated")]
    fk = sorted((r.table_name, r.row_key, r.rule) for r in integrity.check_foreign_keys(db).collect())
    assert fk == [
        ("bookings", 1004, "fk:bookings.client_id"),
        ("bookings", 1005, "fk:bookings.room_id"),
        ("rooms", 105, "fk:rooms.hotel_id"),
    ]
    nn = sorted((r.table_name, r.row_key, r.rule) for r in integrity.check_not_null(db).collect())
    assert nn == [("guests", 12, "not_null:first_name")]


def test_enums_are_exact(spark):
    bookings = [
        (1, 1, 1, D(2023, 1, 1), D(2023, 1, 2), 1, CONFIRMED),
        (2, 1, 1, D(2023, 1, 1), D(2023, 1, 2), 1, None),
        (3, 1, 1, D(2023, 1, 1), D(2023, 1, 2), 1, COMPLETED + " "),
        (4, 1, 1, D(2023, 1, 1), D(2023, 1, 2), 1, "Отменено"),
    ]
    db = make_db(spark, bookings=bookings)
    assert sorted(r.row_key for r in integrity.check_enums(db).collect()) == [3, 4]


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, 5, 100, None)], "payment_id BIGINT, booking_id BIGINT, amount INT, date DATE")
    kept = integrity.apply_defaults("payments", rows, "2025-07-01").collect()
    assert kept[0].date is None
    filled = integrity.apply_defaults("payments", rows.drop("date"), "2025-07-01").collect()
    assert filled[0].date == D(2025, 7, 1)
    bookings = spark.createDataFrame([(1,)], "booking_id BIGINT")
    assert integrity.apply_defaults("bookings", bookings, "2025-07-01").collect()[0].status == CONFIRMED


def test_guards(spark):
    changes_ = spark.createDataFrame(
        [(1, 5, D(2023, 1, 2), D(2023, 1, 2)), (1, 5, D(2023, 1, 2), D(2023, 1, 2)), (2, 6, D(2023, 1, 2), D(2023, 1, 3))],
        "seq BIGINT, booking_id BIGINT, check_in_date DATE, check_out_date DATE",
    )
    assert [r.seq for r in integrity.guard_booking_dates(changes_).collect()] == [1]
    db = make_db(spark, guests=[(1, "a", "b", "own@x.test"), (2, "a", "b", "other@x.test")])
    feed = spark.createDataFrame(
        [(1, 1, "own@x.test"), (2, 1, "other@x.test"), (3, 1, "OTHER@x.test"), (4, 3, None)],
        "seq BIGINT, client_id BIGINT, email STRING",
    )
    assert [r.seq for r in integrity.guard_client_emails(db, feed).collect()] == [2]


def test_history_intervals(spark):
    history = frame(
        spark,
        "room_status_history",
        [
            (1, 7, FREE, D(2025, 1, 1), D(2025, 2, 1)),
            (2, 7, OCCUPIED, D(2025, 2, 1), D(2025, 2, 5)),  # back to back: no overlap
            (3, 7, FREE, D(2025, 2, 4), None),  # overlaps row 2 and is open
            (4, 7, FREE, D(2025, 3, 1), None),  # second open row, inside row 3
            (5, 8, FREE, D(2025, 3, 1), D(2025, 3, 1)),  # ignored: empty interval
            (6, 8, FREE, D(2025, 2, 1), None),
        ],
    )
    got = sorted((r.history_id, r.rule) for r in integrity.check_history_intervals(history).collect())
    assert got == [(2, "overlap"), (3, "open_rows"), (3, "overlap"), (4, "open_rows"), (4, "overlap")]


def test_history_update_closes_open_rows_and_numbers_new_rows(spark):
    rooms = frame(spark, "rooms", [(7, 1, None, 1, 1), (8, 1, None, 1, 1), (9, 1, None, 1, 1)])
    history = frame(
        spark,
        "room_status_history",
        [(1, 7, FREE, D(2025, 1, 1), None), (2, 8, FREE, D(2025, 3, 1), None)],
    )
    feed = spark.createDataFrame(
        [
            (10, 100, 8, D(2025, 3, 1), D(2025, 3, 4), CONFIRMED),  # on the open row's start: rejected
            (11, 101, 7, D(2025, 2, 1), D(2025, 2, 3), CONFIRMED),  # closes room 7's row
            (12, 102, 7, D(2025, 1, 5), D(2025, 1, 6), CONFIRMED),  # room 7 has no open row now
            (13, 103, 9, D(2025, 1, 5), D(2025, 1, 6), CANCELLED),  # not confirmed: ignored
            (14, 104, 9, D(2025, 1, 5), D(2025, 1, 6), CONFIRMED),  # no history yet: accepted
        ],
        "seq BIGINT, booking_id BIGINT, room_id BIGINT, check_in_date DATE, check_out_date DATE, status STRING",
    )
    new_history, rejected = update_room_history(history, feed, rooms)
    assert [(r.seq, r.reason) for r in rejected.collect()] == [(10, "history")]
    got = sorted(tuple(r) for r in new_history.collect())
    assert got == [
        (1, 7, FREE, D(2025, 1, 1), D(2025, 2, 1)),
        (2, 8, FREE, D(2025, 3, 1), None),
        (3, 7, OCCUPIED, D(2025, 2, 1), D(2025, 2, 3)),
        (4, 7, OCCUPIED, D(2025, 1, 5), D(2025, 1, 6)),
        (5, 9, OCCUPIED, D(2025, 1, 5), D(2025, 1, 6)),
    ]
    empty = frame(spark, "room_status_history", [])
    first, _ = update_room_history(empty, feed.filter("seq = 14"), rooms)
    assert [r.history_id for r in first.collect()] == [1]


def test_status_as_of_excludes_the_end_day(spark):
    history = frame(
        spark,
        "room_status_history",
        [(1, 7, FREE, D(2025, 1, 1), D(2025, 6, 15)), (2, 7, OCCUPIED, D(2025, 6, 15), None), (3, 8, FREE, D(2025, 7, 1), None)],
    )
    got = [tuple(r) for r in room_status_as_of(history, "2025-06-15").collect()]
    assert got == [(2, 7, OCCUPIED, D(2025, 6, 15), None)]


def test_cancel_bookings_keeps_rows_and_cancels_completed(spark, db):
    ids = spark.createDataFrame([(1003,), (4242,)], "booking_id BIGINT")
    out = changes.cancel_bookings(db, ids).collect()
    assert len(out) == len(BOOKINGS)
    assert [r.status for r in out if r.booking_id == 1003] == [CANCELLED, CANCELLED]
    assert {r.booking_id: r.status for r in out if r.booking_id != 1003} == {b[0]: b[6] for b in BOOKINGS if b[0] != 1003}


def test_write_path_accepts_overlapping_bookings(spark):
    db = make_db(
        spark,
        guests=[(1, "a", "b", "c")],
        rooms=[(7, 1, None, 1, 1)],
        hotels=[(1, "h", 1, "c", "e")],
    )
    feed = spark.createDataFrame(
        [
            (1, 1, 7, D(2025, 1, 1), D(2025, 1, 5), 100, CONFIRMED, "insert", 1),
            (2, 1, 7, D(2025, 1, 2), D(2025, 1, 4), 100, CONFIRMED, "insert", 2),
            (2, 1, 7, D(2025, 1, 2), D(2025, 1, 4), 100, CONFIRMED, "insert", 3),  # same id again
            (3, 1, 7, D(2025, 1, 2), D(2025, 1, 4), 100, None, "update", 4),  # unknown id
            (1, 1, 7, D(2025, 1, 2), D(2025, 1, 4), 100, CANCELLED, "update", 5),
            (4, 1, 7, D(2025, 1, 2), D(2025, 1, 4), 100, CONFIRMED, "upsert", 6),
        ],
        "booking_id BIGINT, client_id BIGINT, room_id BIGINT, check_in_date DATE, check_out_date DATE, "
        "total_price INT, status STRING, op STRING, seq BIGINT",
    )
    decisions, bookings, new_history = changes.write_bookings(db, feed)
    assert {r.seq: r.reason for r in decisions.collect()} == {
        1: None, 2: None, 3: "duplicate_id", 4: "unknown_id", 5: None, 6: "bad_op"
    }
    assert sorted((r.booking_id, r.status) for r in bookings.collect()) == [(1, CANCELLED), (2, CONFIRMED)]
    assert new_history.count() == 2


def test_add_clients_refuses_taken_ids_and_emails(spark):
    db = make_db(spark, guests=[(1, "a", "b", "taken@x.test")])
    feed = spark.createDataFrame(
        [
            (1, "n", "m", "new@x.test", "insert", 1),  # id taken
            (2, "n", "m", "taken@x.test", "insert", 2),  # email taken
            (3, "n", "m", "TAKEN@x.test", "insert", 3),  # other case: fine
            (4, "n", "m", "TAKEN@x.test", "insert", 4),  # taken by seq 3
            (5, None, "m", "free@x.test", "insert", 5),  # missing name
            (3, "n", "m", "z@x.test", "update", 6),  # updates are not inserts
        ],
        "client_id BIGINT, first_name STRING, last_name STRING, email STRING, op STRING, seq BIGINT",
    )
    decisions, guests = changes.add_clients(db, feed)
    assert {r.seq: r.accepted for r in decisions.collect()} == {1: False, 2: False, 3: True, 4: False, 5: False}
    assert guests.count() == 2


def test_guest_changes_may_take_an_email_freed_earlier(spark):
    db = make_db(spark, guests=[(1, "a", "b", "one@x.test"), (2, "a", "b", "two@x.test")])
    feed = spark.createDataFrame(
        [
            (3, "n", "m", "one@x.test", "insert", 1),  # held by guest 1
            (1, "a", "b", "uno@x.test", "update", 2),  # guest 1 frees it
            (3, "n", "m", "one@x.test", "insert", 3),  # now free
            (2, "a", "b", "two@x.test", "update", 4),  # keeps its own email
            (9, "a", "b", "nine@x.test", "update", 5),  # unknown guest
        ],
        "client_id BIGINT, first_name STRING, last_name STRING, email STRING, op STRING, seq BIGINT",
    )
    got = {r.seq: r.reason for r in changes.guest_decisions(db, feed).collect()}
    assert got == {1: "email", 2: None, 3: None, 4: None, 5: "missing"}


def test_cascade_delete_and_blocked_deletes(spark):
    db = make_db(
        spark,
        hotels=[(1, "free", None, "c", "a"), (2, "booked", None, "c", "b")],
        guests=[(1, "a", "b", "c")],
        rooms=[(10, 1, None, 1, 1), (20, 2, None, 1, 1)],
        bookings=[(100, 1, 20, D(2025, 1, 1), D(2025, 1, 2), 1, CANCELLED)],
        reviews=[(5, 1, 1, 4, None)],
        hotel_services=[(6, 1, "spa", 1)],
        room_status_history=[(7, 10, FREE, D(2025, 1, 1), None), (8, 20, FREE, D(2025, 1, 1), None)],
        payments=[(9, 100, 1, None)],
    )
    keys = db["hotels"].select("hotel_id")
    removed, remaining = changes.cascade_delete(db, "hotels", keys)
    assert sorted(tuple(r) for r in removed.collect()) == [
        ("hotel_services", 6),
        ("hotels", 1),
        ("reviews", 5),
        ("room_status_history", 7),
        ("rooms", 10),
    ]
    assert [r.hotel_id for r in remaining["hotels"].collect()] == [2]
    blocked = sorted(tuple(r) for r in changes.blocked_deletes(db).collect())
    assert blocked == [
        ("guests", 1, "bookings"),
        ("guests", 1, "reviews"),
        ("hotels", 2, "bookings"),
        ("rooms", 20, "bookings"),
    ]


def test_double_bookings_pairs_overlapping_blocking_rows_once(spark):
    bookings = [
        (1, 1, 7, D(2025, 1, 1), D(2025, 1, 5), 1, CONFIRMED),
        (1, 1, 7, D(2025, 1, 1), D(2025, 1, 5), 1, CONFIRMED),  # repeated row
        (2, 1, 7, D(2025, 1, 3), D(2025, 1, 10), 1, COMPLETED),
        (3, 1, 7, D(2025, 1, 10), D(2025, 1, 12), 1, CONFIRMED),  # back to back with 2
        (4, 1, 7, D(2025, 1, 2), D(2025, 1, 4), 1, CANCELLED),  # cancelled never blocks
        (5, 1, 7, D(2025, 1, 4), D(2025, 1, 3), 1, CONFIRMED),  # reversed, inside 1 and 2
        (6, 1, 8, D(2025, 1, 1), D(2025, 1, 5), 1, CONFIRMED),  # other room
        (7, 1, 7, D(2025, 1, 1), D(2025, 1, 5), 1, None),  # NULL never blocks
    ]
    db = make_db(spark, bookings=bookings)
    got = sorted(tuple(r) for r in lookups.double_bookings(db).collect())
    # 5 overlaps 1 (1 starts before 5 ends, 5 starts before 1 ends) but not 2, which starts on
    # 5's check-out day
    assert got == [(1, 2, 7, 2), (1, 5, 7, -1)]


def test_daily_occupancy_counts_rooms_once_per_night(spark):
    db = make_db(
        spark,
        rooms=[(7, 1, None, 1, 1), (8, 1, None, 1, 1)],
        bookings=[
            (1, 1, 7, D(2025, 1, 1), D(2025, 1, 3), 1, CONFIRMED),
            (2, 1, 7, D(2025, 1, 2), D(2025, 1, 3), 1, CONFIRMED),
            (3, 1, 8, D(2025, 1, 2), D(2025, 1, 2), 1, CONFIRMED),  # no nights
            (4, 1, 8, D(2025, 1, 2), D(2025, 1, 3), 1, CANCELLED),
            (5, 1, 9, D(2025, 1, 2), D(2025, 1, 3), 1, CONFIRMED),  # unknown room
        ],
    )
    got = sorted(tuple(r) for r in analyses.daily_occupancy(db).collect())
    assert got == [(1, D(2025, 1, 1), 1, 2, 0.5), (1, D(2025, 1, 2), 1, 2, 0.5)]


def test_audit_splits_every_row_into_clean_or_quarantine(spark, db, tmp_path):
    from innkeep.plans.runs import data_quality_audit_run
    import pyarrow.parquet as pq

    folder = tmp_path / "tables"
    folder.mkdir()
    for name, df in db.items():
        pq.write_table(pa_table(df), folder / f"{name}.parquet")
    out = str(tmp_path / "audit")
    violations = data_quality_audit_run(spark, str(folder), out)
    assert violations.count() == integrity.all_violations(db).count()
    split = spark.read.parquet(f"{out}/tables/bookings")
    assert split.count() == len(BOOKINGS)
    quarantined = sorted(r.booking_id for r in split.filter("state = 'quarantine'").collect())
    assert quarantined == [1003, 1003, 1004, 1005]


def pa_table(df):
    import pyarrow as pa

    from innkeep.schema import ALL_TABLES

    spec = ALL_TABLES[[n for n, t in ALL_TABLES.items() if t.columns == df.columns][0]]
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32()}
    schema = pa.schema([(f.name, types[f.dataType.simpleString()]) for f in spec.schema.fields])
    rows = [r.asDict() for r in df.collect()]
    return pa.Table.from_pylist(rows, schema=schema)


def test_sql_functions_agree_with_the_operators(spark, data_dir):
    from innkeep.operators.sql_functions import register_sql_functions
    from innkeep.sources.tables import read_table, read_tables

    folder = f"{data_dir}/sf0.001"
    db = read_tables(spark, folder, ["bookings", "guests"])
    register_sql_functions(spark, db)
    requests = lookups.feed_requests(read_table(spark, folder, "booking_changes"))
    requests.createOrReplaceTempView("requests_for_test")
    by_sql = spark.sql(
        "SELECT seq, room_available(room_id, check_in_date, check_out_date) AS available FROM requests_for_test"
    )
    by_operator = lookups.is_room_available(db, requests).select("seq", "available")
    assert sorted(map(tuple, by_sql.collect())) == sorted(map(tuple, by_operator.collect()))
    db["guests"].createOrReplaceTempView("guests_for_test")
    counts = spark.sql("SELECT client_id, client_booking_count(client_id) AS booking_count FROM guests_for_test")
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, lookups.count_client_bookings(db).collect()))


def test_append_rows_fills_defaults_and_refuses_bad_rows(spark, db):
    rows = spark.createDataFrame(
        [
            (2000, 10, 100, D(2025, 1, 1), D(2025, 1, 3), 500),  # fine: status defaults to confirmed
            (2001, 10, 100, D(2025, 1, 3), D(2025, 1, 3), 500),  # dates
            (1000, 10, 100, D(2025, 1, 1), D(2025, 1, 3), 500),  # stored key
            (2002, 55, 100, D(2025, 1, 1), D(2025, 1, 3), 500),  # unknown guest
            (2003, 10, 100, D(2025, 1, 1), D(2025, 1, 3), 500),
            (2003, 10, 100, D(2025, 1, 1), D(2025, 1, 3), 500),  # the same key twice in the batch
        ],
        "booking_id BIGINT, client_id BIGINT, room_id BIGINT, check_in_date DATE, check_out_date DATE, total_price INT",
    )
    with pytest.raises(changes.RejectedRows):
        changes.append_rows(db, "bookings", rows, "2025-07-01")
    table, rejects = changes.append_rows(db, "bookings", rows, "2025-07-01", on_error="reject")
    reasons = {r.row_key: sorted(r.reasons) for r in rejects.collect()}
    assert reasons == {
        2001: ["stay_dates"],
        1000: ["primary_key_repeated"],
        2002: ["fk:bookings.client_id"],
        2003: ["primary_key_repeated"],
    }
    added = [r for r in table.collect() if r.booking_id == 2000]
    assert [r.status for r in added] == [CONFIRMED]
    assert table.count() == len(BOOKINGS) + 1


def test_write_path_can_refuse_the_whole_batch(spark):
    db = make_db(spark, guests=[(1, "a", "b", "c")], rooms=[(7, 1, None, 1, 1)])
    feed = spark.createDataFrame(
        [(1, 1, 7, D(2025, 1, 1), D(2025, 1, 1), 100, CONFIRMED, "insert", 1)],
        "booking_id BIGINT, client_id BIGINT, room_id BIGINT, check_in_date DATE, check_out_date DATE, "
        "total_price INT, status STRING, op STRING, seq BIGINT",
    )
    with pytest.raises(changes.RejectedRows):
        changes.write_bookings(db, feed, on_error="raise")


def test_blocked_deletes_for_given_keys(spark):
    db = make_db(
        spark,
        guests=[(1, "a", "b", "c"), (2, "a", "b", "d")],
        bookings=[(100, 1, 20, D(2025, 1, 1), D(2025, 1, 2), 1, CONFIRMED)],
    )
    keys = spark.createDataFrame([(1,), (2,), (3,)], "client_id BIGINT")
    got = [tuple(r) for r in changes.blocked_deletes(db, "guests", keys).collect()]
    assert got == [("guests", 1, "bookings")]


def test_reset_tables_creates_the_eight_empty_tables(spark, tmp_path):
    from innkeep.sources.loader import reset_tables

    spark.sql(f"CREATE DATABASE IF NOT EXISTS reset_test LOCATION '{tmp_path}/reset_test.db'")
    columns = reset_tables(spark, "reset_test").collect()
    assert {r.table_name for r in columns} == set(TABLES_UNDER_TEST)
    assert all(spark.table(f"reset_test.{t}").count() == 0 for t in TABLES_UNDER_TEST)
    assert ("bookings", "status", "string") in {tuple(r) for r in columns}


TABLES_UNDER_TEST = ["hotels", "guests", "rooms", "bookings", "payments", "reviews", "hotel_services", "room_status_history"]


def test_all_violations_equal_the_union_of_the_checks(spark, data_dir):
    from collections import Counter

    from innkeep.sources.tables import read_tables

    db = read_tables(spark, f"{data_dir}/odd")
    union = Counter()
    for check in integrity.ALL_CHECKS:
        union.update(tuple(r) for r in check(db).collect())
    assert Counter(tuple(r) for r in integrity.all_violations(db).collect()) == union


def test_next_in_key_across_buckets(spark):
    from innkeep.functions.sequence import next_in_key

    rows = [(1, None), (1, 3), (1, 10), (1, 25), (2, 7), (3, None)]
    df = spark.createDataFrame(rows, "k BIGINT, s BIGINT")
    got = sorted(
        ((r.k, r.s if r.s is not None else -1), r.nxt) for r in next_in_key(df, "k", "s", "nxt", bucket_width=4).collect()
    )
    assert got == [((1, -1), 3), ((1, 3), 10), ((1, 10), 25), ((1, 25), None), ((2, 7), None), ((3, -1), None)]


def test_room_first_price_counts_equal_the_facts_counts(spark, data_dir):
    from innkeep.sources.tables import read_tables

    db = read_tables(spark, f"{data_dir}/odd", ["bookings", "rooms", "hotels"])
    by_room = analyses.price_counts_by_room(db)
    by_facts = analyses.price_counts(analyses.booking_facts(db))
    assert sorted(map(tuple, by_room.collect())) == sorted(map(tuple, by_facts.collect()))


def test_price_bands_of_a_wide_range(spark):
    """4,000,001 lies just above the first edge, 4,000,000."""
    per_price = spark.createDataFrame([(p, 1, 0) for p in (0, 4_000_001, 20_000_000)], "room_price int, _n bigint, _c bigint")
    got = {r.band: r.bookings_count for r in analyses.cancellation_bands(spark, per_price).collect()}
    assert got == {1: 1, 2: 1, 3: 0, 4: 0, 5: 1}
