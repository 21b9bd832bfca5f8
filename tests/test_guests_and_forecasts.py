"""Guest value, repeated guests, rebuilt histories and forecasts on small invented tables."""

from __future__ import annotations

from innkeep.operators.forecast import forecast_hotel_demand
from innkeep.operators.guests import duplicate_guests, guest_lifetime_value, moved_rows, with_kept_guests
from innkeep.operators.occupancy_history import rebuild_room_history
from innkeep.schema import CANCELLED, CONFIRMED, FREE, OCCUPIED
from innkeep.sources.tables import read_tables

from fixtures import D, make_db


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_guest_value_counts_each_payment_once_and_puts_early_ones_in_month_0(spark):
    stay = (1, 10, 100, D(2024, 1, 31), D(2024, 2, 2), 900, CONFIRMED)
    db = make_db(
        spark,
        guests=[(10, "A", "B", "a@g.test"), (11, "C", "D", "c@g.test"), (12, "E", "F", "e@g.test")],
        bookings=[stay, stay, (2, 10, 100, D(2023, 1, 1), D(2023, 1, 2), 5, CANCELLED),
                  (3, 11, 100, D(2024, 5, 1), D(2024, 5, 2), 5, None), (4, 12, 100, D(2024, 5, 1), D(2024, 5, 2), 5, CONFIRMED),
                  (5, 99, 100, D(2024, 5, 1), D(2024, 5, 2), 5, CONFIRMED)],
        payments=[(1, 1, 100, D(2024, 2, 1)), (1, 1, 100, D(2024, 2, 1)), (2, 2, 7, D(2023, 1, 1)), (3, 1, 5, None), (4, 3, 9, D(2024, 5, 1))],
    )
    assert rows(guest_lifetime_value(db), "client_id", "month_no") == [
        (10, D(2024, 1, 31), 0, 12, 12), (10, D(2024, 1, 31), 1, 200, 212), (12, D(2024, 5, 1), 0, 0, 0),
    ]


def test_repeated_guests_hand_their_rows_to_the_lowest_id(spark):
    booking = (1, 12, 100, D(2024, 1, 1), D(2024, 1, 2), 5, CONFIRMED)
    db = make_db(
        spark,
        guests=[(10, "A", "B", " Ünal@g.test"), (12, "C", "D", "ünal@G.test "), (13, "E", "F", None), (14, "G", "H", None), (15, "I", "J", " "), (16, "K", "L", "")],
        bookings=[booking, booking, (2, 13, 100, D(2024, 1, 1), D(2024, 1, 2), 5, CONFIRMED)],
    )
    found = duplicate_guests(db["guests"])
    assert rows(moved_rows(db, found), "client_id") == [(12, 10, 2, 0)]
    assert [r[:2] for r in rows(with_kept_guests(db["bookings"], found), "booking_id")] == [(1, 10), (1, 10), (2, 13)]


def test_rebuilt_history_joins_back_to_back_stays_and_covers_empty_rooms(spark):
    db = make_db(
        spark,
        rooms=[(100, 1, None, 5, 1), (101, 1, None, 5, 1)],
        bookings=[(1, 1, 100, D(2024, 1, 1), D(2024, 1, 3), 5, CONFIRMED), (2, 1, 100, D(2024, 1, 3), D(2024, 1, 4), 5, CONFIRMED),
                  (3, 1, 100, D(2024, 1, 6), D(2024, 1, 7), 5, CONFIRMED), (4, 1, 101, D(2024, 1, 1), D(2024, 1, 3), 5, CANCELLED),
                  (5, 1, 101, D(2024, 1, 5), D(2024, 1, 5), 5, CONFIRMED), (6, 1, 999, D(2023, 1, 1), D(2023, 1, 5), 5, CONFIRMED)],
    )
    history = rebuild_room_history(db)
    assert rows(history.drop("history_id"), "room_id", "valid_from") == [
        (100, OCCUPIED, D(2024, 1, 1), D(2024, 1, 4)), (100, FREE, D(2024, 1, 4), D(2024, 1, 6)),
        (100, OCCUPIED, D(2024, 1, 6), D(2024, 1, 7)), (100, FREE, D(2024, 1, 7), None), (101, FREE, D(2024, 1, 1), None),
    ]
    assert history.select("history_id").distinct().count() == 5


def test_forecast_beats_repeating_the_year_before(spark, data_dir):
    db = read_tables(spark, f"{data_dir}/sf0.01", ["bookings", "rooms"])
    got = forecast_hotel_demand(db).toPandas()
    hotels = db["rooms"].select("hotel_id").distinct().count()
    assert len(got) == 24 * hotels and got.forecast.min() >= 0 and got.forecast.notna().all()
    tested = got[got.actual.notna()]
    stays = db["bookings"].where(f"status != '{CANCELLED}'").join(db["rooms"], "room_id")
    before = stays.selectExpr("hotel_id", "add_months(trunc(check_in_date, 'month'), 12) month").groupBy("hotel_id", "month").count().toPandas()
    both = tested.merge(before, "left", ["hotel_id", "month"]).fillna({"count": 0})
    assert (both.forecast - both.actual).abs().sum() <= 0.9 * (both["count"] - both.actual).abs().sum()


def test_forecast_without_bookings_is_zero(spark):
    got = forecast_hotel_demand(make_db(spark, rooms=[(100, 1, None, 5, 1)])).collect()
    assert len(got) == 24 and {r.forecast for r in got} == {0.0}
