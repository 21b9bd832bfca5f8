"""Small invented tables for edge-case tests. All names, emails and amounts are made up."""

from __future__ import annotations

import datetime as dt

from innkeep.schema import ALL_TABLES, CANCELLED, COMPLETED, CONFIRMED

D = dt.date


def frame(spark, table: str, rows: list[tuple]):
    return spark.createDataFrame(rows, ALL_TABLES[table].schema)


def make_db(spark, **tables):
    """A database of the eight tables; tables not given are empty."""
    names = ["hotels", "guests", "rooms", "bookings", "payments", "reviews", "hotel_services", "room_status_history"]
    return {n: frame(spark, n, tables.get(n, [])) for n in names}


HOTELS = [
    (1, "Alpha", 5, "Kazan", "a@h.test"),
    (2, "Alpha", 5, "Kazan", "b@h.test"),  # a namesake of hotel 1
    (3, "Gamma", 4, "Omsk", "c@h.test"),
    (4, "Delta", None, "Omsk", "d@h.test"),
    (5, "Epsilon", 5, "Tver", "e@h.test"),  # no reviews, no bookings
]
GUESTS = [
    (10, "Ivan", "Petrov", "ivan@g.test"),
    (11, "Anna", "Petrova", "anna@g.test"),
    (12, None, "Sidorov", "sid@g.test"),
]
ROOMS = [
    (100, 1, "Люкс", 5000, 2),
    (101, 1, "Стандарт", 3000, 1),
    (102, 2, "ДЕЛЮКС-твин", 7000, 3),
    (103, 3, None, 4000, 2),
    (104, 3, "LUXE", 9000, 4),
    (105, 9, "Стандарт", 1000, 1),  # hotel 9 does not exist
]
BOOKINGS = [
    (1000, 10, 100, D(2023, 7, 10), D(2023, 7, 15), 25000, CONFIRMED),  # ends on the day
    (1001, 11, 102, D(2023, 7, 14), D(2023, 7, 20), 42000, CANCELLED),  # covers the day
    (1002, 10, 103, D(2023, 7, 15), D(2023, 7, 16), 4000, None),  # starts on the day
    (1003, 12, 100, D(2023, 6, 1), D(2023, 6, 3), 10000, COMPLETED),
    (1003, 12, 100, D(2023, 6, 1), D(2023, 6, 3), 10000, COMPLETED),  # a repeated row
    (1004, 99, 101, D(2024, 6, 5), D(2024, 6, 9), 12000, CONFIRMED),  # unknown guest
    (1005, 10, 999, D(2024, 6, 5), D(2024, 6, 9), 12000, CONFIRMED),  # unknown room
]
