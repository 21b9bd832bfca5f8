"""Booking versions, similar names and two corrected reports. All rows are made up, but for the stored tables."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from innkeep.operators import analyses, changes
from innkeep.operators.booking_history import booking_history
from innkeep.operators.guest_names import similar_guest_names
from innkeep.schema import CANCELLED, CONFIRMED
from innkeep.sources.tables import read_table, read_tables

from fixtures import ROOMS, make_db

D = dt.date


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_current_versions_are_the_bookings_after_all_changes(spark, data_dir, name):
    db, feed = read_tables(spark, f"{data_dir}/{name}"), read_table(spark, f"{data_dir}/{name}", "booking_changes")
    decisions = changes.booking_decisions(db, feed)
    rows = booking_history(db["bookings"], decisions, feed).collect()
    after, _ = changes.apply_booking_decisions(db, decisions)
    assert {tuple(r[c] for c in changes.BOOKING_COLUMNS) for r in rows if r.valid_to is None} == {tuple(r) for r in after.collect()}
    versions = defaultdict(dict)
    for r in rows:
        versions[r.booking_id].setdefault(r.version, r)
    accepted = Counter(r.booking_id for r in decisions.where("accepted").collect())
    stored = {r.booking_id for r in db["bookings"].collect()}
    for booking_id, own in versions.items():
        assert sorted(own) == list(range(1, len(own) + 1)) and len(own) == accepted[booking_id] + (booking_id in stored)
        for n, row in own.items():
            assert row.valid_to == (own[n + 1].valid_from if n + 1 in own else None)
            assert n == 1 or row.seq > (own[n - 1].seq or 0)


def apart(a, b):
    """0 for equal names, 1 if one edit makes them equal, otherwise 2."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if len(b) - len(a) <= 1 and a[i + (len(a) == len(b)) :] == b[i + 1 :] else 2


def test_similar_names_match_all_pairs(spark):
    rng = random.Random(3)
    first = ["Anna", "anna ", "Ann", "Алёна", "алена", "Алина", None, "", "A𝔘", "A"]
    guests = [(i, rng.choice(first), rng.choice(["Petrova", "Petrov", "Petro", " petrova", "Ёж", "еж"]), None) for i in range(120)]
    bookings = [(i, rng.randrange(125), rng.choice([100, 101, 102, 103, 999]), D(2025, 1, 1), D(2025, 1, 2), 5, rng.choice([None, CANCELLED])) for i in range(260)]
    hotels = {room[0]: room[1] for room in ROOMS}
    seen = defaultdict(set)
    for b in bookings + bookings[:5]:
        if b[2] in hotels:
            seen[b[1]].add(hotels[b[2]])
    names = {g[0]: f"{g[1].strip(' ').lower()} {g[2].strip(' ').lower()}".replace("ё", "е") for g in guests if g[1] is not None}
    want = {
        (a, b, apart(names[a], names[b]), len(seen[a] & seen[b]))
        for a in names for b in names if a < b and seen[a] & seen[b] and apart(names[a], names[b]) < 2
    }
    got = similar_guest_names(make_db(spark, guests=guests, bookings=bookings + bookings[:5], rooms=ROOMS)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_a_booking_stored_twice_makes_no_repeat_guest(spark):
    twice = [(1, 10, 100, D(2025, 1, 1), D(2025, 1, 2), 5, CONFIRMED)] * 2
    again = [(n, 11, 100, D(2025, 1, n), D(2025, 1, n + 1), 5, CONFIRMED) for n in (2, 3)]
    assert [tuple(r) for r in analyses.repeat_guests_by_hotel(make_db(spark, rooms=ROOMS, bookings=twice + again)).collect()] == [(1, 2, 1, 50.0)]


@pytest.mark.parametrize("price, labels", [
    (1667, ["1665-1666", "1666-1666", "1666-1667", "1667-1668", "1668-1668"]), (2, ["1-1", "1-1", "1-2", "2-2", "2-2"]),
])
def test_labels_of_equal_prices_come_from_rounded_edges(spark, price, labels):
    facts = spark.createDataFrame([(price, CONFIRMED)] * 3, "room_price int, status string")
    edges = [round(price - price * 0.001 + k * price * 0.0004, 3 if price > 2 else 4) for k in range(6)]
    assert labels == [f"{int(a)}-{int(b)}" for a, b in zip(edges, edges[1:])]
    got = analyses.cancellations_by_price(spark, facts).orderBy("band").collect()
    assert [r.label for r in got] == [f"{label} руб." for label in labels]
