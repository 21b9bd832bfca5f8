"""The set-based change operators equal the row-by-row models on the stored feeds, including
the small copy of the tables with NULLs, repeated rows and repeated keys."""

from collections import Counter

import pytest

from innkeep.operators import changes, history
from innkeep.sources.tables import read_table, read_tables

import models

FOLDERS = ["sf0.001", "odd"]


def rows(df):
    return [r.asDict() for r in df.collect()]


def as_tuples(dicts, columns):
    return Counter(tuple(d[c] for c in columns) for d in dicts)


HISTORY = ["history_id", "room_id", "status", "valid_from", "valid_to"]
BOOKINGS = ["booking_id", "client_id", "room_id", "check_in_date", "check_out_date", "total_price", "status"]
GUESTS = ["client_id", "first_name", "last_name", "email"]


@pytest.fixture(scope="module", params=FOLDERS)
def db(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    tables = read_tables(spark, folder)
    tables["booking_changes"] = read_table(spark, folder, "booking_changes")
    tables["guest_changes"] = read_table(spark, folder, "guest_changes")
    return tables


def test_update_room_history(db):
    new_history, rejected = history.update_room_history(
        db["room_status_history"], db["booking_changes"], db["rooms"]
    )
    room_ids = {r["room_id"] for r in rows(db["rooms"])}
    want_rows, want_rejected = models.update_room_history(
        rows(db["room_status_history"]), rows(db["booking_changes"]), room_ids
    )
    assert as_tuples(rows(new_history), HISTORY) == as_tuples(want_rows, HISTORY)
    assert {r["seq"]: r["reason"] for r in rows(rejected)} == want_rejected


def test_write_bookings(db):
    decisions, bookings, new_history = changes.write_bookings(db, db["booking_changes"])
    want_decisions, want_bookings, want_history = models.write_bookings(
        rows(db["bookings"]),
        {r["client_id"] for r in rows(db["guests"])},
        {r["room_id"] for r in rows(db["rooms"])},
        rows(db["room_status_history"]),
        rows(db["booking_changes"]),
    )
    got = {r["seq"]: (r["booking_id"], r["accepted"], r["reason"]) for r in rows(decisions)}
    assert got == want_decisions
    assert as_tuples(rows(bookings), BOOKINGS) == as_tuples(want_bookings, BOOKINGS)
    assert as_tuples(rows(new_history), HISTORY) == as_tuples(want_history, HISTORY)


def test_add_clients(db):
    decisions, guests = changes.add_clients(db, db["guest_changes"])
    want_decisions, want_guests = models.add_clients(rows(db["guests"]), rows(db["guest_changes"]))
    assert {r["seq"]: r["accepted"] for r in rows(decisions)} == want_decisions
    assert as_tuples(rows(guests), GUESTS) == as_tuples(want_guests, GUESTS)


def test_guest_changes(db):
    decisions = changes.guest_decisions(db, db["guest_changes"])
    guests = changes.apply_guest_decisions(db, decisions)
    want_decisions, want_guests = models.apply_guest_changes(rows(db["guests"]), rows(db["guest_changes"]))
    got = {r["seq"]: (r["accepted"], r["reason"]) for r in rows(decisions)}
    assert got == want_decisions
    assert as_tuples(rows(guests), GUESTS) == as_tuples(want_guests.values(), GUESTS)
