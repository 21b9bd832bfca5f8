"""Random feeds with dense collisions, compared with the row-by-row models.

Each case is a small universe of a few rooms, booking ids, guests and emails; universes use
disjoint ids, so one Spark run checks hundreds of independent cases at once. All rows are
invented for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from innkeep.operators import changes, history
from innkeep.schema import BOOKING_CHANGES, GUEST_CHANGES

import models
from fixtures import frame

CONFIRMED, CANCELLED, COMPLETED = models.CONFIRMED, models.CANCELLED, models.COMPLETED
BASE = dt.date(2025, 1, 1)


def day(n: int) -> dt.date:
    return BASE + dt.timedelta(days=n)


def booking_universe(rng: random.Random, u: int, seq0: int):
    rooms = [u * 10 + k for k in range(2)]
    ids = [u * 100 + k for k in range(4)]
    guests = [u * 10 + k for k in range(2)]
    history_rows, bookings_rows, feed = [], [], []
    hid = u * 1000
    for r in rooms:
        if rng.random() < 0.8:
            for _ in range(rng.choice([1, 1, 2])):
                start = rng.randint(0, 20)
                end = None if rng.random() < 0.7 else start + rng.randint(-1, 5)
                history_rows.append((hid, r, rng.choice([models.OCCUPIED, "свободен", None]), day(start), day(end) if end is not None else None))
                hid += 1
    for b in ids[:2]:
        for _ in range(rng.choice([1, 1, 2])):
            ci = rng.randint(0, 30)
            bookings_rows.append((b, rng.choice(guests), rng.choice(rooms), day(ci), day(ci + 2), 100, CONFIRMED))
    seq = seq0
    for _ in range(rng.randint(5, 20)):
        seq += rng.randint(1, 3)
        ci = rng.randint(0, 30)
        co = ci + rng.choice([-1, 0, 1, 2, 5])
        op = rng.choice(["insert", "insert", "update", "update", "upsert"])
        status = rng.choice([CONFIRMED, CONFIRMED, CONFIRMED, CANCELLED, COMPLETED, None, "CONFIRMED"])
        room = rng.choice(rooms + [u * 10 + 9])  # the last one is unknown
        guest = rng.choice(guests + [u * 10 + 9])
        row = (rng.choice(ids), guest, room, day(ci), day(co), rng.choice([100, 100, 0]), status, op, seq, None)
        feed.append(row)
        if rng.random() < 0.1:
            feed.append(row)  # a replayed copy
    rng.shuffle(feed)  # arrival order is not seq order
    return history_rows, bookings_rows, feed, seq, rooms, guests


def test_random_booking_feeds_match_the_model(spark):
    rng = random.Random(7)
    history_rows, bookings_rows, feed, room_ids, guest_ids = [], [], [], [], []
    seq = 0
    for u in range(1, 301):
        h, b, f, seq, rooms, guests = booking_universe(rng, u, seq)
        history_rows += h
        bookings_rows += b
        feed += f
        room_ids += rooms
        guest_ids += guests
    db = {
        "room_status_history": frame(spark, "room_status_history", history_rows),
        "bookings": frame(spark, "bookings", bookings_rows),
        "rooms": frame(spark, "rooms", [(r, 1, None, 1, 1) for r in room_ids]),
        "guests": frame(spark, "guests", [(g, "a", "b", f"{g}@x.test") for g in guest_ids]),
    }
    changes_df = spark.createDataFrame(feed, BOOKING_CHANGES.schema)
    as_dicts = [dict(zip(BOOKING_CHANGES.columns, r)) for r in feed]

    decisions, bookings, new_history = changes.write_bookings(db, changes_df)
    want_decisions, want_bookings, want_history = models.write_bookings(
        [dict(zip(("booking_id",) + models.BOOKING_VALUES, r)) for r in bookings_rows],
        set(guest_ids),
        set(room_ids),
        [dict(zip(("history_id", "room_id", "status", "valid_from", "valid_to"), r)) for r in history_rows],
        as_dicts,
    )
    got = {r.seq: (r.booking_id, r.accepted, r.reason) for r in decisions.collect()}
    assert got == want_decisions
    assert Counter(tuple(r) for r in bookings.collect()) == Counter(
        tuple(d[c] for c in ("booking_id",) + models.BOOKING_VALUES) for d in want_bookings
    )
    hist_cols = ("history_id", "room_id", "status", "valid_from", "valid_to")
    assert Counter(tuple(r) for r in new_history.collect()) == Counter(tuple(d[c] for c in hist_cols) for d in want_history)

    only_history, rejected = history.update_room_history(db["room_status_history"], changes_df, db["rooms"])
    want_rows, want_rejected = models.update_room_history(
        [dict(zip(hist_cols, r)) for r in history_rows], as_dicts, set(room_ids)
    )
    assert Counter(tuple(r) for r in only_history.collect()) == Counter(tuple(d[c] for c in hist_cols) for d in want_rows)
    assert {r.seq: r.reason for r in rejected.collect()} == want_rejected


def test_random_guest_feeds_match_the_model(spark):
    rng = random.Random(11)
    stored, feed = [], []
    seq = 0
    for u in range(1, 301):
        ids = [u * 10 + k for k in range(4)]
        emails = [f"{u}.{k}@x.test" for k in range(3)] + [f"{u}.0@X.test"]
        for cid in ids[:2]:
            stored.append((cid, "a", "b", rng.choice(emails)))
        for _ in range(rng.randint(5, 15)):
            seq += rng.randint(1, 3)
            row = (
                rng.choice(ids),
                rng.choice(["n", "n", "n", None]),
                "m",
                rng.choice(emails + [None]),
                rng.choice(["insert", "update", "update", "INSERT"]),
                seq,
                None,
            )
            feed.append(row)
            if rng.random() < 0.1:
                feed.append(row)
    rng.shuffle(feed)
    db = {"guests": frame(spark, "guests", stored)}
    changes_df = spark.createDataFrame(feed, GUEST_CHANGES.schema)
    as_dicts = [dict(zip(GUEST_CHANGES.columns, r)) for r in feed]
    guest_dicts = [dict(zip(("client_id", "first_name", "last_name", "email"), r)) for r in stored]

    decisions = changes.guest_decisions(db, changes_df)
    want, want_guests = models.apply_guest_changes(guest_dicts, as_dicts)
    assert {r.seq: (r.accepted, r.reason) for r in decisions.collect()} == want
    got_guests = Counter(tuple(r) for r in changes.apply_guest_decisions(db, decisions).collect())
    assert got_guests == Counter(tuple(g.values()) for g in want_guests.values())

    added, guests = changes.add_clients(db, changes_df)
    want_added, want_rows = models.add_clients(guest_dicts, as_dicts)
    assert {r.seq: r.accepted for r in added.collect()} == want_added
    assert Counter(tuple(r) for r in guests.collect()) == Counter(tuple(g.values()) for g in want_rows)
