"""Streams give the batch result whatever the micro-batch sizes, after a stop and restart, and
after a micro-batch is replayed."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fixtures import make_db
from innkeep.operators import changes, history, integrity
from innkeep.operators.analyses import daily_occupancy, monthly_seasonality
from innkeep.schema import ALL_TABLES, CONFIRMED, INSERT
from innkeep.sources.tables import read_table, read_tables
from innkeep.streaming import jobs as streams
from innkeep.streaming.feeds import read_all_epochs


def split_feed(source: str, folder: str, parts: int, first: int | None = None) -> None:
    """Copies the feed as ``parts`` files in arrival order (only the first ``first`` files)."""
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts if first is None else first):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i:04d}.parquet")


def multiset(df, columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def replay_last_batch(checkpoint: str) -> None:
    """Forget that the last micro-batch was committed, so a restart runs it again."""
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def db(spark, folder):
    return read_tables(spark, folder)


def test_booking_guard_in_small_batches_with_restart_and_replay(spark, folder, tmp_path):
    feed = str(tmp_path / "feed")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    split_feed(f"{folder}/booking_changes.parquet", feed, parts=6, first=3)
    streams.stream_booking_guard(spark, feed, out, ck, max_files_per_trigger=1)
    split_feed(f"{folder}/booking_changes.parquet", feed, parts=6)
    replay_last_batch(ck)
    got = streams.stream_booking_guard(spark, feed, out, ck, max_files_per_trigger=2)

    batch = read_table(spark, folder, "booking_changes").dropDuplicates(["seq"])
    flagged = {r["seq"] for r in integrity.guard_booking_dates(batch).collect()}
    want = Counter((r["seq"], r["booking_id"], r["seq"] not in flagged) for r in batch.collect())
    assert multiset(got, ["seq", "booking_id", "accepted"]) == want
    accepted_rows = streams.read_all_epochs(spark, f"{out}/accepted")
    assert accepted_rows.count() == accepted_rows.dropDuplicates(["seq"]).count()


def test_monthly_seasonality_counts_each_seq_once(spark, folder, tmp_path):
    feed = str(tmp_path / "feed")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    split_feed(f"{folder}/booking_changes.parquet", feed, parts=4, first=2)
    streams.stream_monthly_seasonality(spark, feed, out, ck, max_files_per_trigger=1)
    split_feed(f"{folder}/booking_changes.parquet", feed, parts=4)
    replay_last_batch(ck)
    got = streams.stream_monthly_seasonality(spark, feed, out, ck, max_files_per_trigger=1)

    inserts = (
        read_table(spark, folder, "booking_changes")
        .filter("op = 'insert'")
        .dropDuplicates(["seq"])
    )
    want = monthly_seasonality(inserts)
    assert multiset(got, ["month", "bookings_count"]) == multiset(want, ["month", "bookings_count"])


def test_room_history_stream_equals_batch(spark, folder, db, tmp_path):
    feed = str(tmp_path / "feed")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    split_feed(f"{folder}/booking_changes.parquet", feed, parts=5, first=2)
    streams.stream_room_history(spark, db, feed, out, ck, max_files_per_trigger=1)
    split_feed(f"{folder}/booking_changes.parquet", feed, parts=5)
    replay_last_batch(ck)
    got = streams.stream_room_history(spark, db, feed, out, ck, max_files_per_trigger=2)

    want, _ = history.update_room_history(
        db["room_status_history"], read_table(spark, folder, "booking_changes"), db["rooms"]
    )
    cols = ["history_id", "room_id", "status", "valid_from", "valid_to"]
    assert multiset(got, cols) == multiset(want, cols)


def test_client_guard_stream_equals_batch(spark, folder, db, tmp_path):
    feed = str(tmp_path / "feed")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    split_feed(f"{folder}/guest_changes.parquet", feed, parts=4, first=1)
    streams.stream_client_guard(spark, db, feed, out, ck, max_files_per_trigger=1)
    split_feed(f"{folder}/guest_changes.parquet", feed, parts=4)
    got = streams.stream_client_guard(spark, db, feed, out, ck, max_files_per_trigger=1)

    want = changes.guest_decisions(db, read_table(spark, folder, "guest_changes"))
    cols = ["seq", "client_id", "accepted"]
    assert multiset(got, cols) == multiset(want, cols)
    guest_cols = ["client_id", "first_name", "last_name", "email"]
    assert multiset(streams.current_guests(spark, db, out), guest_cols) == multiset(
        changes.apply_guest_decisions(db, want), guest_cols
    )


def test_write_bookings_stream_equals_batch(spark, folder, db, tmp_path):
    feed = str(tmp_path / "feed")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    split_feed(f"{folder}/booking_changes.parquet", feed, parts=3)
    got = streams.stream_write_bookings(spark, db, feed, out, ck, max_files_per_trigger=1)

    want, bookings, new_history = changes.write_bookings(db, read_table(spark, folder, "booking_changes"))
    cols = ["seq", "booking_id", "accepted", "reason"]
    assert multiset(got, cols) == multiset(want, cols)
    booking_cols = ["booking_id", "client_id", "room_id", "check_in_date", "check_out_date", "total_price", "status"]
    assert multiset(streams.current_bookings(spark, db, out), booking_cols) == multiset(bookings, booking_cols)
    history_cols = ["history_id", "room_id", "status", "valid_from", "valid_to"]
    assert multiset(streams.current_history(spark, db, out), history_cols) == multiset(new_history, history_cols)


@pytest.mark.parametrize("order", ["as it arrives", "shuffled"])
def test_occupancy_stream_equals_batch(spark, folder, db, tmp_path, monkeypatch, order):
    monkeypatch.setattr(streams, "COMPACT_EVERY", 2)
    source = f"{folder}/booking_changes.parquet"
    if order == "shuffled":  # most changes then come late, and undo what was decided before them
        source = str(tmp_path / "shuffled.parquet")
        rows = pq.read_table(f"{folder}/booking_changes.parquet")
        pq.write_table(rows.take(random.Random(5).sample(range(rows.num_rows), rows.num_rows)), source)
    feed, out, ck = (str(tmp_path / name) for name in ("feed", "out", "ck"))
    split_feed(source, feed, parts=4, first=2)
    streams.stream_hotel_occupancy(spark, db, feed, out, ck, max_files_per_trigger=1)
    split_feed(source, feed, parts=4)
    replay_last_batch(ck)
    got = streams.stream_hotel_occupancy(spark, db, feed, out, ck, max_files_per_trigger=1)

    _, bookings, _ = changes.write_bookings(db, read_table(spark, folder, "booking_changes"))
    cols = ["hotel_id", "night", "occupied_rooms", "rooms_total", "occupancy"]
    want = multiset(daily_occupancy({"bookings": bookings, "rooms": db["rooms"]}), cols)
    assert multiset(got, cols) == want != multiset(daily_occupancy(db), cols)


def test_a_long_stay_takes_two_rows_of_the_kept_occupancy(spark, tmp_path):
    """The rows are made up."""
    first, last = dt.date(2025, 1, 1), dt.date(2026, 1, 1)
    db = make_db(spark, hotels=[(1, "A", 5, "Omsk", "a@h.test")], rooms=[(10, 1, None, 100, 1)], guests=[(7, "x", "y", "x@g.test")])
    change = {"seq": 1, "op": INSERT, "booking_id": 5, "client_id": 7, "room_id": 10, "check_in_date": first, "check_out_date": last,
              "total_price": 100, "status": CONFIRMED, "changed_at": dt.datetime(2025, 1, 1)}
    schema = ALL_TABLES["booking_changes"].schema
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    spark.createDataFrame([tuple(change[c] for c in schema.names)], schema).write.parquet(feed)
    got = streams.stream_hotel_occupancy(spark, db, feed, out, str(tmp_path / "ck"))
    assert sorted(r.night for r in got.collect()) == [first + dt.timedelta(n) for n in range(365)]
    kept = read_all_epochs(spark, f"{out}/stays").select("room_id", "night", "change")
    assert sorted(map(tuple, kept.collect())) == [(10, first, 1), (10, last, -1)]


def test_a_batch_decides_only_what_it_is_linked_with(spark):
    rows = [(1, 10, 100), (2, 10, 101), (3, 11, 101), (4, 12, 102), (5, 13, 103), (6, 14, 103)]
    log = streams.by_booking_and_room(spark.createDataFrame(rows, "seq bigint, booking_id bigint, room_id bigint"))
    assert {r.seq for r in streams.linked_changes(log, log.where("seq = 1")).collect()} == {1, 2, 3}
    assert {r.seq for r in streams.linked_changes(log, log.where("seq IN (4, 6)")).collect()} == {4, 5, 6}


def test_compacted_log_gives_the_same_history(spark, folder, db, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "COMPACT_EVERY", 2)
    feed = str(tmp_path / "feed")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    split_feed(f"{folder}/booking_changes.parquet", feed, parts=5)
    got = streams.stream_room_history(spark, db, feed, out, ck, max_files_per_trigger=1)
    assert os.path.isdir(f"{out}/log_compacted")
    want, _ = history.update_room_history(
        db["room_status_history"], read_table(spark, folder, "booking_changes"), db["rooms"]
    )
    cols = ["history_id", "room_id", "status", "valid_from", "valid_to"]
    assert multiset(got, cols) == multiset(want, cols)
