"""Loads, layouts and table generation."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from innkeep.operators import generate, integrity
from innkeep.schema import BOOKING_STATUSES, TABLES
from innkeep.sources import layout, loader
from innkeep.sources.tables import read_table, read_tables

from fixtures import make_db


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_csv_load_reads_doubled_quotes_and_null_markers(spark, tmp_path):
    services = tmp_path / "services.csv"
    services.write_text(
        'service_id,hotel_id,name,price\n1,2,"Завтрак ""шведский стол""",500\n2,2,"",0\n', encoding="utf-8"
    )
    rows = loader.load_csv(spark, "hotel_services", str(services)).collect()
    assert [r.name for r in rows] == ['Завтрак "шведский стол"', ""]

    history = tmp_path / "history.csv"
    history.write_text(
        "history_id,room_id,status,valid_from,valid_to\n1,3,свободен,2023-01-01,NULL\n", encoding="utf-8"
    )
    (row,) = loader.load_history_csv(spark, str(history)).collect()
    assert row.valid_to is None and row.valid_from == dt.date(2023, 1, 1)


def test_csv_load_fails_on_a_malformed_date(spark, tmp_path):
    bad = tmp_path / "payments.csv"
    bad.write_text("payment_id,booking_id,amount,date\n1,2,100,2023-13-45\n", encoding="utf-8")
    with pytest.raises((PySparkException, Py4JJavaError)):
        loader.load_csv(spark, "payments", str(bad)).collect()


def test_load_tables_counts_rows_and_replaces_on_rerun(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    location = str(tmp_path / "warehouse")
    first = dict(tuple(r) for r in loader.load_tables(spark, folder, "load_test", location=location).collect())
    second = dict(tuple(r) for r in loader.load_tables(spark, folder, "load_test", location=location).collect())
    assert first == second
    assert first == {n: read_table(spark, folder, n).count() for n in TABLES}


def test_load_tables_fails_whole_on_a_type_mismatch(spark, data_dir, tmp_path):
    folder = tmp_path / "input"
    folder.mkdir()
    for name in TABLES:
        table = pq.read_table(f"{data_dir}/sf0.001/{name}.parquet")
        if name == "rooms":
            table = table.set_column(3, "price", table.column("price").cast(pa.int64()))
        pq.write_table(table, folder / f"{name}.parquet")
    with pytest.raises(loader.SchemaMismatch):
        loader.load_tables(spark, str(folder), "load_bad", location=str(tmp_path / "warehouse"))
    assert not spark.catalog.tableExists("load_bad.hotels")


def test_clustered_copies_keep_every_row_and_filter_alike(spark, data_dir, tmp_path):
    bookings = read_table(spark, f"{data_dir}/sf0.01", "bookings")
    copy = layout.cluster_bookings_by_dates(spark, bookings, str(tmp_path / "bookings"))
    assert multiset(copy) == multiset(bookings)
    window = "check_in_date BETWEEN DATE'2024-03-01' AND DATE'2024-03-31'"
    assert multiset(copy.filter(window)) == multiset(bookings.filter(window))
    plan = copy.filter(window)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "check_in_date" in plan

    rooms = read_table(spark, f"{data_dir}/sf0.01", "rooms")
    rooms_copy = layout.cluster_rooms_by_type_price(spark, rooms, str(tmp_path / "rooms"))
    assert multiset(rooms_copy) == multiset(rooms)
    reviews = read_table(spark, f"{data_dir}/sf0.01", "reviews")
    reviews_copy = layout.cluster_reviews_by_hotel_rating(spark, reviews, str(tmp_path / "reviews"))
    assert multiset(reviews_copy) == multiset(reviews)


def test_generated_guests_are_valid_unique_and_partition_independent(spark):
    a = generate.generate_clients(spark, 501, count=200, seed=42)
    b = generate.generate_clients(spark, 501, count=200, seed=42).repartition(7)
    assert multiset(a) == multiset(b)
    rows = a.collect()
    assert sorted(r.client_id for r in rows) == list(range(501, 701))
    assert len({r.email for r in rows}) == 200
    db = make_db(spark, guests=[tuple(r) for r in rows])
    for check in (integrity.check_not_null, integrity.check_lengths, integrity.check_unique, integrity.check_primary_keys):
        assert check(db).count() == 0


def test_generated_bookings_obey_ranges_and_partitioning(spark, data_dir):
    db = read_tables(spark, f"{data_dir}/sf0.001", ["rooms", "guests"])
    guests = db["guests"].select("client_id").orderBy("client_id").limit(50)
    a = generate.generate_bookings(spark, db["rooms"], guests, 9000, count=401, today="2025-07-01", seed=42)
    b = generate.generate_bookings(
        spark, db["rooms"].repartition(5), guests.repartition(3), 9000, count=401, today="2025-07-01", seed=42
    )
    assert multiset(a) == multiset(b)
    rows = a.collect()
    today = dt.date(2025, 7, 1)
    room_ids = {r.room_id for r in db["rooms"].collect()}
    guest_ids = {r.client_id for r in guests.collect()}
    assert sorted(r.booking_id for r in rows) == list(range(9000, 9401))
    for r in rows:
        assert r.room_id in room_ids and r.client_id in guest_ids
        assert -365 <= (r.check_in_date - today).days <= 365
        assert 1 <= (r.check_out_date - r.check_in_date).days <= 21
        assert 1000 <= r.total_price <= 100_000
        assert r.status in BOOKING_STATUSES
    shares = Counter(r.status for r in rows)
    assert shares[BOOKING_STATUSES[0]] > shares[BOOKING_STATUSES[2]] > shares[BOOKING_STATUSES[1]]


def test_bucketed_load_joins_bookings_and_rooms_without_a_shuffle(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    loader.load_tables(spark, folder, "bucket_test", location=str(tmp_path / "wh"), buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # force a sort-merge join
    try:
        joined = spark.table("bucket_test.bookings").join(spark.table("bucket_test.rooms"), "room_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == read_table(spark, folder, "bookings").join(read_table(spark, folder, "rooms"), "room_id").count()


@pytest.mark.parametrize("name", ["hotels", "guests", "bookings", "hotel_services", "room_status_history"])
def test_csv_round_trip_is_exact(spark, data_dir, tmp_path, name):
    table = read_table(spark, f"{data_dir}/odd", name)
    path = str(tmp_path / name)
    loader.write_csv(table, path)
    back = loader.load_csv(spark, name, path)
    assert multiset(back) == multiset(table)


def test_a_part_file_of_another_type_leaves_every_table_as_it_was(spark, data_dir, tmp_path):
    source, folder, location = f"{data_dir}/sf0.001", tmp_path / "in", str(tmp_path / "warehouse")
    before = dict(tuple(r) for r in loader.load_tables(spark, source, "load_parts", location=location).collect())
    for name in loader.BUCKET_KEYS:
        spark.read.parquet(f"{source}/{name}.parquet").limit(3).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    wrong = spark.sql("SELECT 1L history_id, 1L room_id, 'x' status, 'never' valid_from, 'never' valid_to")
    wrong.coalesce(1).write.mode("append").parquet(f"{folder}/room_status_history.parquet")
    with pytest.raises(Exception):
        loader.load_tables(spark, str(folder), "load_parts", location=location).collect()
    assert {name: spark.table(f"load_parts.{name}").count() for name in before} == before
