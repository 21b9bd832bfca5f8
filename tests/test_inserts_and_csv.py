"""Inserts into an empty database, and loads of all tables from CSV. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import make_db
from innkeep.operators import inserts, integrity
from innkeep.plans import runs
from innkeep.schema import TABLES
from innkeep.sources import loader
from innkeep.sources.tables import read_table


def written(db, path):
    for name, df in db.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_refused_rows_name_the_first_reason(spark, tmp_path):
    day = dt.date(2025, 1, 1)
    db = make_db(
        spark,
        hotels=[
            (1, "A", 5, "Omsk", "a@h.test"),
            (1, "A", 5, "Omsk", "a@h.test"),  # a repeated row: its email is taken
            (2, "B", 9, "Omsk", "b@h.test"),  # value
            (3, "C", 9, None, "c@h.test"),  # null comes before value
            (4, "D" * 201, 9, "Omsk", "d@h.test"),  # length comes before value
            (5, "E", None, "Omsk", "b@h.test"),  # a refused row takes no email
            (6, "F", 1, "Omsk", "a@h.test"),  # email
            (None, "G", 1, "Omsk", "g@h.test"),
        ],
        rooms=[(10, 1, None, 100, 1), (10, 1, None, 200, 1), (11, 2, None, 100, 1), (12, 9, None, 100, 1)],
        room_status_history=[(1, 10, "free", day, None), (2, 11, None, day, None), (3, 10, None, day, None)],
    )
    refused = runs.append_rows_run(spark, written(db, tmp_path / "in"), str(tmp_path / "out"))
    assert refused.columns == ["table_name", "row_key", "reason"]
    assert sorted(map(str, map(tuple, refused.collect()))) == sorted(map(str, [
        ("hotels", 1, "email"), ("hotels", 2, "value"), ("hotels", 3, "null"), ("hotels", 4, "length"),
        ("hotels", 6, "email"), ("hotels", None, "null"),
        ("rooms", 10, "key"), ("rooms", 11, "parent"), ("rooms", 12, "parent"),
        ("room_status_history", 1, "enum"), ("room_status_history", 2, "parent"),
    ]))
    assert {r.hotel_id for r in spark.read.parquet(str(tmp_path / "out" / "hotels")).collect()} == {1, 5}


def test_only_missing_parents_and_repeated_keys_are_looked_up(spark, tmp_path):
    rooms = [(10, 1, None, 100, 1), (10, 1, None, 200, 1), (11, 2, None, 100, 1), (11, 1, None, 100, 1), (12, 1, None, 100, 1)]
    db = make_db(spark, hotels=[(1, "A", 5, "Omsk", "a@h.test")], rooms=rooms)
    out = str(tmp_path / "out")
    refused = runs.append_rows_run(spark, written(db, tmp_path / "in"), out)
    assert sorted(map(tuple, refused.collect())) == [("rooms", 10, "key"), ("rooms", 11, "parent")]
    assert [r.hotel_id for r in spark.read.parquet(f"{out}/missing/rooms/hotel_id").collect()] == [2]
    assert [r.room_id for r in spark.read.parquet(f"{out}/repeated/rooms").collect()] == [10]
    assert sorted(r.room_id for r in spark.read.parquet(f"{out}/rooms").collect()) == [10, 11, 12]


def test_keys_and_emails_go_to_rows_in_order(spark):
    """Compared with taking one row after the other."""
    pairs = [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "c"), (3, "b"), (4, "c"), (5, "a"), (5, "d"), (5, "d")]
    rows = spark.createDataFrame([(k, "x", "y", e) for k, e in pairs], TABLES["guests"].schema)
    accepted, refused = inserts.settle("guests", rows.withColumn("reason", F.lit(None).cast("string")))
    keys, emails, want = set(), {}, []
    for key, email in sorted(pairs):
        if email in emails or key in keys:
            want.append((key, "email" if email in emails else "key"))
        else:
            keys.add(key)
            emails[email] = key
    assert {r.email: r.client_id for r in accepted.collect()} == emails
    assert sorted(map(tuple, refused.collect())) == sorted(want)


def test_accepted_rows_keep_every_rule(spark, data_dir, tmp_path):
    refused = runs.append_rows_run(spark, f"{data_dir}/odd", str(tmp_path))
    accepted = {name: spark.read.parquet(str(tmp_path / name)) for name in TABLES}
    assert integrity.all_violations(accepted).isEmpty()
    given = sum(read_table(spark, f"{data_dir}/odd", name).count() for name in TABLES)
    assert sum(df.count() for df in accepted.values()) + refused.count() == given


def test_csv_load_counts_what_arrived(spark, tmp_path):
    text = ['say "NULL", or\nnot ', "", "NULL", "\\N"]
    db = make_db(
        spark,
        hotel_services=[(i, 1, name, 5) for i, name in enumerate(text)] + [(9, None, None, -12)],
        room_status_history=[(1, 1, None, dt.date(2025, 1, 1), None)],
    )
    for name, df in db.items():
        loader.write_csv(df, str(tmp_path / "csv" / name), null_marker="NULL" if name == "room_status_history" else "")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in loader.load_csv_tables(spark, str(tmp_path / "csv"), str(tmp_path / "out")).collect()}
    assert len(got) == sum(len(t.columns) for t in TABLES.values())
    assert got["hotel_services", "name"] == (5, 1, sum(map(len, text)))
    assert got["hotel_services", "price"] == (5, 0, 7)
    assert got["room_status_history", "valid_to"] == (1, 1, 0)
    assert got["room_status_history", "valid_from"] == (1, 0, 10)
    assert got["hotels", "name"] == (0, 0, 0)
    names = {r.name for r in spark.read.parquet(str(tmp_path / "out" / "hotel_services")).collect()}
    assert names == {*text, None}


@pytest.mark.parametrize("line", ["7,1,Spa", "7,1,Spa,5,6", "7,1,Spa,cheap"])
def test_a_malformed_csv_line_replaces_no_table(spark, tmp_path, line):
    for name, df in make_db(spark).items():
        loader.write_csv(df, str(tmp_path / "csv" / name), null_marker="")
    loader.load_csv_tables(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    (tmp_path / "csv" / "hotel_services" / "bad.csv").write_text(f"service_id,hotel_id,name,price\n{line}\n")
    with pytest.raises(Exception):
        loader.load_csv_tables(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out" / "hotel_services")).count() == 0
