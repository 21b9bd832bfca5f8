"""Multi-step runs that write tables: the booking and guest write paths, the history update,
deletes, the data-quality audit, the analysis charts, table generation, loads and layouts.

Each run takes the input folder and an output folder, writes its tables there as Parquet
(replacing what a previous run with the same output wrote) and returns its summary read back
from what it wrote. Intermediate results that feed several outputs are written once and read
back, which also cuts the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators import analyses, changes, guests, history, inserts, integrity
from innkeep.operators.anonymise import anonymised
from innkeep.operators.booking_history import booking_history
from innkeep.operators.generate import generate_bookings, generate_clients, next_id
from innkeep.operators.occupancy_history import rebuild_room_history
from innkeep.operators.room_moves import resolve_double_bookings, with_new_rooms
from innkeep.schema import CONFIRMED, INSERT, TABLES
from innkeep.sources import layout, loader
from innkeep.sources.tables import read_table, read_tables

Db = dict[str, DataFrame]


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_bookings_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Applies the booking feed: writes bookings/, room_status_history/ and rejected/ under
    ``out`` and returns the decision per seq. Tables change only by accepted changes."""
    db = read_tables(spark, folder, ["bookings", "guests", "rooms", "room_status_history"])
    feed = read_table(spark, folder, "booking_changes")
    decisions, bookings, new_history = changes.write_bookings(db, feed)
    decided = _write(decisions, f"{out}/decisions")
    _write(bookings, f"{out}/bookings")
    _write(new_history, f"{out}/room_status_history")
    _write(decided.filter(~F.col("accepted")), f"{out}/rejected")
    return decided


def booking_history_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Every version of every booking under the booking feed; writes and returns booking_history/."""
    db = read_tables(spark, folder, ["bookings", "guests", "rooms", "room_status_history"])
    feed = read_table(spark, folder, "booking_changes")
    return _write(booking_history(db["bookings"], changes.booking_decisions(db, feed), feed), f"{out}/booking_history")


def cancel_bookings_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Cancels the bookings the feed's updates cancel; writes and returns bookings/."""
    db = read_tables(spark, folder, ["bookings"])
    ids = changes.cancellation_ids(read_table(spark, folder, "booking_changes"))
    return _write(changes.cancel_bookings(db, ids), f"{out}/bookings")


def add_clients_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Inserts the feed's new guests; writes guests/ and rejected/, returns decisions."""
    db = read_tables(spark, folder, ["guests"])
    decisions, guests = changes.add_clients(db, read_table(spark, folder, "guest_changes"))
    decided = _write(decisions, f"{out}/decisions")
    _write(guests, f"{out}/guests")
    _write(decided.filter(~F.col("accepted")), f"{out}/rejected")
    return decided


def update_room_history_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Replays the feed's confirmed changes on the history; writes room_status_history/ and
    rejected/, returns the new history."""
    db = read_tables(spark, folder, ["room_status_history", "rooms"])
    new_history, rejected = history.update_room_history(
        db["room_status_history"], read_table(spark, folder, "booking_changes"), db["rooms"]
    )
    _write(rejected, f"{out}/rejected")
    return _write(new_history, f"{out}/room_status_history")


def rebuild_room_history_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Works the room history out from bookings; writes and returns room_status_history/."""
    return _write(rebuild_room_history(read_tables(spark, folder, ["rooms", "bookings"])), f"{out}/room_status_history")


def resolve_double_bookings_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Moves clashing stays to free rooms: writes bookings/ with the new rooms, moves/, and without_room/ with
    the stays that found none. Returns the moves."""
    db = read_tables(spark, folder, ["bookings", "rooms"])
    moves = _write(resolve_double_bookings(db), f"{out}/moves")
    _write(with_new_rooms(db["bookings"], moves), f"{out}/bookings")
    _write(moves.where("new_room_id IS NULL").drop("new_room_id"), f"{out}/without_room")
    return moves


def merge_duplicate_guests_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Keeps one guest of each email: writes guests/ without the others, bookings/ and reviews/
    with the kept ids, and dropped/. Returns the dropped guests with how many rows they handed over."""
    db = read_tables(spark, folder, ["guests", "bookings", "reviews"])
    dropped = _write(guests.moved_rows(db, guests.duplicate_guests(db["guests"])), f"{out}/dropped")
    _write(db["guests"].join(dropped, "client_id", "left_anti").select(db["guests"].columns), f"{out}/guests")
    for name in ("bookings", "reviews"):
        _write(guests.with_kept_guests(db[name], dropped.select("client_id", "kept_client_id")), f"{out}/{name}")
    return dropped


def anonymise_guests_run(spark: SparkSession, folder: str, out: str, key: str) -> DataFrame:
    """Copies guests and their change feed without real names and emails: writes guests/ and
    guest_changes/, rows in their order, and returns the stand-ins of both."""
    copies = {name: _write(anonymised(read_table(spark, folder, name), key), f"{out}/{name}") for name in ("guests", "guest_changes")}
    columns = ["first_name", "last_name", "email"]
    stored = copies["guests"].select(F.lit("guests").alias("table_name"), "client_id", F.lit(None).cast("bigint").alias("seq"), *columns)
    return stored.union(copies["guest_changes"].select(F.lit("guest_changes"), "client_id", "seq", *columns))


def append_rows_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Inserts the rows of the eight tables into an empty database, parents first: writes the
    accepted rows of each table, and refused/. Returns the refused rows with a reason."""
    accepted: Db = {}
    for name in TABLES:
        rows = read_table(spark, folder, name)
        missing = inserts.missing_parents(name, rows, accepted)
        missing = {column: _write(values, f"{out}/missing/{name}/{column}") for column, values in missing.items()}
        marked = _write(inserts.with_reason(name, rows, missing), f"{out}/judged/{name}")
        repeated = None if TABLES[name].unique else _write(inserts.repeated_keys(name, marked), f"{out}/repeated/{name}")
        rows, refused = inserts.settle(name, marked, repeated)
        accepted[name] = _write(rows, f"{out}/{name}")
        _write(refused.select(F.lit(name).alias("table_name"), "row_key", "reason"), f"{out}/refused/part={name}")
    return spark.read.parquet(f"{out}/refused").drop("part")


def cascade_delete_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Deletes every hotel without a star rating, with its dependants unless bookings block
    it; writes the six affected tables without the removed rows and returns what was removed."""
    names = ["hotels", "rooms", "bookings", "reviews", "hotel_services", "room_status_history"]
    db = read_tables(spark, folder, names)
    keys = db["hotels"].filter(F.col("stars").isNull()).select("hotel_id")
    gone = _write(changes.cascade_delete(db, "hotels", keys)[0], f"{out}/removed")
    for name in names:
        removed = gone.where(F.col("table_name") == name).select(F.col("row_key").alias(TABLES[name].key))
        _write(db[name].join(removed, TABLES[name].key, "left_anti"), f"{out}/{name}")
    return gone


def data_quality_audit_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Checks the eight tables against every rule; writes violations/ and, per table, one pass
    split into tables/<table>/state=clean/ and tables/<table>/state=quarantine/. Returns the
    violations."""
    db = {name: loader.read_validated(spark, folder, name) for name in TABLES}
    violations = _write(integrity.all_violations(db), f"{out}/violations")
    for name in TABLES:
        marked = integrity.mark_quarantined(db, violations, name)
        marked.write.mode("overwrite").partitionBy("state").parquet(f"{out}/tables/{name}")
    return violations


def hypothesis_charts_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """The analysis run: builds booking and review facts once, writes the three chart tables
    (rating by stars, cancellation by price band, bookings by month) and returns them as one
    table (chart, label, n, value)."""
    db = read_tables(spark, folder, ["bookings", "rooms", "hotels", "reviews"])
    used = analyses.booking_facts(db).select("room_price", "status", "check_in_date")
    facts = _write(used, f"{out}/booking_facts")
    reviews = _write(analyses.review_facts(db), f"{out}/review_facts")
    ratings = _write(analyses.rating_distribution(reviews), f"{out}/rating_by_stars")
    bands = _write(analyses.cancellations_by_price(spark, facts), f"{out}/cancel_by_price")
    months = _write(analyses.monthly_seasonality(facts), f"{out}/bookings_by_month")
    return reduce(
        DataFrame.unionByName,
        [
            ratings.select(
                F.lit("rating_by_stars").alias("chart"),
                F.col("stars").cast("string").alias("label"),
                F.col("n").cast("long").alias("n"),
                F.col("median").cast("double").alias("value"),
            ),
            bands.select(
                F.lit("cancel_by_price").alias("chart"),
                F.col("label"),
                F.col("bookings_count").cast("long").alias("n"),
                F.col("cancellation_pct").cast("double").alias("value"),
            ),
            months.select(
                F.lit("bookings_by_month").alias("chart"),
                F.col("month").cast("string").alias("label"),
                F.col("bookings_count").cast("long").alias("n"),
                F.lit(None).cast("double").alias("value"),
            ),
        ],
    )


def generate_clients_run(spark: SparkSession, folder: str, count: int = 200, seed: int = 42) -> DataFrame:
    """Synthetic guests numbered after the largest stored client_id."""
    return generate_clients(spark, next_id(read_table(spark, folder, "guests"), "client_id"), count=count, seed=seed)


def generate_bookings_run(
    spark: SparkSession,
    folder: str,
    count: int = 401,
    today: str = "2025-07-01",
    seed: int = 42,
    guest_count: int = 200,
) -> DataFrame:
    """Synthetic bookings numbered after the largest stored booking_id, over the stored rooms
    and the ``guest_count`` most recently added guests (largest client_ids)."""
    db = read_tables(spark, folder, ["rooms", "guests", "bookings"])
    recent = db["guests"].select("client_id").orderBy(F.col("client_id").desc()).limit(guest_count)
    return generate_bookings(
        spark, db["rooms"], recent, next_id(db["bookings"], "booking_id"), count=count, today=today, seed=seed
    )


def generate_data_run(
    spark: SparkSession,
    folder: str,
    out: str,
    clients: int = 200,
    bookings: int = 401,
    today: str = "2025-07-01",
    seed: int = 42,
) -> DataFrame:
    """The generation run. Appends synthetic guests (kept whatever happens next), then passes
    synthetic bookings through the booking write path as one unit: if any is rejected, no
    booking and no history row is written and the rejections are written to rejected/.
    Returns rows added per table."""
    db = read_tables(spark, folder, ["guests", "rooms", "bookings", "room_status_history"])
    new_guests = generate_clients(spark, next_id(db["guests"], "client_id"), count=clients, seed=seed)
    all_guests = _write(db["guests"].unionByName(new_guests), f"{out}/guests")
    db = {**db, "guests": all_guests}
    recent = all_guests.select("client_id").orderBy(F.col("client_id").desc()).limit(clients)
    generated = generate_bookings(
        spark, db["rooms"], recent, next_id(db["bookings"], "booking_id"), count=bookings, today=today, seed=seed
    )
    feed = generated.select("*", F.lit(INSERT).alias("op"), F.col("booking_id").alias("seq"))
    decisions = _write(changes.booking_decisions(db, feed), f"{out}/decisions")
    rejected = decisions.filter(~F.col("accepted"))
    if rejected.isEmpty():
        new_bookings, new_history = changes.apply_booking_decisions(db, decisions)
        _write(new_bookings, f"{out}/bookings")
        _write(new_history, f"{out}/room_status_history")
        added_bookings = decisions.agg(F.count(F.lit(1))).scalar()
        added_history = decisions.filter(F.col("status") == F.lit(CONFIRMED)).agg(F.count(F.lit(1))).scalar()
    else:
        _write(rejected.select("seq", "booking_id", "reason"), f"{out}/rejected")
        added_bookings = F.lit(0).cast("long")
        added_history = F.lit(0).cast("long")
    summary = spark.range(1).select(
        F.lit("guests").alias("table_name"), new_guests.agg(F.count(F.lit(1))).scalar().alias("rows_added")
    )
    return summary.unionByName(
        spark.range(1).select(F.lit("bookings").alias("table_name"), added_bookings.cast("long").alias("rows_added"))
    ).unionByName(
        spark.range(1).select(
            F.lit("room_status_history").alias("table_name"), added_history.cast("long").alias("rows_added")
        )
    )


def load_tables_run(
    spark: SparkSession, folder: str, out: str, database: str = "innkeep", buckets: int | None = 16
) -> DataFrame:
    """Loads the eight tables into managed tables of ``database`` stored under ``out``,
    bucketed on their join keys (``buckets`` per table; size it to the cluster)."""
    return loader.load_tables(spark, folder, database=database, location=f"{out}/{database}.db", buckets=buckets)


def cluster_bookings_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    return layout.cluster_bookings_by_dates(spark, read_table(spark, folder, "bookings"), f"{out}/bookings")


def cluster_reviews_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    return layout.cluster_reviews_by_hotel_rating(spark, read_table(spark, folder, "reviews"), f"{out}/reviews")


def cluster_rooms_run(spark: SparkSession, folder: str, out: str) -> DataFrame:
    return layout.cluster_rooms_by_type_price(spark, read_table(spark, folder, "rooms"), f"{out}/rooms")
