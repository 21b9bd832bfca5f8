"""Availability and booking lookups: point checks, range searches and conflict detection.

Two notions of "busy" exist. The free-rooms report counts any booking covering the day,
check-out day included. Availability counts only *blocking* bookings (status present and not
cancelled) over the half-open stay, so a stay ending on the requested check-in day is no
conflict.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.intervals import is_proper, overlapping_ids, with_nights
from innkeep.schema import CANCELLED, INSERT

Db = dict[str, DataFrame]


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def blocking(status: str = "status") -> Column:
    """A booking blocks its room when its status is present and is not exactly cancelled."""
    return F.col(status).isNotNull() & (F.col(status) != F.lit(CANCELLED))


def is_room_available(db: Db, requests: DataFrame, request_id: str = "seq") -> DataFrame:
    """For each request (request_id, room_id, check_in_date, check_out_date), whether no
    blocking booking of its room overlaps the half-open stay. Unknown rooms are available;
    the request range is not validated."""
    # Only bookings that end after the earliest request starts and start before the latest
    # request ends can overlap any request; the bound is two scalar aggregates of the requests.
    span = requests.agg(F.struct(F.min("check_in_date").alias("lo"), F.max("check_out_date").alias("hi"))).scalar()
    blockers = (
        db["bookings"]
        .filter(blocking())
        .filter((F.col("check_out_date") > span["lo"]) & (F.col("check_in_date") < span["hi"]))
        .select("room_id", "check_in_date", "check_out_date")
    )
    hits = overlapping_ids(requests, blockers, key="room_id", rid=request_id).withColumn(
        "_hit", F.lit(True)
    )
    return requests.join(hits, request_id, "left").select(
        *requests.columns, F.col("_hit").isNull().alias("available")
    )


def feed_requests(booking_changes: DataFrame) -> DataFrame:
    """Availability requests from the booking feed: inserts, one per distinct seq."""
    return (
        booking_changes.filter(F.col("op") == F.lit(INSERT))
        .select("seq", "room_id", "check_in_date", "check_out_date")
        .dropDuplicates(["seq"])
    )


def count_client_bookings(db: Db, ids: DataFrame | None = None) -> DataFrame:
    """Bookings of any status per requested client_id (default: every guest); 0 when none."""
    ids = ids if ids is not None else db["guests"].select("client_id")
    counts = db["bookings"].groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    return ids.join(counts, "client_id", "left").select(
        *ids.columns, F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("booking_count")
    )


def search_available_rooms(
    db: Db,
    check_in: str | dt.date = "2025-08-01",
    check_out: str | dt.date = "2025-08-08",
    guests: int = 2,
) -> DataFrame:
    """Rooms of known hotels with capacity for ``guests`` and no blocking booking overlapping
    [check_in, check_out). The range test is a plain filter that reaches the Parquet scan."""
    start, end = F.lit(_as_date(check_in)), F.lit(_as_date(check_out))
    conflicts = db["bookings"].filter(
        blocking() & (F.col("check_in_date") < end) & (F.col("check_out_date") > start)
    )
    hotels = db["hotels"].select("hotel_id", F.col("name").alias("hotel_name"), "city")
    return (
        db["rooms"]
        .filter(F.col("capacity") >= guests)
        .join(conflicts.select("room_id"), "room_id", "left_anti")
        .join(hotels, "hotel_id")
        .select("room_id", "hotel_id", "hotel_name", "city", "room_type", "price")
        .orderBy("price", "room_id")
    )


def bookings_in_period(
    db: Db, start: str | dt.date = "2025-07-01", end: str | dt.date = "2025-07-31"
) -> DataFrame:
    """Bookings of any status with a night inside [start, end], both days inclusive."""
    lo, hi = F.lit(_as_date(start)), F.lit(_as_date(end))
    return db["bookings"].filter((F.col("check_in_date") <= hi) & (F.col("check_out_date") > lo))


def double_bookings(db: Db) -> DataFrame:
    """Pairs of blocking bookings (booking_id_a < booking_id_b) whose stays overlap in one room,
    with the largest number of shared nights over their stored rows.

    Every overlapping pair has a member that starts inside the other one's stay (the later one,
    or both when they start together), so the join matches each proper stay's nights against
    the start days of proper stays of the same room. Degenerate rows (no nights) are matched
    by their start day against the nights of proper stays.
    """
    rows = (
        db["bookings"]
        .filter(blocking())
        .select("booking_id", "room_id", "check_in_date", "check_out_date")
        .distinct()
    )
    proper = rows.filter(is_proper("check_in_date", "check_out_date"))
    degenerate = rows.filter(~is_proper("check_in_date", "check_out_date"))
    covering = with_nights(proper, "check_in_date", "check_out_date").select(
        F.col("booking_id").alias("a_id"),
        "room_id",
        "night",
        F.col("check_in_date").alias("a_in"),
        F.col("check_out_date").alias("a_out"),
    )
    starting = proper.select(
        F.col("booking_id").alias("b_id"),
        "room_id",
        F.col("check_in_date").alias("night"),
        F.col("check_in_date").alias("b_in"),
        F.col("check_out_date").alias("b_out"),
    )
    proper_pairs = covering.join(starting, ["room_id", "night"])
    degenerate_pairs = covering.join(
        degenerate.select(
            F.col("booking_id").alias("b_id"),
            "room_id",
            F.col("check_in_date").alias("night"),
            F.col("check_in_date").alias("b_in"),
            F.col("check_out_date").alias("b_out"),
        ),
        ["room_id", "night"],
    ).filter(F.col("a_in") < F.col("b_out"))
    pairs = proper_pairs.unionByName(degenerate_pairs).filter(F.col("a_id") != F.col("b_id"))
    return pairs.groupBy(
        F.least("a_id", "b_id").alias("booking_id_a"),
        F.greatest("a_id", "b_id").alias("booking_id_b"),
        "room_id",
    ).agg(
        F.max(F.datediff(F.least("a_out", "b_out"), F.greatest("a_in", "b_in"))).alias("overlap_nights")
    )
