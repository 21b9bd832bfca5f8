"""The standard management reports over bookings, payments, reviews and services.

Every report takes the database as a name → DataFrame map and returns a lazy DataFrame.
Reports per hotel or guest group by the id and show the name, so namesakes stay separate rows.
A booking reaches its hotel through its room. Counting reports aggregate bookings per room
first (a map-side combine that also absorbs hot rooms), so only one row per room crosses the
shuffle into the room and hotel joins. Joins are left to adaptive execution, which broadcasts
a side only when its measured size is below the threshold; the dimension tables grow with the
data, so nothing is broadcast unconditionally.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.numeric import greater_fraction, mean, round_fraction
from innkeep.functions.text import contains_ignore_case, full_name
from innkeep.schema import CANCELLED

Db = dict[str, DataFrame]


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def bookings_per_hotel(db: Db) -> DataFrame:
    """Per hotel_id with at least one booking (through an existing room): booking count,
    cancelled count and total nights. Repeated booking rows count each time."""
    per_room = db["bookings"].groupBy("room_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("status") == F.lit(CANCELLED)).alias("cancelled"),
        F.sum(F.datediff("check_out_date", "check_in_date").cast("long")).alias("nights"),
    )
    return (
        per_room.join(db["rooms"].select("room_id", "hotel_id"), "room_id")
        .groupBy("hotel_id")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.sum("cancelled").alias("cancelled"),
            F.sum("nights").alias("nights"),
        )
    )


def _hotel_names(db: Db) -> DataFrame:
    return db["hotels"].select("hotel_id", F.col("name").alias("hotel_name"))


def top_hotels(db: Db, n: int = 5) -> DataFrame:
    """The n hotels with the most bookings of any status; ties go to the lower hotel_id."""
    counts = bookings_per_hotel(db).join(_hotel_names(db), "hotel_id")
    return (
        counts.orderBy(F.col("bookings").desc(), F.col("hotel_id").asc())
        .limit(n)
        .select("hotel_name", F.col("bookings").alias("bookings_count"))
    )


def top_spenders(db: Db, factor: int = 3) -> DataFrame:
    """Guests whose payments total strictly more than factor × the mean single payment.

    The mean is over every payments row. The comparison cross-multiplies integers, so a total
    exactly at the threshold is excluded without floating-point error.
    """
    payments = db["payments"]
    overall = payments.agg(F.struct(F.sum("amount").alias("s"), F.count(F.lit(1)).alias("c"))).scalar()
    total_amount, payment_count = overall["s"], overall["c"]
    per_booking = payments.groupBy("booking_id").agg(F.sum("amount").alias("paid"))
    per_client = (
        per_booking.join(db["bookings"].select("booking_id", "client_id"), "booking_id")
        .groupBy("client_id")
        .agg(F.sum("paid").alias("total_spent"))
    )
    above = per_client.filter(
        greater_fraction(F.col("total_spent"), F.lit(1), F.lit(factor) * total_amount, payment_count)
    )
    return (
        above.join(db["guests"].select("client_id", "first_name", "last_name"), "client_id")
        .orderBy(F.col("total_spent").desc(), F.col("client_id"))
        .select("first_name", "last_name", F.col("total_spent").cast("long"))
    )


def free_rooms(db: Db, on: str | dt.date = "2023-07-15") -> DataFrame:
    """Rooms with no booking of any status covering ``on``, check-in and check-out day included."""
    day = F.lit(_as_date(on))
    busy = db["bookings"].filter((F.col("check_in_date") <= day) & (F.col("check_out_date") >= day))
    return (
        db["rooms"]
        .join(busy.select("room_id"), "room_id", "left_anti")
        .join(_hotel_names(db), "hotel_id")
        .orderBy("price", "room_id")
        .select("room_id", "hotel_name", "room_type", "price")
    )


def hotel_review_stats(db: Db) -> DataFrame:
    """Per reviewed hotel_id: sum and count of ratings."""
    return db["reviews"].groupBy("hotel_id").agg(
        F.sum("rating").cast("long").alias("rating_sum"), F.count(F.lit(1)).alias("review_count")
    )


def rank_hotels_by_stars(db: Db) -> DataFrame:
    """Every hotel ranked within its star class by unrounded mean rating, descending, with
    unreviewed hotels first; ties share a rank and leave a gap.

    The class window runs over distinct (stars, mean) values with their hotel counts rather
    than over hotels, so ties collapse before the per-class sort.
    """
    hotels = db["hotels"].join(hotel_review_stats(db), "hotel_id", "left")
    hotels = hotels.withColumn("mean", mean("rating_sum", "review_count"))
    values = hotels.groupBy("stars", "mean").agg(F.count(F.lit(1)).alias("hotels"))
    before = Window.partitionBy("stars").orderBy(F.col("mean").desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = values.select(
        F.col("stars").alias("r_stars"),
        F.col("mean").alias("r_mean"),
        (F.coalesce(F.sum("hotels").over(before), F.lit(0)) + 1).cast("long").alias("rank_in_category"),
    )
    joined = hotels.join(
        ranks,
        F.col("stars").eqNullSafe(F.col("r_stars")) & F.col("mean").eqNullSafe(F.col("r_mean")),
    )
    return joined.select(
        F.col("name").alias("hotel_name"),
        "stars",
        round_fraction("rating_sum", "review_count", 2).alias("avg_rating"),
        "rank_in_category",
        "hotel_id",
    ).orderBy(
        F.col("stars").asc_nulls_last(),
        F.col("avg_rating").desc_nulls_first(),
        F.col("rank_in_category"),
        F.col("hotel_id"),
    ).drop("hotel_id")


def peak_months(db: Db, n: int = 3) -> DataFrame:
    """The n busiest check-in year-months with the mean total price to 2 places."""
    months = db["bookings"].groupBy(F.date_format("check_in_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings_count"), F.sum("total_price").cast("long").alias("price_sum")
    )
    return (
        months.orderBy(F.col("bookings_count").desc(), F.col("month"))
        .limit(n)
        .select(
            "month",
            "bookings_count",
            round_fraction("price_sum", "bookings_count", 2).alias("avg_booking_price"),
        )
    )


def cancellation_rates(db: Db) -> DataFrame:
    """Percentage of cancelled bookings per booked hotel, to 2 places, descending."""
    per_hotel = bookings_per_hotel(db).join(_hotel_names(db), "hotel_id")
    return per_hotel.select(
        "hotel_name",
        F.col("cancelled").cast("long").alias("cancelled_bookings"),
        F.col("bookings").cast("long").alias("total_bookings"),
        round_fraction(F.col("cancelled") * 100, "bookings", 2).alias("cancellation_rate"),
        "hotel_id",
    ).orderBy(F.col("cancellation_rate").desc(), "hotel_id").drop("hotel_id")


def luxury_bookings(db: Db, term: str = "люкс") -> DataFrame:
    """Every booking of a room whose lower-cased type contains ``term``; longest stay first."""
    # Matching rooms meet their hotels first, so the bookings cross a single join on room_id.
    rooms = db["rooms"].filter(F.lower("room_type").contains(term.lower()))
    rooms = rooms.select("room_id", "hotel_id", "room_type").join(_hotel_names(db), "hotel_id")
    stays = db["bookings"].join(rooms, "room_id")
    return (
        stays.join(db["guests"].select("client_id", "first_name", "last_name"), "client_id")
        .select(
            full_name().alias("client_name"),
            "room_type",
            "hotel_name",
            F.datediff("check_out_date", "check_in_date").alias("duration_days"),
            "total_price",
            "booking_id",
        )
        .orderBy(F.col("duration_days").desc(), "booking_id")
        .drop("booking_id")
    )


def average_stay(db: Db) -> DataFrame:
    """Mean nights to 2 places and booking count per booked hotel; mean descending."""
    per_hotel = bookings_per_hotel(db).join(_hotel_names(db), "hotel_id")
    return per_hotel.select(
        "hotel_name",
        round_fraction("nights", "bookings", 2).alias("avg_booking_period"),
        F.col("bookings").cast("long").alias("total_bookings"),
        "hotel_id",
    ).orderBy(F.col("avg_booking_period").desc(), "hotel_id").drop("hotel_id")


def service_price_ratio(db: Db) -> DataFrame:
    """Hotels with rooms and services whose mean service price is positive: both means and
    their ratio to 2 places, descending. Each side is aggregated per hotel before the join, so
    the rooms × services fan-out is never built."""
    services = db["hotel_services"].groupBy("hotel_id").agg(
        F.sum("price").cast("long").alias("s_sum"), F.count(F.lit(1)).alias("s_n")
    )
    rooms = db["rooms"].groupBy("hotel_id").agg(
        F.sum("price").cast("long").alias("r_sum"), F.count(F.lit(1)).alias("r_n")
    )
    wide = "decimal(38,0)"
    joined = services.filter(F.col("s_sum") > 0).join(rooms, "hotel_id").join(_hotel_names(db), "hotel_id")
    return joined.select(
        "hotel_name",
        mean("s_sum", "s_n").alias("avg_service_price"),
        mean("r_sum", "r_n").alias("avg_room_price"),
        round_fraction(
            F.col("s_sum").cast(wide) * F.col("r_n").cast(wide),
            F.col("s_n").cast(wide) * F.col("r_sum").cast(wide),
            2,
        ).alias("service_to_room_price_ratio"),
        "hotel_id",
    ).orderBy(F.col("service_to_room_price_ratio").desc(), "hotel_id").drop("hotel_id")


def spa_clients(db: Db, term: str = "spa") -> DataFrame:
    """One row per booking × matching service of the booking's hotel, duplicates kept;
    sorted by last name in binary order."""
    services = db["hotel_services"].filter(contains_ignore_case("name", term))
    # Rooms meet their hotel's matching services and name first (dimension-sized pairs), so
    # the bookings cross a single join on room_id before the guests join.
    offers = (
        db["rooms"]
        .select("room_id", "hotel_id")
        .join(services.select("hotel_id", F.col("name").alias("service_available")), "hotel_id")
        .join(_hotel_names(db), "hotel_id")
    )
    pairs = db["bookings"].select("client_id", "room_id").join(offers, "room_id")
    # Tie-breakers after the last name let the range-partitioned sort split a name held by
    # very many rows; the order by last name is unchanged.
    return (
        pairs.join(db["guests"].select("client_id", "first_name", "last_name"), "client_id")
        .orderBy("last_name", "client_id", "hotel_id", "service_available")
        .select(full_name().alias("client_name"), "hotel_name", "service_available")
    )


def above_average_hotels(db: Db) -> DataFrame:
    """Hotels whose exact mean rating exceeds the mean of all reviews; 2 places, descending."""
    reviews = db["reviews"]
    overall = reviews.agg(F.struct(F.sum("rating").cast("long").alias("s"), F.count(F.lit(1)).alias("c"))).scalar()
    stats = hotel_review_stats(db).filter(
        greater_fraction(F.col("rating_sum"), F.col("review_count"), overall["s"], overall["c"])
    )
    return (
        stats.join(_hotel_names(db), "hotel_id")
        .select(
            "hotel_name",
            round_fraction("rating_sum", "review_count", 2).alias("avg_rating"),
            "hotel_id",
        )
        .orderBy(F.col("avg_rating").desc(), "hotel_id")
        .drop("hotel_id")
    )
