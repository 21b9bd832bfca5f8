"""Payments received, by place, kind of room and month."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Db = dict[str, DataFrame]

DIMENSIONS = {"city": "all_cities", "stars": "all_stars", "room_type": "all_room_types", "month": "all_months"}


def _spelled_alike(column: str) -> Column:
    return F.lower(F.trim(column))


def revenue_cube(db: Db) -> DataFrame:
    """Revenue for every combination of city, stars, room type and month, with all subtotals.

    A payment counts once for each known room of its booking. Where a row adds up all values of a
    dimension, that dimension is null and its flag (all_cities and so on) is true; otherwise null means
    unknown. Cities and room types that differ in case or outer spaces are one.

    Only the combinations of all four dimensions enter the sixteen groupings. A booking with a single
    entry is in one of them, so it can be added up too. One with several entries is counted
    once for each different row of a grouping that they belong to.
    """
    rooms = db["rooms"].join(db["hotels"].select("hotel_id", "city", "stars"), "hotel_id", "left").select(
        "room_id", _spelled_alike("city").alias("city"), "stars", _spelled_alike("room_type").alias("room_type")
    )
    paid = db["payments"].groupBy("booking_id", F.trunc("date", "month").alias("month")).agg(
        F.sum(F.col("amount").cast("bigint")).alias("amount"), F.count("*").alias("payments")
    )
    booked = db["bookings"].select("booking_id", "room_id").distinct()
    single = F.count("*").over(Window.partitionBy("booking_id")) == 1
    entries = paid.join(booked, "booking_id").withColumn("single", single).join(rooms, "room_id")

    cells = entries.groupBy(*DIMENSIONS).agg(
        F.sum("amount").alias("revenue"), F.sum("payments").alias("payments_count"), F.count_if("single").alias("bookings_count")
    )
    sums = [F.sum(column).alias(column) for column in ("revenue", "payments_count", "bookings_count")]
    flags = ((F.grouping(column) == 1).alias(flag) for column, flag in DIMENSIONS.items())
    added = cells.cube(*DIMENSIONS).agg(*flags, *sums)
    rows = [*DIMENSIONS.values(), *DIMENSIONS]
    none = F.lit(0).cast("bigint")
    counted = _rows_of_bookings(entries.where("NOT single")).groupBy(*rows).agg(F.count("*").alias("bookings_count"))
    counted = counted.select(*rows, none.alias("revenue"), none.alias("payments_count"), "bookings_count")
    return added.unionByName(counted).groupBy(*rows).agg(*sums)


def _rows_of_bookings(entries: DataFrame) -> DataFrame:
    """The rows of all groupings that each booking belongs to, once for each booking."""
    def rows(totals: tuple[bool, ...]) -> Column:
        def row(entry: Column) -> Column:
            flags = (F.lit(total).alias(flag) for total, flag in zip(totals, DIMENSIONS.values()))
            values = (F.when(F.lit(not total), entry[column]).alias(column) for total, column in zip(totals, DIMENSIONS))
            return F.struct(*flags, *values)

        return F.array_distinct(F.transform("entries", row))

    bookings = entries.groupBy("booking_id").agg(F.collect_list(F.struct(*DIMENSIONS)).alias("entries"))
    return bookings.select(F.inline(F.concat(*(rows(totals) for totals in product((False, True), repeat=len(DIMENSIONS))))))
