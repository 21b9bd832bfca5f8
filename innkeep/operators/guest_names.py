"""Guests who may be registered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Db = dict[str, DataFrame]


def similar_guest_names(db: Db) -> DataFrame:
    """Pairs of guests who have booked a hotel in common and whose full names differ in one character at
    most: client_id_a, client_id_b, typos (0 or 1) and shared_hotels.

    Case, outer spaces and the letter ё don't matter. Two names are one edit apart only if they share a key:
    the name itself or the name without one of its characters. Keys are compared over distinct names, so a
    common name is one row there, and its guests meet only within a hotel that they booked.
    """
    guests = db["guests"].where("first_name IS NOT NULL").select("client_id", F.concat_ws(" ", _plain("first_name"), _plain("last_name")).alias("name"))
    rooms = db["rooms"].select("room_id", "hotel_id")
    visits = db["bookings"].select("client_id", "room_id").distinct().join(rooms, "room_id").select("client_id", "hotel_id").distinct()
    visits = visits.join(guests, "client_id")
    names = visits.select("name").distinct()
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))
    ))
    keys = names.select("name", F.explode(F.array_distinct(F.array_append(shorter, F.col("name")))).alias("key"))
    typos = F.levenshtein("name", "other", 1)
    alike = keys.join(keys.withColumnRenamed("name", "other"), "key").where(F.col("name") != F.col("other")).select("name", "other").distinct()
    alike = alike.withColumn("typos", typos).where("typos = 1").union(names.select("name", F.col("name").alias("other"), F.lit(0)))
    one = visits.select(F.col("client_id").alias("client_id_a"), "hotel_id", "name").join(alike, "name")
    two = visits.select(F.col("client_id").alias("client_id_b"), "hotel_id", F.col("name").alias("other"))
    pairs = one.join(two, ["hotel_id", "other"]).where("client_id_a < client_id_b")
    return pairs.groupBy("client_id_a", "client_id_b", "typos").agg(F.count_distinct("hotel_id").alias("shared_hotels"))


def _plain(column: str) -> Column:
    return F.replace(F.lower(F.trim(column)), F.lit("ё"), F.lit("е"))
