"""What guests are worth, and guests stored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.schema import CANCELLED

Db = dict[str, DataFrame]


def guest_lifetime_value(db: Db) -> DataFrame:
    """What each guest has paid by calendar month since the month of the first stay.

    The first stay is the earliest check-in that has a status and isn't cancelled; guests without
    one are left out. A payment counts once for each guest who holds its booking. Earlier and
    undated payments count in month 0, which every guest has; later months need a payment.
    """
    bookings = db["bookings"]
    first = bookings.where(F.col("status") != CANCELLED).groupBy("client_id").agg(F.min("check_in_date").alias("first_stay"))
    first = first.where("first_stay IS NOT NULL").join(db["guests"], "client_id", "left_semi")
    per_booking = db["payments"].groupBy("booking_id", F.trunc("date", "month").alias("month")).agg(F.sum("amount").alias("paid"))
    owned = bookings.select("booking_id", "client_id").distinct()
    per_guest = owned.join(per_booking, "booking_id").groupBy("client_id", "month").agg(F.sum("paid").alias("paid"))
    passed = F.months_between("month", F.trunc("first_stay", "month")).cast("int")
    paid = first.join(per_guest, "client_id").select(
        "client_id", "first_stay", F.greatest(F.lit(0), passed).alias("month_no"), "paid"
    )
    start = first.select("client_id", "first_stay", F.lit(0).alias("month_no"), F.lit(0).cast("long").alias("paid"))
    months = start.unionByName(paid).groupBy("client_id", "first_stay", "month_no").agg(F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"))
    so_far = Window.partitionBy("client_id").orderBy("month_no")  # one row per month, so never long
    return months.withColumn("paid_to_date", F.sum("paid").over(so_far))


def duplicate_guests(guests: DataFrame) -> DataFrame:
    """(client_id, kept_client_id) for each guest whose email a guest with a lower id has.

    Case and outer spaces of emails don't matter; missing and blank emails match nothing."""
    named = guests.select("client_id", F.lower(F.trim("email")).alias("email")).where("email != ''")
    kept = named.groupBy("email").agg(F.min("client_id").alias("kept_client_id"), F.max("client_id").alias("last"))
    repeated = kept.where("kept_client_id < last").drop("last")
    pairs = named.join(repeated, "email").where("client_id != kept_client_id")
    return pairs.groupBy("client_id").agg(F.min("kept_client_id").alias("kept_client_id"))


def with_kept_guests(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """``rows`` with the client_id of every dropped guest replaced by the kept one."""
    kept = F.coalesce("kept_client_id", "client_id").alias("client_id")
    return rows.join(duplicates, "client_id", "left").select(*(kept if c == "client_id" else c for c in rows.columns))


def moved_rows(db: Db, duplicates: DataFrame) -> DataFrame:
    """``duplicates`` with the number of bookings and reviews that change hands."""
    out = duplicates
    for table in ("bookings", "reviews"):
        counts = db[table].groupBy("client_id").agg(F.count("*").alias("n"))
        out = out.join(counts, "client_id", "left").withColumn(f"{table}_moved", F.coalesce("n", F.lit(0))).drop("n")
    return out
