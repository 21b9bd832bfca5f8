"""The two standing views: bookings with their guest, hotels with their rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions.numeric import round_fraction
from innkeep.functions.text import full_name
from innkeep.operators.reports import hotel_review_stats

Db = dict[str, DataFrame]


def booking_client_view(db: Db) -> DataFrame:
    """Every booking of a known guest with the guest's full name and email."""
    guests = db["guests"].select(
        "client_id", full_name().alias("client_name"), F.col("email").alias("client_email")
    )
    return db["bookings"].join(guests, "client_id").select(
        "booking_id",
        "client_name",
        "client_email",
        "check_in_date",
        "check_out_date",
        "total_price",
        "status",
    )


def hotel_rating_view(db: Db) -> DataFrame:
    """Every hotel with its mean rating to 1 place (NULL if unreviewed) and its review count."""
    return db["hotels"].join(hotel_review_stats(db), "hotel_id", "left").select(
        "hotel_id",
        F.col("name").alias("hotel_name"),
        "stars",
        round_fraction("rating_sum", "review_count", 1).alias("avg_rating"),
        F.coalesce(F.col("review_count"), F.lit(0)).cast("long").alias("review_count"),
    )


def register_views(spark, db: Db) -> None:
    """Publish both views as temporary views under their names."""
    booking_client_view(db).createOrReplaceTempView("booking_client_view")
    hotel_rating_view(db).createOrReplaceTempView("hotel_rating_view")
