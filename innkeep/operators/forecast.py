"""Forecasts of hotel demand from size and season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.schema import CANCELLED

Db = dict[str, DataFrame]

YEARS = 2  # how far back a forecast looks
PRIOR_STAYS = 10  # stays at the average rate that are added to each hotel's own


def forecast_hotel_demand(db: Db, tested: str = "2025-07-01", coming: str = "2026-07-01") -> DataFrame:
    """Stays per hotel and month for a test year, with what really came, and for the coming year.

    A hotel's stays per room, drawn towards the average where it has few, are spread over the
    year as the stays of all hotels are. The forecast of a year knows only check-ins before it.
    """
    booked = db["bookings"].where(F.col("status") != CANCELLED)
    booked = booked.groupBy("room_id", F.trunc("check_in_date", "month").alias("month")).agg(F.count("*").alias("n"))
    stays = booked.join(db["rooms"].select("room_id", "hotel_id"), "room_id").groupBy("hotel_id", "month").agg(F.sum("n").alias("n"))
    sizes = db["rooms"].where("hotel_id IS NOT NULL").groupBy("hotel_id").agg(F.count("*").alias("rooms"))
    actual = stays.select("hotel_id", "month", F.col("n").alias("actual"))
    test_year = _year(stays, sizes, tested).join(actual, ["hotel_id", "month"], "left").withColumn("actual", F.coalesce("actual", F.lit(0)))
    next_year = _year(stays, sizes, coming).withColumn("actual", F.lit(None).cast("long"))
    return test_year.unionByName(next_year).select("hotel_id", "month", "actual", "forecast")


def _year(stays: DataFrame, sizes: DataFrame, start: str) -> DataFrame:
    first = F.lit(start).cast("date")
    known = stays.where((F.col("month") < first) & (F.col("month") >= F.add_months(first, -12 * YEARS)))
    total = known.agg(F.sum("n")).scalar()
    season = known.groupBy(F.month("month").alias("of_year")).agg(F.sum("n").alias("n")).select("of_year", (F.col("n") / total).alias("share"))
    own = known.groupBy("hotel_id").agg(F.sum("n").alias("own"))
    per_room = total / (YEARS * sizes.agg(F.sum("rooms")).scalar())  # stays of a room in a year
    rate = (F.coalesce("own", F.lit(0)) + PRIOR_STAYS) / (YEARS * F.col("rooms") + PRIOR_STAYS / per_room)
    months = F.sequence(first, F.add_months(first, 11), F.expr("INTERVAL 1 MONTH"))
    yearly = sizes.join(own, "hotel_id", "left").select("hotel_id", (F.col("rooms") * rate).alias("stays"), F.explode(months).alias("month"))
    return yearly.withColumn("of_year", F.month("month")).join(season, "of_year", "left").select(
        "hotel_id", "month", F.coalesce(F.col("stays") * F.col("share"), F.lit(0.0)).alias("forecast")
    )
