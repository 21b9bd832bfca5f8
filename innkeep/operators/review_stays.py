"""Which stay a review is about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.intervals import is_proper
from innkeep.operators.lookups import blocking

Db = dict[str, DataFrame]

PLACE = ["client_id", "hotel_id"]


def match_reviews_to_stays(db: Db) -> DataFrame:
    """One row for each review: the guest's last stay in the hotel that had begun by then, and the days from
    its end to the review, negative for a review during the stay. Both are null without such a stay.

    The stays of a guest in a hotel are reduced to the last one of each day and of each month. A review
    looks at the days of its own month, and takes the last of the months before if none fits. So
    neither a guest nor a hotel with very many stays makes one large group.
    """
    rooms = db["rooms"].select("room_id", "hotel_id")
    stays = db["bookings"].where(blocking() & is_proper("check_in_date", "check_out_date")).join(rooms, "room_id")
    stay = F.struct("check_in_date", "check_out_date", "booking_id")
    days = stays.groupBy(*PLACE, "check_in_date").agg(F.max(stay).alias("stay"))
    days = days.select(*PLACE, F.trunc("check_in_date", "month").alias("month"), "stay")
    dated = db["reviews"].where("date IS NOT NULL").select("review_id", *PLACE, "date", F.trunc("date", "month").alias("month"))
    asked = dated.select(*PLACE, "month").distinct().withColumn("stay", F.lit(None).cast(days.schema["stay"].dataType))
    months = days.join(asked.select(PLACE).distinct(), PLACE, "left_semi").union(asked).groupBy(*PLACE, "month").agg(F.max("stay").alias("stay"))
    earlier = Window.partitionBy(PLACE).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(*PLACE, "month", F.max("stay").over(earlier).alias("before"))
    same_month = dated.join(days, [*PLACE, "month"]).where(F.col("stay.check_in_date") <= F.col("date"))
    same_month = same_month.groupBy("review_id").agg(F.max("stay").alias("stay"))
    found = dated.join(months, [*PLACE, "month"]).join(same_month, "review_id", "left").select("review_id", F.coalesce("stay", "before").alias("stay"))
    return db["reviews"].join(found, "review_id", "left").select(
        "review_id", "hotel_id", "rating", "stay.booking_id", F.date_diff("date", "stay.check_out_date").alias("days_after")
    )
