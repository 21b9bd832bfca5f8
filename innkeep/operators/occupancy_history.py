"""A room status history worked out from bookings alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.intervals import is_proper, occupied_runs
from innkeep.schema import CANCELLED, FREE, OCCUPIED

Db = dict[str, DataFrame]


def rebuild_room_history(db: Db) -> DataFrame:
    """Periods of every room, free and occupied in turn, without gaps or overlaps.

    A room is occupied on the nights of its bookings that have a status and aren't cancelled. All
    rooms start on the first occupied day of any room; the last period is open. Ids are unique,
    and fixed once the result is written. Without an occupied day there are no periods.
    """
    rooms = db["rooms"].select("room_id").distinct()
    stays = db["bookings"].where((F.col("status") != CANCELLED) & is_proper("check_in_date", "check_out_date"))
    stays = stays.select("room_id", "check_in_date", "check_out_date").join(rooms, "room_id", "left_semi")
    runs = occupied_runs(stays, "room_id", "check_in_date", "check_out_date")
    # Each room also has a row without dates, which comes first and stands for the time before its first run.
    no_day = F.lit(None).cast("date")
    rows = runs.union(rooms.select("room_id", no_day, no_day))
    next_start = F.lead("check_in_date").over(Window.partitionBy("room_id").orderBy("check_in_date"))
    rows = rows.withColumn("next_start", next_start).withColumn("first_day", stays.agg(F.min("check_in_date")).scalar())

    def period(status: str, valid_from: Column, valid_to: Column) -> Column:
        return F.struct(F.lit(status).alias("status"), valid_from.alias("valid_from"), valid_to.alias("valid_to"))

    free = period(FREE, F.coalesce("check_out_date", "first_day"), F.col("next_start"))
    occupied = period(OCCUPIED, F.col("check_in_date"), F.col("check_out_date"))
    periods = rows.select("room_id", F.inline(F.array(occupied, free)))
    periods = periods.where("valid_from IS NOT NULL AND (valid_to IS NULL OR valid_from < valid_to)")
    return periods.select(F.monotonically_increasing_id().alias("history_id"), "room_id", "status", "valid_from", "valid_to")
