"""Every state that a booking has been in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.operators.changes import BOOKING_COLUMNS

VALUES = [c for c in BOOKING_COLUMNS if c != "booking_id"]


def booking_history(bookings: DataFrame, decisions: DataFrame, changes: DataFrame) -> DataFrame:
    """Type 2 history of ``bookings`` under the accepted ``decisions`` of the write path on ``changes``.

    Version 1 is the stored row, or the insert of a new booking; each accepted update makes the next, in order
    of seq. A version holds from the time of its change (null for stored rows) to that of the next
    (null for the current one). Equal stored rows are one; different ones under one booking_id are
    all version 1, and end together.
    """
    times = changes.select("seq", "changed_at").dropDuplicates(["seq"])
    in_order = Window.partitionBy("booking_id").orderBy("seq")
    accepted = decisions.where("accepted").select("seq", *BOOKING_COLUMNS).join(times, "seq").select(
        *BOOKING_COLUMNS, "seq", F.row_number().over(in_order).alias("n"), F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(in_order).alias("valid_to"),
    )
    stored = bookings.select("booking_id").distinct().withColumn("stored", F.lit(1))
    later = accepted.join(stored, "booking_id", "left").withColumn("version", F.col("n") + F.coalesce("stored", F.lit(0)))
    ends = accepted.where("n = 1").select("booking_id", F.col("valid_from").alias("valid_to"))
    # Equal rows share their booking_id, so one shuffle serves both the comparison and the join.
    first = bookings.select(BOOKING_COLUMNS).repartition("booking_id").distinct().join(ends, "booking_id", "left").select(
        *BOOKING_COLUMNS, F.lit(None).cast("bigint").alias("seq"), F.lit(1).alias("version"),
        F.lit(None).cast("timestamp").alias("valid_from"), "valid_to",
    )
    columns = ["booking_id", "version", *VALUES, "seq", "valid_from", "valid_to"]
    return first.select(columns).union(later.select(columns))
