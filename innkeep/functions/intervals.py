"""Interval joins on night grids.

Stays are half-open day ranges [start, end). Two stays of one room overlap when each starts
before the other ends. Joining on the room alone would compare every pair of stays of a room,
which is quadratic in a busy room. Instead each proper stay is expanded to its nights and the
join key becomes (room, night): a proper pair overlaps exactly when they share a night, and
the work is linear in nights.

A stay whose end is not after its start (a "degenerate" stay) has no nights but can still meet
the overlap test: it overlaps a proper stay exactly when the proper stay covers the degenerate
one's start day and also starts before the degenerate one's end. Two degenerate stays never
overlap. Those cases are joined on (room, start day) separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_proper(start: str, end: str) -> Column:
    return F.col(end) > F.col(start)


def with_nights(df: DataFrame, start: str, end: str, night: str = "night") -> DataFrame:
    """One row per night of each proper stay (degenerate stays yield no rows)."""
    return df.filter(is_proper(start, end)).withColumn(
        night, F.explode(F.sequence(F.col(start), F.date_sub(F.col(end), 1)))
    )


def with_months(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row per calendar month of each proper stay: ``month`` (its first day) and ``nights``, those in it."""
    first, last = F.trunc(start, "month"), F.trunc(F.date_sub(end, 1), "month")
    months = df.filter(is_proper(start, end)).withColumn("month", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))))
    nights = F.datediff(F.least(end, F.add_months("month", 1)), F.greatest(start, "month"))
    return months.withColumn("nights", nights.cast("long"))


def occupied_runs(stays: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """(key, start, end) of each unbroken run of occupied days: overlapping and back-to-back proper
    stays of a ``key`` are one. Nights are never listed, and at most one row for each day enters the
    ordered pass over a key."""
    longest = stays.filter(is_proper(start, end)).groupBy(key, start).agg(F.max(end).alias(end))
    in_order = Window.partitionBy(key).orderBy(start)
    so_far = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    swept = longest.select(key, start, so_far.alias("_before"), F.max(end).over(Window.partitionBy(key)).alias("_last"))
    begun = swept.filter(F.col("_before").isNull() | (F.col("_before") < F.col(start)))
    return begun.select(key, start, F.coalesce(F.lead("_before").over(in_order), "_last").alias(end))


def overlapping_ids(
    requests: DataFrame,
    blockers: DataFrame,
    key: str,
    rid: str,
    start: str = "check_in_date",
    end: str = "check_out_date",
) -> DataFrame:
    """Distinct ``rid`` values of ``requests`` that overlap at least one ``blockers`` row with
    the same ``key``. Blockers are pre-aggregated per (key, night) before the join, so hot
    rooms and repeated rows do not multiply the join."""
    req = requests.select(rid, key, F.col(start).alias("r_start"), F.col(end).alias("r_end"))
    blk = blockers.select(key, F.col(start).alias("b_start"), F.col(end).alias("b_end"))

    occupied = (
        with_nights(blk, "b_start", "b_end")
        .groupBy(key, "night")
        .agg(F.min("b_start").alias("first_start"))
    )
    degenerate_blockers = (
        blk.filter(~is_proper("b_start", "b_end"))
        .groupBy(key, F.col("b_start").alias("night"))
        .agg(F.max("b_end").alias("last_end"))
    )
    req_nights = with_nights(req, "r_start", "r_end")

    proper_hits = req_nights.join(occupied, [key, "night"], "left_semi").select(rid)
    proper_vs_degenerate = (
        req_nights.join(degenerate_blockers, [key, "night"])
        .filter(F.col("r_start") < F.col("last_end"))
        .select(rid)
    )
    degenerate_vs_proper = (
        req.filter(~is_proper("r_start", "r_end"))
        .join(occupied, (req[key] == occupied[key]) & (F.col("r_start") == occupied["night"]))
        .filter(F.col("first_start") < F.col("r_end"))
        .select(rid)
    )
    return proper_hits.unionByName(proper_vs_degenerate).unionByName(degenerate_vs_proper).distinct()
