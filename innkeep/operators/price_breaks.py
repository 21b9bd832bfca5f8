"""Months in which a hotel's price per night moved to a new level."""

from __future__ import annotations

from itertools import accumulate
from math import fsum, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from innkeep.functions.intervals import is_proper
from innkeep.operators.lookups import blocking

Db = dict[str, DataFrame]

PENALTY = 3.0


def price_breaks_by_hotel(db: Db) -> DataFrame:
    """One row for each hotel and period of one price level, numbered in order of time.

    A hotel's price in a month is what its stays that check in then cost for each night. The months are cut
    where that lowers the squared distance to the periods' mean prices by more than the cut costs:
    ``PENALTY`` times the logarithm of the number of months, times the usual variance from one
    month to the next. Stays are added up by hotel and month first, so one row holds the series
    of a hotel, which is as long as the calendar at most.
    """
    stays = db["bookings"].where(blocking() & is_proper("check_in_date", "check_out_date"))
    by_room = stays.groupBy("room_id", F.trunc("check_in_date", "month").alias("month")).agg(
        F.sum("total_price").alias("paid"), F.sum(F.date_diff("check_out_date", "check_in_date")).alias("nights")
    )
    months = by_room.join(db["rooms"].select("room_id", "hotel_id"), "room_id").groupBy("hotel_id", "month").agg(
        (F.sum("paid").cast("double") / F.sum("nights")).alias("price")
    )
    series = months.groupBy("hotel_id").agg(F.array_sort(F.collect_list(F.struct("month", "price"))).alias("series"))
    lengths = _period_lengths(F.transform("series", lambda month: month.price))
    periods = series.withColumn("lengths", lengths).select("hotel_id", "series", F.posexplode("lengths").alias("period", "n"), "lengths")
    start = F.aggregate(F.slice("lengths", F.lit(1), F.col("period")), F.lit(0), lambda total, n: total + n)
    own = periods.select("hotel_id", (F.col("period") + 1).alias("period"), "n", F.slice("series", start + 1, F.col("n")).alias("own"))
    total = F.aggregate("own", F.lit(0.0), lambda total, month: total + month.price)
    return own.select(
        "hotel_id", "period", F.get("own", F.lit(0))["month"].alias("first_month"), F.get("own", F.col("n") - 1)["month"].alias("last_month"),
        F.col("n").alias("months_count"), (total / F.col("n")).alias("price"),
    )


@F.arrow_udf(ArrayType(IntegerType()))
def _period_lengths(series: pa.Array) -> pa.Array:
    return pa.array((period_lengths(prices.as_py()) for prices in series), pa.list_(pa.int32()))


def period_lengths(prices: list[float]) -> list[int]:
    """The lengths of the periods that cost least; the fewest periods if several cuts cost the same."""
    n = len(prices)
    variance = fsum((a - b) ** 2 for a, b in zip(prices, prices[1:])) / (2 * max(1, n - 1))
    if variance == 0:
        return [n]
    mean = fsum(prices) / n
    sums = [0.0, *accumulate(p - mean for p in prices)]
    squares = [0.0, *accumulate((p - mean) ** 2 for p in prices)]
    best = [(0.0, 0, 0)]  # for the first months: least cost, number of periods, start of the last one
    for end in range(1, n + 1):
        best.append(min(
            (best[start][0] + (PENALTY * log(n) * variance if start else 0)
             + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start), best[start][1] + 1, start)
            for start in range(end)
        ))
    lengths, end = [], n
    while end:
        lengths.append(end - best[end][2])
        end = best[end][2]
    return lengths[::-1]
