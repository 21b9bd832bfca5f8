"""Room status history (Type 2): lookups and the write-trigger's update rule.

A history row covers [valid_from, valid_to); a NULL valid_to marks a current row.

When a confirmed booking change arrives, the trigger closes every current row of its room at
the change's check-in and adds a closed "occupied" row for the stay, numbered max + 1. Closing
a row at or before its own valid_from breaks the interval rule, so such a change fails. The
trigger never opens a new free row, so after its first accepted change a room has no current
row and every later valid change for it is accepted.

That makes the row-by-row rule set-based: per room, let V be the latest valid_from among its
current rows. The *closer* is the first acting change, by seq, with check-in after V. Acting
changes before the closer fail; the closer and all later ones succeed; a room without current
rows accepts every acting change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.sequence import number_rows
from innkeep.schema import CONFIRMED, OCCUPIED


def current_room_status(history: DataFrame) -> DataFrame:
    """Per room with a current row: the current row with the latest valid_from (ties to the
    highest history_id) and the number of current rows."""
    current = history.filter(F.col("valid_to").isNull())
    latest = F.max(F.struct("valid_from", "history_id", "status")).alias("_latest")
    return current.groupBy("room_id").agg(latest, F.count(F.lit(1)).alias("open_rows")).select(
        "room_id",
        F.col("_latest.history_id").alias("history_id"),
        F.col("_latest.status").alias("status"),
        F.col("_latest.valid_from").alias("valid_from"),
        "open_rows",
    )


def room_status_as_of(history: DataFrame, day: str | dt.date = "2025-06-15") -> DataFrame:
    """Per room, the row covering ``day`` (valid_from <= day < valid_to, open-ended when NULL)
    with the latest valid_from, ties to the highest history_id."""
    d = F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(day))
    covering = history.filter((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))
    latest = F.max(F.struct("valid_from", "history_id", "status", "valid_to")).alias("_latest")
    return covering.groupBy("room_id").agg(latest).select(
        F.col("_latest.history_id").alias("history_id"),
        "room_id",
        F.col("_latest.status").alias("status"),
        F.col("_latest.valid_from").alias("valid_from"),
        F.col("_latest.valid_to").alias("valid_to"),
    )


def latest_open_start(history: DataFrame) -> DataFrame:
    """Per room with current rows: the latest valid_from among them (``latest_open``)."""
    return (
        history.filter(F.col("valid_to").isNull())
        .groupBy("room_id")
        .agg(F.max("valid_from").alias("latest_open"))
    )


def history_gates(history: DataFrame, rooms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the update rule needs to know of the stored tables: (latest current start per room,
    known room ids). Both are small key tables that a stream can compute once."""
    known = rooms.select("room_id").distinct().withColumn("_known", F.lit(True))
    return latest_open_start(history), known


def history_decisions(
    history: DataFrame,
    changes: DataFrame,
    rooms: DataFrame,
    gates: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Decisions for the acting changes (status exactly confirmed, one per distinct seq):
    seq, booking_id, room_id, check_in_date, check_out_date, accepted, reason.

    Reasons: 'dates' (check-out not after check-in), 'room' (unknown room), 'history' (the
    room's current rows start on or after the check-in). ``gates`` are precomputed
    ``history_gates``."""
    latest_open, known = gates or history_gates(history, rooms)
    acting = (
        changes.filter(F.col("status") == F.lit(CONFIRMED))
        .select("seq", "booking_id", "room_id", "check_in_date", "check_out_date")
        .dropDuplicates(["seq"])
    )
    acting = acting.join(known, "room_id", "left").join(latest_open, "room_id", "left")
    stateless = (
        F.when(F.col("check_out_date") <= F.col("check_in_date"), F.lit("dates"))
        .when(F.col("_known").isNull(), F.lit("room"))
    )
    acting = acting.withColumn("_stateless", stateless)
    closers = (
        acting.filter(
            F.col("_stateless").isNull()
            & F.col("latest_open").isNotNull()
            & (F.col("check_in_date") > F.col("latest_open"))
        )
        .groupBy("room_id")
        .agg(F.min("seq").alias("_closer"))
    )
    decided = acting.join(closers, "room_id", "left").withColumn(
        "reason",
        F.coalesce(
            F.col("_stateless"),
            F.when(
                F.col("latest_open").isNotNull()
                & (F.col("_closer").isNull() | (F.col("seq") < F.col("_closer"))),
                F.lit("history"),
            ),
        ),
    )
    return decided.select(
        "seq",
        "booking_id",
        "room_id",
        "check_in_date",
        "check_out_date",
        F.col("reason").isNull().alias("accepted"),
        "reason",
    )


def top_history_id(history: DataFrame) -> Column:
    """The largest history_id (0 for an empty table), as a scalar subquery."""
    return history.agg(F.coalesce(F.max("history_id"), F.lit(0).cast("long"))).scalar()


def history_overlay(accepted: DataFrame, top: Column | int) -> tuple[DataFrame, DataFrame]:
    """What the accepted confirmed changes (seq, room_id, check_in_date, check_out_date) do to
    the history: (closing[room_id, close day], added rows). Each room's current rows end at
    the check-in of its first accepted change; each change adds an occupied row numbered from
    ``top`` + 1 in seq order. Both parts are as large as the changes, not the table."""
    first = accepted.groupBy("room_id").agg(F.min(F.struct("seq", "check_in_date")).alias("_first"))
    closing = first.select("room_id", F.col("_first.check_in_date").alias("close_day"))
    start = top if isinstance(top, Column) else F.lit(top)
    added = number_rows(accepted.select("seq", "room_id", "check_in_date", "check_out_date"), "seq").select(
        (start + F.col("n")).cast("long").alias("history_id"),
        "room_id",
        F.lit(OCCUPIED).alias("status"),
        F.col("check_in_date").alias("valid_from"),
        F.col("check_out_date").alias("valid_to"),
    )
    return closing, added


def apply_history_overlay(history: DataFrame, closing: DataFrame, added: DataFrame) -> DataFrame:
    """The stored history with the overlay's closings applied and its rows added."""
    closed = history.join(closing, "room_id", "left").select(
        "history_id",
        "room_id",
        "status",
        "valid_from",
        F.when(F.col("valid_to").isNull() & F.col("close_day").isNotNull(), F.col("close_day"))
        .otherwise(F.col("valid_to"))
        .alias("valid_to"),
    )
    return closed.unionByName(added.select(*closed.columns))


def apply_to_history(history: DataFrame, accepted: DataFrame) -> DataFrame:
    """History after the accepted confirmed changes (see ``history_overlay``)."""
    closing, added = history_overlay(accepted, top_history_id(history))
    return apply_history_overlay(history, closing, added)


def update_room_history(history: DataFrame, changes: DataFrame, rooms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new history, rejected acting changes with reasons) for a batch of booking changes."""
    decisions = history_decisions(history, changes, rooms)
    new_history = apply_to_history(history, decisions.filter("accepted"))
    return new_history, decisions.filter(~F.col("accepted"))
