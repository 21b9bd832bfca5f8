"""Structured Streaming versions of the write triggers and the seasonality count.

The feeds carry a unique ``seq`` that orders the changes; rows can arrive late (after rows
with a higher seq) and replayed copies repeat a seq. Results must not depend on arrival order,
micro-batch sizes or restarts.

* Stateless rules (the date guard) deduplicate seq in the stream's state store and write each
  batch's rows to its own epoch folder, so a replayed batch overwrites itself.
* The running seasonality count keeps a deduplicated, aggregated state and writes a snapshot
  per batch.
* Stateful rules whose outcome depends on seq order (room history, guest emails, the full
  booking write path) keep a change log. A change can only alter the outcome of changes that it is
  linked with, by a booking, room, guest or email, directly or through others. So each batch takes
  its own changes and those linked with them from the log, and decides these with the batch operators; a
  late change is placed by its seq. The latest decision on a seq counts. The base tables enter through
  key tables computed once per run; ``current_*`` applies the decisions to a stored table.
* Occupied rooms are kept by differences: a batch gives back the stays that its bookings had before
  and adds those that they have now. Nights are listed only when the occupancy is read.

All queries run with ``trigger(availableNow=True)`` here and resume from their checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.intervals import is_proper
from innkeep.operators import changes, history
from innkeep.operators.analyses import occupancy_from_changes
from innkeep.operators.lookups import blocking
from innkeep.schema import CONFIRMED, INSERT
from innkeep.session import checkpoint_root
from innkeep.streaming.feeds import (
    distinct_changes,
    epoch_path,
    epochs_before,
    read_all_epochs,
    read_feed,
    read_latest,
    run_until_caught_up,
    write_compacted,
    write_epoch,
)

Db = dict[str, DataFrame]

# Batches between compactions of the change log and of the decisions.
COMPACT_EVERY = 20


def _start(stream: DataFrame, handler, checkpoint: str, trigger_once: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


# Date guard -------------------------------------------------------------------------------------


def stream_booking_guard(
    spark: SparkSession, feed: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Splits arriving booking changes into accepted/ (check-out after check-in) and
    rejected/ (all others), each seq once. Returns (seq, booking_id, accepted) over all
    batches so far."""
    stream = distinct_changes(read_feed(spark, feed, "booking_changes", max_files_per_trigger))

    def handle(batch: DataFrame, epoch: int) -> None:
        ok = F.coalesce(F.col("check_out_date") > F.col("check_in_date"), F.lit(False))
        batch = batch.withColumn("_ok", ok).persist()
        write_epoch(batch.filter("_ok").drop("_ok"), f"{out}/accepted", epoch)
        write_epoch(batch.filter(~F.col("_ok")).drop("_ok"), f"{out}/rejected", epoch)
        batch.unpersist()

    run_until_caught_up(_start(stream, handle, checkpoint))
    return booking_guard_result(spark, out)


def booking_guard_result(spark: SparkSession, out: str) -> DataFrame:
    accepted = read_all_epochs(spark, f"{out}/accepted").select("seq", "booking_id", F.lit(True).alias("accepted"))
    rejected = read_all_epochs(spark, f"{out}/rejected").select("seq", "booking_id", F.lit(False).alias("accepted"))
    return accepted.unionByName(rejected)


# Running seasonality ----------------------------------------------------------------------------


def stream_monthly_seasonality(
    spark: SparkSession, feed: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count of new confirmed bookings (inserts) per check-in month, each seq counted
    once. The aggregate lives in the state store; each batch writes a full snapshot."""
    stream = read_feed(spark, feed, "booking_changes", max_files_per_trigger)
    counts = (
        stream.filter((F.col("op") == F.lit(INSERT)) & (F.col("status") == F.lit(CONFIRMED)))
        .dropDuplicates(["seq"])
        .groupBy(F.month("check_in_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("bookings_count"))
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, f"{out}/snapshots", epoch)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return read_latest(spark, f"{out}/snapshots")


# Decisions on linked changes ---------------------------------------------------------------------


def _materialize(frames: Db, root: str) -> Db:
    """Writes each key table once below ``root`` and returns them read back, so every
    micro-batch joins small stored key tables instead of re-aggregating the base tables."""
    out = {}
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        out[name] = df.sparkSession.read.parquet(f"{root}/{name}")
    return out


def _link(kind: str, column: str) -> Column:
    return F.when(F.col(column).isNotNull(), F.xxhash64(F.lit(kind), column))


def by_booking_and_room(batch: DataFrame) -> DataFrame:
    return batch.withColumn("links", F.array(_link("booking", "booking_id"), _link("room", "room_id")))


def by_room(batch: DataFrame) -> DataFrame:
    return batch.withColumn("links", F.array(_link("room", "room_id")))


def linked_changes(log: DataFrame, batch: DataFrame) -> DataFrame:
    """The changes of ``log`` that share a link with ``batch``, directly or through other changes."""
    pairs = log.select("seq", F.explode("links").alias("link"))
    links, count = batch.select(F.explode("links").alias("link")).distinct(), -1
    while True:  # ends: the links only grow, up to those of the log
        touched = pairs.join(links, "link", "left_semi").select("seq").distinct()
        links, before = pairs.join(touched, "seq", "left_semi").select("link").distinct().checkpoint(), count
        count = links.count()
        if count == before:
            return distinct_changes(log.join(touched, "seq", "left_semi"))


def _decide_linked(
    spark: SparkSession,
    feed: str,
    table: str,
    out: str,
    checkpoint: str,
    with_links: Callable[[DataFrame], DataFrame],
    decide: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
    then: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Keeps ``out``/log and ``out``/decided: each batch decides its own changes and all that are linked
    with them. ``then`` takes these decisions and the epoch. A batch that is run again reads only what
    earlier batches wrote, and replaces its own output."""
    checkpoint_root(spark)
    stream = read_feed(spark, feed, table, max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(with_links(distinct_changes(batch)), f"{out}/log", epoch)
        log = epochs_before(spark, f"{out}/log", epoch + 1)
        # The first batch is the whole log, so there is nothing else that it could be linked with.
        linked = log if epoch == 0 else linked_changes(log, log.where(F.col("at") == epoch))
        write_epoch(decide(linked.drop("links", "at")), f"{out}/decided", epoch)
        decided = spark.read.parquet(epoch_path(f"{out}/decided", epoch))
        write_epoch(decided.where("NOT accepted"), f"{out}/rejected", epoch)
        if then:
            then(decided, epoch)
        if epoch > 0 and epoch % COMPACT_EVERY == 0:
            write_compacted(distinct_changes(log), f"{out}/log", epoch)
            write_compacted(_latest(epochs_before(spark, f"{out}/decided", epoch + 1)), f"{out}/decided", epoch)

    run_until_caught_up(_start(stream, handle, checkpoint))


def _latest(decided: DataFrame) -> DataFrame:
    """The last decision on each seq, with the epoch that took it."""
    return decided.join(decided.groupBy("seq").agg(F.max("at").alias("at")), ["seq", "at"])


def current_decisions(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The decision that now counts for each seq, or that counted ``before`` some epoch."""
    return _latest(epochs_before(spark, f"{out}/decided", before)).drop("at")


def current_history(spark: SparkSession, db: Db, out: str) -> DataFrame:
    """The stored history with all accepted changes applied."""
    return history.apply_to_history(db["room_status_history"], changes.confirmed_accepted(current_decisions(spark, out)))


def current_bookings(spark: SparkSession, db: Db, out: str) -> DataFrame:
    """The stored bookings with all accepted changes applied."""
    return changes.apply_booking_overlay(db["bookings"], changes.booking_overlay(current_decisions(spark, out)))


def current_guests(spark: SparkSession, db: Db, out: str) -> DataFrame:
    """The stored guests with all accepted changes applied."""
    return changes.apply_guest_overlay(db["guests"], changes.guest_overlay(current_decisions(spark, out)))


def stream_room_history(
    spark: SparkSession,
    db: Db,
    feed: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps the room status history current as booking changes stream in. ``db`` holds the
    stored room_status_history and rooms. Each batch decides the changes of the rooms that it
    touches, and writes decided/ and rejected/. Returns the current history."""
    stored = db["room_status_history"]
    latest_open, known = history.history_gates(stored, db["rooms"])
    keys = _materialize({"latest_open": latest_open, "known_rooms": known}, f"{out}/keys")

    def decide(linked: DataFrame) -> DataFrame:
        gates = (keys["latest_open"], keys["known_rooms"])
        return history.history_decisions(stored, linked, db["rooms"], gates).withColumn("status", F.lit(CONFIRMED))

    _decide_linked(spark, feed, "booking_changes", out, checkpoint, by_room, decide, max_files_per_trigger)
    return current_history(spark, db, out)


def stream_write_bookings(
    spark: SparkSession,
    db: Db,
    feed: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The full booking write path over a streaming feed. ``db`` holds the stored bookings,
    guests, rooms and room_status_history. Each batch decides the changes that are linked with
    its own by bookings and rooms, and writes decided/ and rejected/; ``current_bookings`` and
    ``current_history`` apply them to the stored tables. Returns the current decisions."""
    keys = _materialize(changes.booking_keys(db), f"{out}/keys")

    def decide(linked: DataFrame) -> DataFrame:
        return changes.booking_decisions(db, linked, keys)

    _decide_linked(spark, feed, "booking_changes", out, checkpoint, by_booking_and_room, decide, max_files_per_trigger)
    return current_decisions(spark, out).select("seq", "booking_id", "accepted", "reason")


def stream_client_guard(
    spark: SparkSession,
    db: Db,
    feed: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps guest emails unique while inserts and updates stream in. ``db`` holds the stored
    guests. Each batch decides the changes that are linked with its own by guests and emails, also by
    the email that a guest had at first, and writes decided/ and rejected/. ``current_guests``
    applies them. Returns the current decisions (seq, client_id, accepted)."""
    emails = db["guests"].groupBy("client_id").agg(F.collect_set(_link("email", "email")).alias("held"))
    held = _materialize({"held": emails}, f"{out}/keys")["held"]

    def with_links(batch: DataFrame) -> DataFrame:
        own = F.array_compact(F.array(_link("guest", "client_id"), _link("email", "email")))
        links = F.concat(own, F.coalesce("held", F.array().cast("array<bigint>")))
        return batch.join(held, "client_id", "left").withColumn("links", links).drop("held")

    def decide(linked: DataFrame) -> DataFrame:
        return changes.guest_decisions(db, linked)

    _decide_linked(spark, feed, "guest_changes", out, checkpoint, with_links, decide, max_files_per_trigger)
    return current_decisions(spark, out).select("seq", "client_id", "accepted")


# Occupancy by differences --------------------------------------------------------------------------


def stream_hotel_occupancy(
    spark: SparkSession,
    db: Db,
    feed: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps the occupied rooms of each hotel and night current while booking changes stream in, under all
    rules of the write path. ``db`` holds the stored bookings, guests, rooms and room_status_history.

    stays/ holds from which days on a batch changed the number of bookings in a room, occupied/ from which days
    on it changed the occupied rooms of a hotel. The first batch also brings in the stored bookings. A stay
    takes two rows, however long it is. Returns the current occupancy."""
    keys = _materialize({
        **changes.booking_keys(db),
        "room_hotels": db["rooms"].select("room_id", "hotel_id").distinct(),
    }, f"{out}/keys")

    def decide(linked: DataFrame) -> DataFrame:
        return changes.booking_decisions(db, linked, keys)

    def keep_count(decided: DataFrame, epoch: int) -> None:
        stored = db["bookings"]
        if epoch == 0:
            changed = _stay_ends(stored, decided)
        else:
            ids = decided.select("booking_id").distinct()
            stored = stored.join(ids, "booking_id", "left_semi")
            known = current_decisions(spark, out, epoch).join(ids, "booking_id", "left_semi")
            changed = _stay_ends(stored, decided).union(_stay_ends(stored, known).withColumn("change", -F.col("change")))
        write_epoch(_sums(changed, "room_id").where("change != 0"), f"{out}/stays", epoch)
        changed = spark.read.parquet(epoch_path(f"{out}/stays", epoch)).withColumn("before", F.lit(0).cast("bigint"))
        if epoch > 0:
            earlier = epochs_before(spark, f"{out}/stays", epoch).join(changed.select("room_id").distinct(), "room_id", "left_semi")
            earlier = earlier.select("room_id", "night", F.lit(0).alias("change"), F.col("change").alias("before"))
            changed = changed.union(earlier).groupBy("room_id", "night").agg(F.sum("change").alias("change"), F.sum("before").alias("before"))
        in_order = Window.partitionBy("room_id").orderBy("night")  # at most one row for each day of the calendar
        were, are = F.sum("before").over(in_order), F.sum(F.col("before") + F.col("change")).over(in_order)
        turned = changed.select("room_id", "night", ((are > 0).cast("bigint") - (were > 0).cast("bigint")).alias("turned"))
        rooms = turned.withColumn("change", F.col("turned") - F.lag("turned", 1, 0).over(in_order)).where("change != 0")
        write_epoch(_sums(rooms.join(keys["room_hotels"], "room_id"), "hotel_id").where("change != 0"), f"{out}/occupied", epoch)

    _decide_linked(spark, feed, "booking_changes", out, checkpoint, by_booking_and_room, decide, max_files_per_trigger, keep_count)
    return occupancy_from_changes(epochs_before(spark, f"{out}/occupied").drop("at"), db["rooms"])


def _stay_ends(bookings: DataFrame, decided: DataFrame) -> DataFrame:
    """(room_id, night, change) where a stay begins (1) and ends (-1), after the decisions on ``bookings``.
    A booking that was changed counts once."""
    def stays(rows: DataFrame) -> DataFrame:
        proper = rows.where(blocking() & is_proper("check_in_date", "check_out_date"))
        return proper.select("booking_id", "room_id", "check_in_date", "check_out_date")

    last = changes.booking_overlay(decided).select("booking_id", "_last.*")
    ends = F.array(
        F.struct(F.col("check_in_date").alias("night"), F.lit(1).cast("bigint").alias("change")),
        F.struct(F.col("check_out_date").alias("night"), F.lit(-1).cast("bigint").alias("change")),
    )
    return stays(bookings).join(last, "booking_id", "left_anti").union(stays(last)).select("room_id", F.inline(ends))


def _sums(rows: DataFrame, place: str) -> DataFrame:
    return rows.groupBy(place, "night").agg(F.sum("change").alias("change"))
