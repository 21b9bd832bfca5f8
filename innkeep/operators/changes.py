"""Bulk changes: cancellations, guest inserts and updates, the booking write path, deletes.

Plain Parquet tables have no UPDATE, DELETE or constraints, so every operator here returns new
DataFrames (and decisions per change) that the caller writes to a new location.

Change feeds apply one change at a time in seq order, and a change's fate can depend on
earlier changes: an insert is a duplicate if an earlier insert of the id was accepted, an
email is taken if an earlier accepted change holds it, a confirmed booking closes its room's
history. Such rules are solved as a fixpoint over the whole batch. Each round recomputes every
decision from the previous round's decisions of strictly earlier changes; because a decision
only depends on earlier seq, the fixpoint is unique and equals the row-by-row replay, and
every round settles at least the next change in seq order (in practice all settle within a
few rounds). Each round is checkpointed to cut the lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.sequence import next_in_key
from innkeep.operators.history import apply_to_history, latest_open_start
from innkeep.operators.integrity import apply_defaults, row_failures
from innkeep.schema import (
    BOOKING_STATUSES,
    CANCELLED,
    CHANGE_OPS,
    CONFIRMED,
    INSERT,
    TABLES,
    UPDATE,
    children_of,
)
from innkeep.session import checkpoint_root

Db = dict[str, DataFrame]

BOOKING_COLUMNS = ["booking_id", "client_id", "room_id", "check_in_date", "check_out_date", "total_price", "status"]
GUEST_COLUMNS = ["client_id", "first_name", "last_name", "email"]


class RejectedRows(ValueError):
    """A write refused because some rows break the table's rules."""

    def __init__(self, rejects: DataFrame, sample: list):
        super().__init__(f"{len(sample)}+ rows rejected, e.g. {sample[:5]}")
        self.rejects = rejects


def _flag(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(key).distinct().withColumn(name, F.lit(True))


def _earlier(first: str) -> Column:
    """True when the first accepted change of the group came strictly before this seq."""
    return F.coalesce(F.col(first) < F.col("seq"), F.lit(False))


def _solve(base: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Iterate ``step`` from ``base`` (which carries an initial ``accepted`` guess) until no
    decision changes. ``step`` returns the same columns with ``accepted`` and ``reason``
    recomputed and the previous decision in ``_previous``."""
    checkpoint_root(base.sparkSession)
    current = base
    while True:  # ends: every round settles at least the next change in seq order
        nxt = step(current).checkpoint()
        if nxt.filter(F.col("accepted") != F.col("_previous")).isEmpty():
            return nxt.drop("_previous")
        current = nxt.drop("_previous")


# ---------------------------------------------------------------------------------------------
# Bookings


def cancel_bookings(db: Db, ids: DataFrame) -> DataFrame:
    """The bookings table with every row whose booking_id is in ``ids`` set to cancelled,
    whatever its old status. Unknown ids change nothing; row count is unchanged."""
    targets = ids.select("booking_id").distinct().withColumn("_cancel", F.lit(True))
    return db["bookings"].join(targets, "booking_id", "left").select(
        *[c for c in BOOKING_COLUMNS if c != "status"],
        F.when(F.col("_cancel"), F.lit(CANCELLED)).otherwise(F.col("status")).alias("status"),
    ).select(*BOOKING_COLUMNS)


def cancellation_ids(changes: DataFrame) -> DataFrame:
    """Booking ids the feed cancels: updates whose status is exactly cancelled."""
    return (
        changes.filter((F.col("op") == F.lit(UPDATE)) & (F.col("status") == F.lit(CANCELLED)))
        .select("booking_id")
        .distinct()
    )


def booking_keys(db: Db) -> Db:
    """The key tables the booking write path checks changes against: known guests, known
    rooms, stored booking ids and each room's latest current history start. A stream computes
    them once; a batch run derives them from ``db``."""
    return {
        "guests": _flag(db["guests"], "client_id", "_guest"),
        "rooms": _flag(db["rooms"], "room_id", "_room"),
        "bookings": _flag(db["bookings"], "booking_id", "_stored"),
        "latest_open": latest_open_start(db["room_status_history"]),
    }


def booking_decisions(db: Db, changes: DataFrame, keys: Db | None = None) -> DataFrame:
    """Per distinct seq of booking ``changes`` (op, seq and the booking columns), the write
    path's decision: seq, booking values, op, accepted and the first failing reason among
    'bad_op', 'dates', 'price', 'enum', 'fk', 'duplicate_id', 'unknown_id', 'history'.

    The history rule rejects a confirmed change whose room still has current history rows
    starting on or after its check-in; a room's current rows end with its first accepted
    confirmed change. Within a round the history rule is resolved per room in closed form,
    so only id rules that depend on earlier decisions (an insert rejected for its room's history
    makes a later update of that id unknown) need further rounds. Availability is not checked."""
    keys = keys or booking_keys(db)
    ch = changes.dropDuplicates(["seq"]).select("seq", "op", *BOOKING_COLUMNS)
    base = (
        ch.join(keys["guests"], "client_id", "left")
        .join(keys["rooms"], "room_id", "left")
        .join(keys["latest_open"], "room_id", "left")
        .join(keys["bookings"], "booking_id", "left")
    )
    stateless = (
        F.when(~F.coalesce(F.col("op").isin(*CHANGE_OPS), F.lit(False)), F.lit("bad_op"))
        .when(F.col("check_out_date") <= F.col("check_in_date"), F.lit("dates"))
        .when(F.col("total_price") <= 0, F.lit("price"))
        .when(F.col("status").isNotNull() & ~F.col("status").isin(*BOOKING_STATUSES), F.lit("enum"))
        .when(F.col("_guest").isNull() | F.col("_room").isNull(), F.lit("fk"))
    )
    base = base.select(
        "seq",
        "op",
        *BOOKING_COLUMNS,
        F.coalesce(F.col("_stored"), F.lit(False)).alias("_stored"),
        "latest_open",
        stateless.alias("_stateless"),
    )
    base = base.withColumn("reason", F.col("_stateless")).withColumn("accepted", F.col("reason").isNull())

    def step(current: DataFrame) -> DataFrame:
        accepted = current.filter("accepted")
        first_insert = (
            accepted.filter(F.col("op") == F.lit(INSERT)).groupBy("booking_id").agg(F.min("seq").alias("_first_insert"))
        )
        joined = current.join(first_insert, "booking_id", "left")
        exists = F.col("_stored") | _earlier("_first_insert")
        id_rule = (
            F.when((F.col("op") == F.lit(INSERT)) & exists, F.lit("duplicate_id"))
            .when((F.col("op") == F.lit(UPDATE)) & ~exists, F.lit("unknown_id"))
        )
        joined = joined.withColumn("_before_history", F.coalesce(F.col("_stateless"), id_rule))
        # The room's gate in closed form: its current rows end with the first confirmed change
        # that passes every other rule and checks in after their latest start.
        closers = (
            joined.filter(
                F.col("_before_history").isNull()
                & (F.col("status") == F.lit(CONFIRMED))
                & (F.col("check_in_date") > F.col("latest_open"))
            )
            .groupBy("room_id")
            .agg(F.min("seq").alias("_closer"))
        )
        joined = joined.join(closers, "room_id", "left")
        history_rule = F.when(
            (F.col("status") == F.lit(CONFIRMED))
            & F.col("latest_open").isNotNull()
            & (F.col("_closer").isNull() | (F.col("seq") < F.col("_closer"))),
            F.lit("history"),
        )
        reason = F.coalesce(F.col("_before_history"), history_rule)
        return joined.select(
            "seq",
            "op",
            *BOOKING_COLUMNS,
            "_stored",
            "latest_open",
            "_stateless",
            reason.alias("reason"),
            reason.isNull().alias("accepted"),
            F.col("accepted").alias("_previous"),
        )

    return _solve(base, step).drop("_stored", "latest_open", "_stateless")


def booking_overlay(decisions: DataFrame) -> DataFrame:
    """Final values per booking_id touched by an accepted change: the last accepted change by
    seq (booking_id, _last struct). As large as the changes, not the table."""
    values = [c for c in BOOKING_COLUMNS if c != "booking_id"]
    return decisions.filter("accepted").groupBy("booking_id").agg(F.max(F.struct("seq", *values)).alias("_last"))


def apply_booking_overlay(bookings: DataFrame, overlay: DataFrame) -> DataFrame:
    """The stored bookings with the overlay applied: an accepted update replaces every stored
    row of its id (the row count stays), an accepted insert of a new id adds one row."""
    values = [c for c in BOOKING_COLUMNS if c != "booking_id"]
    stored = bookings.join(overlay, "booking_id", "left").select(
        "booking_id",
        *[F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in values],
    )
    added = overlay.join(bookings.select("booking_id").distinct(), "booking_id", "left_anti").select(
        "booking_id", *[F.col(f"_last.{c}").alias(c) for c in values]
    )
    return stored.unionByName(added)


def confirmed_accepted(decisions: DataFrame) -> DataFrame:
    return decisions.filter(F.col("accepted") & (F.col("status") == F.lit(CONFIRMED)))


def apply_booking_decisions(db: Db, decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new bookings, new history) after the accepted changes of ``decisions``."""
    bookings = apply_booking_overlay(db["bookings"], booking_overlay(decisions))
    history = apply_to_history(db["room_status_history"], confirmed_accepted(decisions))
    return bookings, history


def write_bookings(
    db: Db, changes: DataFrame, on_error: str = "reject"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(decisions[seq, booking_id, accepted, reason], new bookings, new history).

    With ``on_error='reject'`` bad changes are reported and skipped; with ``'raise'`` any bad
    change raises RejectedRows and nothing is to be written."""
    decisions = booking_decisions(db, changes)
    if on_error == "raise":
        rejected = decisions.filter(~F.col("accepted")).select("seq", "booking_id", "reason")
        sample = rejected.take(5)
        if sample:
            raise RejectedRows(rejected, sample)
    elif on_error != "reject":
        raise ValueError("on_error must be 'raise' or 'reject'")
    bookings, history = apply_booking_decisions(db, decisions)
    return decisions.select("seq", "booking_id", "accepted", "reason"), bookings, history


# ---------------------------------------------------------------------------------------------
# Guests


def add_clients(db: Db, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decisions[seq, client_id, accepted], new guests) for the insert changes of the feed.

    A candidate is accepted when its names and email are present and neither its id nor its
    exact email is held by a stored guest or by an earlier accepted candidate."""
    cand = changes.filter(F.col("op") == F.lit(INSERT)).dropDuplicates(["seq"]).select("seq", *GUEST_COLUMNS)
    stored_emails = db["guests"].filter(F.col("email").isNotNull()).select("email").distinct()
    base = (
        cand.join(_flag(db["guests"], "client_id", "_id_taken"), "client_id", "left")
        .join(stored_emails.withColumn("_email_taken", F.lit(True)), "email", "left")
    )
    basic = (
        F.col("first_name").isNotNull()
        & F.col("last_name").isNotNull()
        & F.col("email").isNotNull()
        & F.col("_id_taken").isNull()
        & F.col("_email_taken").isNull()
    )
    base = base.select("seq", *GUEST_COLUMNS, basic.alias("_basic")).withColumn("accepted", F.col("_basic"))

    def step(current: DataFrame) -> DataFrame:
        accepted = current.filter("accepted")
        by_id = accepted.groupBy("client_id").agg(F.min("seq").alias("_first_id"))
        by_email = accepted.groupBy("email").agg(F.min("seq").alias("_first_email"))
        joined = current.join(by_id, "client_id", "left").join(by_email, "email", "left")
        ok = F.col("_basic") & ~_earlier("_first_id") & ~_earlier("_first_email")
        return joined.select(
            "seq", *GUEST_COLUMNS, "_basic", ok.alias("accepted"), F.col("accepted").alias("_previous")
        )

    decided = _solve(base, step)
    guests = db["guests"].select(*GUEST_COLUMNS).unionByName(decided.filter("accepted").select(*GUEST_COLUMNS))
    return decided.select("seq", "client_id", "accepted"), guests


def guest_decisions(db: Db, changes: DataFrame) -> DataFrame:
    """Per distinct seq of guest ``changes`` (inserts and updates): seq, guest values, op,
    accepted and reason among 'bad_op', 'null', 'exists', 'missing', 'email'.

    An email is taken when it is the current email of a different guest at that point of the
    feed: a stored guest holds its stored email until its first accepted update, and every
    accepted change holds its email until the guest's next accepted change. An email freed
    by an earlier update may therefore be taken."""
    ch = changes.dropDuplicates(["seq"]).select("seq", "op", *GUEST_COLUMNS)
    stored = db["guests"].select(*GUEST_COLUMNS)
    touched_ids = stored.join(ch.select("client_id").distinct(), "client_id", "left_semi")
    base = ch.join(_flag(touched_ids, "client_id", "_stored"), "client_id", "left")
    stateless = F.when(~F.coalesce(F.col("op").isin(*CHANGE_OPS), F.lit(False)), F.lit("bad_op")).when(
        F.col("first_name").isNull() | F.col("last_name").isNull() | F.col("email").isNull(), F.lit("null")
    )
    base = base.select(
        "seq", "op", *GUEST_COLUMNS, F.coalesce("_stored", F.lit(False)).alias("_stored"), stateless.alias("_stateless")
    )
    base = base.withColumn("reason", F.col("_stateless")).withColumn("accepted", F.col("reason").isNull())
    never = F.lit(None).cast("long")
    # Only stored emails that some change asks for can clash.
    wanted = ch.filter(F.col("email").isNotNull()).select("email").distinct()
    stored_holdings = (
        stored.filter(F.col("email").isNotNull())
        .join(wanted, "email", "left_semi")
        .select("client_id", "email", never.alias("_start"))
    )

    def step(current: DataFrame) -> DataFrame:
        accepted = current.filter("accepted")
        first_insert = (
            accepted.filter(F.col("op") == F.lit(INSERT)).groupBy("client_id").agg(F.min("seq").alias("_first_insert"))
        )
        # A holding ends at the guest's next accepted change.
        changes_held = accepted.select("client_id", "email", F.col("seq").alias("_start"))
        held = next_in_key(stored_holdings.unionByName(changes_held), "client_id", "_start", "_end")
        holders = held.select(
            F.col("client_id").alias("_holder"), F.col("email").alias("_held"), "_start", "_end"
        )
        taken = (
            current.select("seq", "client_id", "email")
            .join(holders, F.col("email") == F.col("_held"))
            .filter(
                (F.col("_holder") != F.col("client_id"))
                & (F.col("_start").isNull() | (F.col("_start") < F.col("seq")))
                & (F.col("_end").isNull() | (F.col("_end") > F.col("seq")))
            )
            .select("seq")
            .distinct()
            .withColumn("_taken", F.lit(True))
        )
        joined = current.join(first_insert, "client_id", "left").join(taken, "seq", "left")
        exists = F.col("_stored") | _earlier("_first_insert")
        reason = F.coalesce(
            F.col("_stateless"),
            F.when((F.col("op") == F.lit(INSERT)) & exists, F.lit("exists")),
            F.when((F.col("op") == F.lit(UPDATE)) & ~exists, F.lit("missing")),
            F.when(F.col("_taken").isNotNull(), F.lit("email")),
        )
        return joined.select(
            "seq",
            "op",
            *GUEST_COLUMNS,
            "_stored",
            "_stateless",
            reason.alias("reason"),
            reason.isNull().alias("accepted"),
            F.col("accepted").alias("_previous"),
        )

    return _solve(base, step).drop("_stored", "_stateless")


def guest_overlay(decisions: DataFrame) -> DataFrame:
    """Final values per client_id touched by an accepted change (client_id, _last struct)."""
    values = [c for c in GUEST_COLUMNS if c != "client_id"]
    return decisions.filter("accepted").groupBy("client_id").agg(F.max(F.struct("seq", *values)).alias("_last"))


def apply_guest_overlay(guests: DataFrame, overlay: DataFrame) -> DataFrame:
    """The stored guests with updates replacing their row and inserts adding one."""
    values = [c for c in GUEST_COLUMNS if c != "client_id"]
    stored = guests.select(*GUEST_COLUMNS).join(overlay, "client_id", "left").select(
        "client_id",
        *[F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) for c in values],
    )
    added = overlay.join(guests.select("client_id"), "client_id", "left_anti").select(
        "client_id", *[F.col(f"_last.{c}").alias(c) for c in values]
    )
    return stored.unionByName(added)


def apply_guest_decisions(db: Db, decisions: DataFrame) -> DataFrame:
    """The guests table after the accepted changes: updates replace the row, inserts add it."""
    return apply_guest_overlay(db["guests"], guest_overlay(decisions))


# ---------------------------------------------------------------------------------------------
# Deletes


def _blockers(db: Db, table: str) -> DataFrame | None:
    """(_key, blocking_table) for keys of ``table`` whose delete would fail: a non-cascading
    child row names the key, or a cascading child row is itself blocked."""
    frames = []
    for child, ref in children_of(table):
        refs = db[child.name].filter(F.col(ref.column).isNotNull())
        if ref.cascade:
            below = _blockers(db, child.name)
            if below is not None:
                frames.append(
                    refs.select(F.col(ref.column).alias("_key"), F.col(child.key).alias("_child"))
                    .join(below.withColumnRenamed("_key", "_child"), "_child")
                    .select("_key", "blocking_table")
                )
        else:
            frames.append(refs.select(F.col(ref.column).alias("_key"), F.lit(child.name).alias("blocking_table")))
    if not frames:
        return None
    return reduce(DataFrame.unionByName, frames).distinct()


def blocked_deletes(db: Db, table: str | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Rows whose delete would fail, with the table whose rows block it: every table's rows,
    or only the given ``keys`` (a one-column DataFrame) of ``table``."""
    frames = []
    for name, spec in TABLES.items():
        if table is not None and name != table:
            continue
        blockers = _blockers(db, name)
        if blockers is None:
            continue
        selected = db[name].select(F.col(spec.key).alias("_key")).distinct()
        if keys is not None:
            wanted = keys.select(F.col(keys.columns[0]).alias("_key")).distinct()
            selected = selected.join(wanted, "_key", "left_semi")
        frames.append(
            selected.join(blockers, "_key").select(
                F.lit(name).alias("table_name"), F.col("_key").alias("row_key"), "blocking_table"
            )
        )
    if not frames:
        raise ValueError(f"nothing can block a delete from {table}")
    return reduce(DataFrame.unionByName, frames)


def _removed(db: Db, table: str, keys: DataFrame) -> list[tuple[str, DataFrame]]:
    """(table, keys) of every row removed with ``keys`` of ``table`` along cascading children."""
    out = [(table, keys)]
    for child, ref in children_of(table):
        if ref.cascade:
            child_keys = (
                db[child.name]
                .join(keys.withColumnRenamed("_key", ref.column), ref.column, "left_semi")
                .select(F.col(child.key).alias("_key"))
            )
            out.extend(_removed(db, child.name, child_keys))
    return out


def cascade_delete(db: Db, table: str, keys: DataFrame) -> tuple[DataFrame, Db]:
    """Deletes each key of ``table`` on its own with its cascading dependants, unless a
    non-cascading dependant blocks it (then nothing of it is removed).

    Returns (removed[table_name, row_key], remaining tables)."""
    spec = TABLES[table]
    targets = (
        db[table]
        .join(keys.select(F.col(keys.columns[0]).alias(spec.key)).distinct(), spec.key, "left_semi")
        .select(F.col(spec.key).alias("_key"))
    )
    blockers = _blockers(db, table)
    if blockers is not None:
        targets = targets.join(blockers.select("_key"), "_key", "left_anti")
    removed = _removed(db, table, targets)
    by_table: dict[str, list[DataFrame]] = {}
    for name, k in removed:
        by_table.setdefault(name, []).append(k)
    remaining = dict(db)
    frames = []
    for name, parts in by_table.items():
        gone = reduce(DataFrame.unionByName, parts).distinct()
        key = TABLES[name].key
        remaining[name] = db[name].join(gone.withColumnRenamed("_key", key), key, "left_anti")
        frames.append(gone.select(F.lit(name).alias("table_name"), F.col("_key").cast("long").alias("row_key")))
    return reduce(DataFrame.unionByName, frames), remaining


# ---------------------------------------------------------------------------------------------
# Inserts


def append_rows(
    db: Db, table: str, rows: DataFrame, today, on_error: str = "raise"
) -> tuple[DataFrame, DataFrame]:
    """Inserts ``rows`` into ``table`` subject to its defaults and constraints.

    Omitted columns with a default are filled; then each row is checked against the row rules,
    its foreign keys, the stored keys and unique columns, and the other rows of the batch (a key
    or unique value given twice in the batch rejects all its rows). Returns (new table,
    rejects[key, reasons]). With ``on_error='raise'`` any reject raises RejectedRows and
    nothing is written; with ``'reject'`` the clean rows are appended."""
    spec = TABLES[table]
    filled = apply_defaults(table, rows, today)
    filled = filled.select(
        *[
            (F.col(f.name) if f.name in filled.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in spec.schema.fields
        ]
    )
    checked = filled.withColumn("_reasons", row_failures(table, filled))
    for ref in spec.references:
        parent = TABLES[ref.parent]
        keys = db[ref.parent].select(F.col(parent.key).alias(ref.column)).distinct().withColumn("_found", F.lit(True))
        checked = checked.join(keys, ref.column, "left").withColumn(
            "_reasons",
            F.when(
                F.col(ref.column).isNotNull() & F.col("_found").isNull(),
                F.array_append("_reasons", F.lit(f"fk:{table}.{ref.column}")),
            ).otherwise(F.col("_reasons")),
        ).drop("_found")
    for column, rule in [(spec.key, "primary_key_repeated")] + [(c, "email_unique") for c in spec.unique]:
        stored = db[table].select(column).filter(F.col(column).isNotNull()).distinct().withColumn("_stored", F.lit(True))
        in_batch = (
            filled.filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg((F.count(F.lit(1)) > 1).alias("_twice"))
        )
        clash = F.col("_stored").isNotNull() | F.coalesce(F.col("_twice"), F.lit(False))
        checked = (
            checked.join(stored, column, "left")
            .join(in_batch, column, "left")
            .withColumn("_reasons", F.when(clash, F.array_append("_reasons", F.lit(rule))).otherwise(F.col("_reasons")))
            .drop("_stored", "_twice")
        )
    checked = checked.select(*spec.columns, "_reasons")
    rejects = checked.filter(F.size("_reasons") > 0).select(F.col(spec.key).alias("row_key"), F.col("_reasons").alias("reasons"))
    accepted = checked.filter(F.size("_reasons") == 0).select(*spec.columns)
    if on_error == "raise":
        sample = rejects.take(5)
        if sample:
            raise RejectedRows(rejects, sample)
    elif on_error != "reject":
        raise ValueError("on_error must be 'raise' or 'reject'")
    return db[table].select(*spec.columns).unionByName(accepted), rejects
