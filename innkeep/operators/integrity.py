"""Table-wide data-quality checks for the schema's constraints.

The source system enforces keys, uniqueness, NOT NULL, CHECK rules, foreign keys, enum labels
and text lengths row by row on write. Here each rule runs as one distributed job over a whole
table and returns violations as (table_name, row_key, rule), row_key being the offending row's
first column. Nothing is repaired.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.schema import (
    ALL_TABLES,
    INSERT,
    MAX_TEXT,
    TABLES,
    TODAY,
    Table,
    row_rules,
)

Db = dict[str, DataFrame]

VIOLATION_COLUMNS = ("table_name", "row_key", "rule")


def _violations(df: DataFrame, table: str, key: str, rule: Column | str) -> DataFrame:
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(
        F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"), rule_col.alias("rule")
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _flag_rules(df: DataFrame, table: Table, failures: list[tuple[str, Column]]) -> DataFrame:
    """One violation per row and failed rule, computed in a single pass over the table."""
    names = F.array(*[F.when(failed, F.lit(name)) for name, failed in failures])
    flagged = df.select(F.col(table.key), F.filter(names, lambda x: x.isNotNull()).alias("_failed"))
    return _violations(
        flagged.filter(F.size("_failed") > 0).select(table.key, F.explode("_failed").alias("_rule")),
        table.name,
        table.key,
        F.col("_rule"),
    )


def check_primary_keys(db: Db) -> DataFrame:
    """Key values held by more than one row, and rows with a NULL key. The keys of all eight
    tables are counted in one aggregation over their union."""
    keys = _union(
        [
            db[t.name].select(F.lit(t.name).alias("table_name"), F.col(t.key).cast("long").alias("row_key"))
            for t in TABLES.values()
        ]
    )
    repeated = (
        keys.filter(F.col("row_key").isNotNull())
        .groupBy("table_name", "row_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select("table_name", "row_key", F.lit("primary_key_repeated").alias("rule"))
    )
    missing = keys.filter(F.col("row_key").isNull()).select(
        "table_name", "row_key", F.lit("primary_key_null").alias("rule")
    )
    return repeated.unionByName(missing)


def check_unique(db: Db) -> DataFrame:
    """Rows whose non-NULL email (case- and space-sensitive) is held by another row too.

    Emails are counted first and joined back, so one email shared by very many rows is a
    single aggregated key rather than a per-email window."""
    frames = []
    for t in TABLES.values():
        for column in t.unique:
            df = db[t.name].filter(F.col(column).isNotNull())
            shared = (
                df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(column)
            )
            frames.append(_violations(df.join(shared, column, "left_semi"), t.name, t.key, "email_unique"))
    return _union(frames)


def check_not_null(db: Db) -> DataFrame:
    """One violation per row and required non-key column that is NULL."""
    return _union(
        [
            _flag_rules(db[t.name], t, [(f"not_null:{c}", F.col(c).isNull()) for c in t.required])
            for t in TABLES.values()
            if t.required
        ]
    )


def check_row_rules(db: Db) -> DataFrame:
    """One violation per row and CHECK rule whose test is false (NULL passes)."""
    by_table: dict[str, list[tuple[str, Column]]] = {}
    for table, name, test in row_rules():
        by_table.setdefault(table, []).append((name, ~F.coalesce(test, F.lit(True))))
    return _union([_flag_rules(db[name], TABLES[name], rules) for name, rules in by_table.items()])


def check_foreign_keys(db: Db) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row.

    Each task holds only the keys of its parents, and children pass by unsorted. So one parent may have
    any number of them."""
    frames = []
    for t in TABLES.values():
        for ref in t.references:
            parent = TABLES[ref.parent]
            parents = db[ref.parent].select(F.col(parent.key).alias(ref.column))
            children = db[t.name].select(t.key, ref.column).filter(F.col(ref.column).isNotNull())
            orphans = children.join(parents.hint("shuffle_hash"), ref.column, "left_anti")
            frames.append(_violations(orphans, t.name, t.key, f"fk:{t.name}.{ref.column}"))
    return _union(frames)


def check_enums(db: Db) -> DataFrame:
    """Status values that are neither NULL nor exactly one of the declared labels."""
    frames = []
    for t in TABLES.values():
        if t.enum:
            column, labels = t.enum
            bad = db[t.name].filter(F.col(column).isNotNull() & ~F.col(column).isin(*labels))
            frames.append(_violations(bad, t.name, t.key, f"enum:{column}"))
    return _union(frames)


def check_lengths(db: Db) -> DataFrame:
    """Text longer than 200 characters once trailing spaces are removed."""
    return _union(
        [
            _flag_rules(
                db[t.name],
                t,
                [(f"length:{c}", F.length(F.rtrim(F.col(c))) > MAX_TEXT) for c in t.text_columns],
            )
            for t in TABLES.values()
            if t.text_columns
        ]
    )


ALL_CHECKS = (
    check_primary_keys,
    check_unique,
    check_not_null,
    check_row_rules,
    check_foreign_keys,
    check_enums,
    check_lengths,
)


def _row_local_rules(table: str) -> list[tuple[str, Column]]:
    """(rule name, failed test) for every rule decidable from one row of ``table``: NOT NULL,
    CHECK, enum and length rules, named as the separate checks name them."""
    spec = TABLES[table]
    tests: list[tuple[str, Column]] = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.required]
    tests += [(name, ~F.coalesce(test, F.lit(True))) for t, name, test in row_rules() if t == table]
    if spec.enum:
        column, labels = spec.enum
        tests.append((f"enum:{column}", F.col(column).isNotNull() & ~F.col(column).isin(*labels)))
    tests += [(f"length:{c}", F.length(F.rtrim(F.col(c))) > MAX_TEXT) for c in spec.text_columns]
    return tests


def all_violations(db: Db) -> DataFrame:
    """Every violation of every schema rule, repeats kept: the same rows as the union of all
    checks. Row-local rules are evaluated in one pass per table; keys, uniqueness and
    references need aggregations and joins."""
    row_local = [_flag_rules(db[name], spec, _row_local_rules(name)) for name, spec in TABLES.items()]
    return _union(row_local + [check_primary_keys(db), check_unique(db), check_foreign_keys(db)])


def mark_quarantined(db: Db, violations: DataFrame, table: str) -> DataFrame:
    """Rows of ``table`` with ``state`` = 'quarantine' when a violation of this table names
    their first column (a NULL key matches a NULL row_key), else 'clean'."""
    spec = TABLES[table]
    bad_keys = (
        violations.filter(F.col("table_name") == table)
        .select(F.col("row_key").alias("_bad_key"))
        .distinct()
        .withColumn("_bad", F.lit(True))
    )
    df = db[table]
    marked = df.join(bad_keys, df[spec.key].cast("long").eqNullSafe(bad_keys["_bad_key"]), "left")
    quarantined = F.col("_bad").isNotNull() | F.col(spec.key).isNull()
    return marked.select(
        *[df[c] for c in df.columns], F.when(quarantined, F.lit("quarantine")).otherwise(F.lit("clean")).alias("state")
    )


def split_clean(db: Db, violations: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) rows of ``table``."""
    marked = mark_quarantined(db, violations, table)
    clean = marked.filter(F.col("state") == "clean").drop("state")
    quarantined = marked.filter(F.col("state") == "quarantine").drop("state")
    return clean, quarantined


def apply_defaults(table: str, rows: DataFrame, today: str | dt.date) -> DataFrame:
    """Adds each omitted column that has a declared default. Columns present in ``rows`` pass
    unchanged, NULLs included (an explicit NULL is not a missing value)."""
    day = today if isinstance(today, dt.date) else dt.date.fromisoformat(today)
    spec = ALL_TABLES[table]
    types = {f.name: f.dataType for f in spec.schema.fields}
    out = rows
    for column, value in spec.defaults.items():
        if column not in rows.columns:
            literal = F.lit(day) if value is TODAY else F.lit(value)
            out = out.withColumn(column, literal.cast(types[column]))
    return out


def filled_defaults(
    table: str, rows: DataFrame, today: str | dt.date, key: str | None = None, label: str | None = None
) -> DataFrame:
    """What ``apply_defaults`` filled, one row per input row and filled column:
    (table_name, row_key, column_name, value as text). ``label`` names the input in
    table_name when it is not the table itself (a feed of the table's rows)."""
    spec = ALL_TABLES[table]
    key = key or spec.key
    filled = [c for c in spec.defaults if c not in rows.columns]
    completed = apply_defaults(table, rows, today)
    frames = [
        completed.select(
            F.lit(label or table).alias("table_name"),
            F.col(key).cast("long").alias("row_key"),
            F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"),
        )
        for c in filled
    ]
    return _union(frames)


def guard_booking_dates(changes: DataFrame) -> DataFrame:
    """Booking changes (one per distinct seq, any op) whose check-out is not after check-in."""
    return (
        changes.dropDuplicates(["seq"])
        .filter(F.col("check_out_date") <= F.col("check_in_date"))
        .select("seq", "booking_id", "check_in_date", "check_out_date")
    )


def guard_client_emails(db: Db, changes: DataFrame) -> DataFrame:
    """Guest changes (one per distinct seq) whose email already belongs to a different stored
    guest. Stored emails are reduced to their lowest and highest owner id first, so the check
    is one equi-join on email however many guests share it."""
    owners = (
        db["guests"]
        .filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.min("client_id").alias("lo"), F.max("client_id").alias("hi"))
    )
    c = changes.dropDuplicates(["seq"]).filter(F.col("email").isNotNull())
    return (
        c.join(owners, "email")
        .filter((F.col("lo") != F.col("client_id")) | (F.col("hi") != F.col("client_id")))
        .select("seq", "client_id", "email")
    )


def check_history_intervals(history: DataFrame) -> DataFrame:
    """Rooms whose status history has several current rows ('open_rows') or rows sharing a
    day ('overlap'). Rows with valid_to <= valid_from are ignored.

    Overlaps come from one ordered pass per room, with no pairs formed: in (valid_from,
    history_id) order, a row overlaps an earlier row when the furthest end seen before it
    passes its start, and a later row when the next start comes before its end. The pass runs
    in two levels so that one room with a very long history is not one task: rows are ordered
    within (room, month of valid_from) buckets, and each bucket takes the furthest end and the
    next start across bucket borders from a per-room table of bucket summaries, which has at
    most one row per month.
    """
    rows = history.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    rows = rows.select(
        "room_id",
        "history_id",
        "valid_from",
        F.coalesce(F.col("valid_to"), F.lit(dt.date(9999, 12, 31))).alias("_end"),
        F.trunc("valid_from", "month").alias("_bucket"),
    )
    in_bucket = Window.partitionBy("room_id", "_bucket").orderBy("valid_from", "history_id")
    local = rows.select(
        "*",
        F.max("_end").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_local_prev_end"),
        F.lead("valid_from").over(in_bucket).alias("_local_next_start"),
    )
    buckets = rows.groupBy("room_id", "_bucket").agg(
        F.max("_end").alias("_bucket_end"), F.min("valid_from").alias("_bucket_start")
    )
    across = Window.partitionBy("room_id").orderBy("_bucket")
    carry = buckets.select(
        "room_id",
        "_bucket",
        F.max("_bucket_end").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_end"),
        F.lead("_bucket_start").over(across).alias("_next_bucket_start"),
    )
    swept = local.join(carry, ["room_id", "_bucket"]).select(
        "room_id",
        "history_id",
        "valid_from",
        "_end",
        F.greatest("_local_prev_end", "_carry_end").alias("_prev_end"),
        F.coalesce("_local_next_start", "_next_bucket_start").alias("_next_start"),
    )
    overlap = swept.filter(
        (F.col("_prev_end") > F.col("valid_from")) | (F.col("_next_start") < F.col("_end"))
    ).select("room_id", "history_id", F.lit("overlap").alias("rule"))
    open_rows = history.filter(F.col("valid_to").isNull())
    multi = (
        open_rows.groupBy("room_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("room_id")
    )
    several = open_rows.join(multi, "room_id", "left_semi").select(
        "room_id", "history_id", F.lit("open_rows").alias("rule")
    )
    return overlap.unionByName(several).distinct()


def row_failures(table: str, rows: DataFrame) -> Column:
    """Array of the per-row rules ``rows`` of ``table`` break: NOT NULL, CHECK, enum and length
    rules, and a NULL key."""
    tests = _row_local_rules(table) + [("primary_key_null", F.col(TABLES[table].key).isNull())]
    names = F.array(*[F.when(failed, F.lit(name)) for name, failed in tests])
    return F.filter(names, lambda x: x.isNotNull())
