"""Inserts into an empty database under all of the schema's constraints.

A table's rows are judged at once, not one by one. Rules that need only the row or its parents come
first; the rows that pass them compete for keys and emails, in the order of their keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.operators.integrity import row_failures
from innkeep.schema import TABLES
from innkeep.session import checkpoint_root

Db = dict[str, DataFrame]


def own_reason(table: str, rows: DataFrame) -> Column:
    """Why a row can't be inserted whatever else is stored: null, length, enum or value."""
    failed = row_failures(table, rows)

    def breaks(*kinds: str) -> Column:
        return F.exists(failed, lambda rule: reduce(Column.__or__, (rule.startswith(kind) for kind in kinds)))

    return (
        F.when(breaks("not_null:", "primary_key_null"), "null").when(breaks("length:"), "length")
        .when(breaks("enum:"), "enum").when(F.size(failed) > 0, "value")
    )


def missing_parents(table: str, rows: DataFrame, accepted: Db) -> Db:
    """For each reference of ``table``, the values in ``rows`` that name no row of ``accepted``."""
    missing = {}
    for ref in TABLES[table].references:
        parents = accepted[ref.parent].select(F.col(TABLES[ref.parent].key).alias(ref.column))
        named = rows.select(ref.column).where(F.col(ref.column).isNotNull())
        missing[ref.column] = named.join(parents, ref.column, "left_anti").distinct()
    return missing


def with_reason(table: str, rows: DataFrame, missing: Db) -> DataFrame:
    """``rows`` with ``reason``: why a row can't be inserted, 'parent' if a reference is among its ``missing``
    ones; null for rows that only other rows of the table can keep out.

    Store ``missing`` first: then the planner sees how few they are, and ``rows`` stay where they are."""
    marked = rows.select("*", own_reason(table, rows).alias("reason"))
    for column, values in missing.items():
        marked = marked.join(values.withColumn("orphan", F.lit(True)), column, "left").select(
            *rows.columns, F.coalesce("reason", F.when(F.col("orphan"), "parent")).alias("reason")
        )
    return marked


def repeated_keys(table: str, marked: DataFrame) -> DataFrame:
    """The keys that several rows without a ``reason`` want."""
    key = TABLES[table].key
    return marked.where("reason IS NULL").groupBy(key).count().where("count > 1").select(key)


def settle(table: str, marked: DataFrame, repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, refused rows as row_key and reason) of a table from ``with_reason``.

    Of rows with one key one is accepted, and an email belongs to the accepted row of the smallest
    key that has it. Repeated rows count one by one. In a table without emails, only rows whose key is
    among its ``repeated_keys`` compete, if these are given."""
    spec = TABLES[table]
    if repeated is not None and not spec.unique:
        free = marked.join(repeated, spec.key, "left_anti").where("reason IS NULL").select(spec.columns)
        accepted, refused = settle(table, marked.where("reason IS NULL").join(repeated, spec.key, "left_semi"))
        own = marked.where("reason IS NOT NULL").select(F.col(spec.key).alias("row_key"), "reason")
        return free.union(accepted.select(spec.columns)), own.union(refused)
    shared = [spec.key, *spec.unique]
    refused = marked.where("reason IS NOT NULL").select(F.col(spec.key).alias("row_key"), "reason")
    groups = marked.where("reason IS NULL").groupBy(*shared).agg(
        F.min(F.struct(*spec.columns)).alias("row"), F.count("*").alias("n")
    )
    if spec.unique:
        (unique,) = spec.unique
        owners = _owners(groups.select(*shared), spec.key, unique).select(unique, F.col(spec.key).alias("owner"))
        groups = groups.join(owners, unique, "left")
        reason = F.when(F.col("owner") <= F.col(spec.key), "email").otherwise("key")
    else:
        groups, reason = groups.withColumn("owner", F.col(spec.key)), F.lit("key")
    taken = F.coalesce(F.col("owner") == F.col(spec.key), F.lit(False))
    spare = groups.select(F.col(spec.key).alias("row_key"), reason.alias("reason"), (F.col("n") - taken.cast("int")).alias("spare"))
    spare = spare.where("spare > 0").select("row_key", "reason", F.explode(F.sequence(F.lit(1), "spare"))).drop("col")
    return groups.where(taken).select("row.*"), refused.union(spare)


def _owners(pairs: DataFrame, key: str, unique: str) -> DataFrame:
    """The pairs accepted when each takes its key and its unique value, in ascending order.

    A pair that comes first for both is accepted, and those that want what it took are out. Each
    pass carries only undecided pairs, and ends with the last of them."""
    checkpoint_root(pairs.sparkSession)
    accepted, left = [], pairs
    while True:
        of_key = left.groupBy(key).agg(F.min(unique).alias("first_unique"))
        of_unique = left.groupBy(unique).agg(F.min(key).alias("first_key"))
        first = left.join(of_key, key).join(of_unique, unique).where((F.col("first_unique") == F.col(unique)) & (F.col("first_key") == F.col(key)))
        accepted.append(first.select(key, unique).checkpoint())
        left = left.join(accepted[-1].select(key), key, "left_anti").join(accepted[-1].select(unique), unique, "left_anti").checkpoint()
        if left.isEmpty():
            return reduce(DataFrame.union, accepted)
