"""Typed bulk loads: Parquet and CSV exports into managed tables.

Schemas are declared, never inferred. A load validates every input before it replaces any
table, so a schema or type mismatch in one input leaves all tables as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innkeep.schema import ALL_TABLES, TABLES
from innkeep.sources.tables import table_path


class SchemaMismatch(ValueError):
    pass


NO_MARKER = "\uffff"  # not a character, so no value is taken for missing by its text


# The join key each managed table is bucketed on when a load asks for buckets: bookings and
# the status history meet rooms on room_id, payments meet bookings on booking_id, reviews and
# services meet hotels on hotel_id. Tables bucketed alike on a key join without a shuffle.
BUCKET_KEYS = {
    "hotels": "hotel_id",
    "guests": "client_id",
    "rooms": "room_id",
    "bookings": "room_id",
    "payments": "booking_id",
    "reviews": "hotel_id",
    "hotel_services": "hotel_id",
    "room_status_history": "room_id",
}


def _check_schema(name: str, found: T.StructType) -> None:
    expected = ALL_TABLES[name].schema
    want = [(f.name, f.dataType) for f in expected.fields]
    got = [(f.name, f.dataType) for f in found.fields]
    if want != got:
        raise SchemaMismatch(f"{name}: expected {expected.simpleString()}, found {found.simpleString()}")


def read_validated(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``; raises SchemaMismatch unless its columns and
    types are exactly the declared ones, in order."""
    df = spark.read.parquet(table_path(folder, name))
    _check_schema(name, df.schema)
    return df


def load_tables(
    spark: SparkSession,
    folder: str,
    database: str = "innkeep",
    names: list[str] | None = None,
    location: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Loads the stored tables of ``folder`` into managed tables of ``database`` (created at
    ``location`` when given), replacing them. All inputs are read to the end first, so that a
    file with a value of another type fails the load before any table is replaced; nothing is
    dropped, trimmed or deduplicated. With ``buckets``, each table is bucketed and sorted on
    its ``BUCKET_KEYS`` column into that many buckets. Returns (table_name, rows_loaded) read
    back from the managed tables."""
    names = names or list(TABLES)
    frames = {n: read_validated(spark, folder, n) for n in names}
    for df in frames.values():
        df.write.format("noop").mode("overwrite").save()
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for n, df in frames.items():
        writer = df.write.mode("overwrite").format("parquet")
        if buckets:
            writer = writer.bucketBy(buckets, BUCKET_KEYS[n]).sortBy(BUCKET_KEYS[n])
        writer.saveAsTable(f"{database}.{n}")
    counts = [
        spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(n).alias("table_name"), "rows_loaded"
        )
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def load_csv(spark: SparkSession, table: str, path: str, null_marker: str = "\\N") -> DataFrame:
    """A CSV export with a header, read with the table's declared schema by column position.

    Doubled quotes inside quoted fields are one quote. A malformed value fails the load
    instead of becoming NULL, and a quoted empty string stays an empty string. An empty field
    without quotes is NULL, and so is ``null_marker`` unless that is empty. Values may hold line
    breaks, so a task reads a whole file."""
    return (
        spark.read.schema(ALL_TABLES[table].schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", null_marker or NO_MARKER)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
        .option("multiLine", True)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, null_marker: str = "\\N") -> None:
    """Exports ``df`` as CSV with a header in the layout ``load_csv`` reads back unchanged:
    quotes doubled inside quoted fields, NULL written as ``null_marker``, empty strings quoted,
    surrounding spaces kept (the writer would trim them by default) and dates in ISO form."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_marker)
        .option("emptyValue", '""')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def load_history_csv(spark: SparkSession, path: str, null_marker: str = "NULL") -> DataFrame:
    """The status-history export, where the text NULL marks a missing value (an open row)."""
    return load_csv(spark, "room_status_history", path, null_marker=null_marker)


def load_csv_tables(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Loads the eight tables from the CSV exports in ``folder`` (one folder or file for each table
    name) and writes them as Parquet below ``out``. All files are read to the end first, so a
    malformed line fails the load before a table is replaced. Returns what arrived in each column:
    (table_name, column_name, rows_loaded, null_values, characters of the other values as text)."""
    frames = {name: load_csv(spark, name, f"{folder}/{name}", null_marker="") for name in TABLES}
    frames["room_status_history"] = load_history_csv(spark, f"{folder}/room_status_history")
    for df in frames.values():
        df.write.format("noop").mode("overwrite").save()
    arrived = []
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        arrived.append(_column_totals(name, spark.read.parquet(f"{out}/{name}")))
    return reduce(DataFrame.union, arrived)


def _column_totals(name: str, df: DataFrame) -> DataFrame:
    totals = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("rows_loaded"),
            F.count_if(F.col(column).isNull()).alias("null_values"),
            F.coalesce(F.sum(F.length(F.col(column).cast("string"))), F.lit(0)).alias("characters"),
        )
        for column in df.columns
    ]
    return df.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def reset_tables(spark: SparkSession, database: str = "innkeep") -> DataFrame:
    """Drops the stored tables of ``database`` if present and recreates them empty; returns
    (table_name, column_name, data_type) of what was created."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for name, spec in TABLES.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.createDataFrame([], spec.schema).write.format("parquet").saveAsTable(f"{database}.{name}")
        rows.extend((name, f.name, f.dataType.simpleString()) for f in spark.table(f"{database}.{name}").schema)
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, data_type STRING")
