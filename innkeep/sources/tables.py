"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from innkeep.schema import ALL_TABLES, TABLES

Db = dict[str, DataFrame]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder`` read with its declared schema (never inferred).

    Parquet column pruning and filter pushdown still apply to the returned DataFrame.
    """
    spec = ALL_TABLES[name]
    return spark.read.schema(spec.schema).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names: Iterable[str] | None = None) -> Db:
    """The named tables of ``folder`` (default: the eight stored tables) as a name → DataFrame map."""
    return {n: read_table(spark, folder, n) for n in (names or TABLES)}
