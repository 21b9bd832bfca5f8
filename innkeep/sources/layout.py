"""Search-friendly physical layouts (the role secondary indexes play in a row store).

A copy of a table is range-partitioned and sorted on the search columns, so each Parquet file
and row group covers a narrow, non-overlapping range of those columns. Range filters on the
copy then skip most files and row groups through Parquet min/max statistics, and the filter
is pushed down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.schema import ALL_TABLES

# Rows per output file to aim for; the number of range partitions follows from the row count.
TARGET_ROWS_PER_FILE = 2_000_000


def write_clustered(
    df: DataFrame,
    path: str,
    columns: list[str],
    tiebreak: str | None = None,
    rows_per_file: int = TARGET_ROWS_PER_FILE,
    partitions: int | None = None,
) -> None:
    """Write ``df`` to ``path`` as Parquet, range-partitioned and sorted on ``columns``.

    A range partitioner sends equal keys to one partition; ``tiebreak`` (a unique column) is
    appended to the range and sort keys so that one search value held by very many rows is
    still spread over several files, in the same order."""
    keys = columns + ([tiebreak] if tiebreak else [])
    if partitions is None:
        rows = df.count()
        partitions = max(1, -(-rows // rows_per_file))
    (
        df.repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(ALL_TABLES[table].schema).parquet(path)


def cluster_bookings_by_dates(spark: SparkSession, bookings: DataFrame, path: str) -> DataFrame:
    """Bookings laid out by (check_in_date, check_out_date); returns the copy read back."""
    write_clustered(bookings, path, ["check_in_date", "check_out_date"], tiebreak="booking_id")
    return read_clustered(spark, path, "bookings")


def cluster_reviews_by_hotel_rating(spark: SparkSession, reviews: DataFrame, path: str) -> DataFrame:
    """Reviews laid out by (hotel_id, rating); returns the copy read back."""
    write_clustered(reviews, path, ["hotel_id", "rating"], tiebreak="review_id")
    return read_clustered(spark, path, "reviews")


def cluster_rooms_by_type_price(spark: SparkSession, rooms: DataFrame, path: str) -> DataFrame:
    """Rooms laid out by (room_type, price); returns the copy read back."""
    write_clustered(rooms, path, ["room_type", "price"], tiebreak="room_id")
    return read_clustered(spark, path, "rooms")
