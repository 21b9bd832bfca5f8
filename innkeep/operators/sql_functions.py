"""The availability check and the booking count as Spark SQL functions.

For SQL users: after ``register_sql_functions(spark, db)``, a query can call
``room_available(room_id, check_in, check_out)`` and ``client_booking_count(client_id)`` on
any column arguments. Spark turns the subqueries in their bodies into joins on room_id and
client_id. The DataFrame operators in ``lookups`` are the better choice for large request
sets, since they join on (room, night) instead of comparing all stays of a room.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innkeep.schema import CANCELLED


def register_sql_functions(spark: SparkSession, db: dict[str, DataFrame], view: str = "innkeep_bookings") -> None:
    """Publishes the bookings table as temporary view ``view`` and defines both functions over it."""
    db["bookings"].createOrReplaceTempView(view)
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION room_available(room BIGINT, arrive DATE, depart DATE)
        RETURNS BOOLEAN
        RETURN NOT EXISTS (
            SELECT 1 FROM {view} b
            WHERE b.room_id = room AND b.status IS NOT NULL AND b.status <> '{CANCELLED}'
              AND b.check_in_date < depart AND b.check_out_date > arrive)
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION client_booking_count(client BIGINT)
        RETURNS INT
        RETURN (SELECT count(*) FROM {view} b WHERE b.client_id = client)
        """
    )
