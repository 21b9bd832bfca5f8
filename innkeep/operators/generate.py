"""Synthetic guests and bookings, generated as distributed jobs.

Every drawn value comes from a 64-bit hash of (row id, seed, column name) rather than from a
random generator, so the same parameters give the same rows under any partitioning, on any
cluster size, and after any task retry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.sequence import number_rows
from innkeep.schema import CANCELLED, COMPLETED, CONFIRMED

# Russian given names and family names used for synthetic guests (male and female forms).
MALE_FIRST_NAMES = [
    "Александр", "Алексей", "Андрей", "Антон", "Артём", "Борис", "Вадим", "Василий",
    "Виктор", "Владимир", "Геннадий", "Григорий", "Дмитрий", "Евгений", "Иван", "Игорь",
    "Кирилл", "Константин", "Максим", "Михаил", "Николай", "Олег", "Павел", "Пётр",
    "Роман", "Сергей", "Степан", "Тимофей", "Фёдор", "Юрий",
]
FEMALE_FIRST_NAMES = [
    "Алина", "Анастасия", "Анна", "Валентина", "Валерия", "Вера", "Виктория", "Галина",
    "Дарья", "Екатерина", "Елена", "Елизавета", "Жанна", "Зоя", "Ирина", "Ксения",
    "Лариса", "Любовь", "Людмила", "Маргарита", "Марина", "Мария", "Надежда", "Наталья",
    "Нина", "Ольга", "Полина", "Светлана", "Татьяна", "Юлия",
]
MALE_LAST_NAMES = [
    "Иванов", "Смирнов", "Кузнецов", "Попов", "Васильев", "Петров", "Соколов", "Михайлов",
    "Новиков", "Фёдоров", "Морозов", "Волков", "Алексеев", "Лебедев", "Семёнов", "Егоров",
    "Павлов", "Козлов", "Степанов", "Николаев", "Орлов", "Андреев", "Макаров", "Никитин",
    "Захаров", "Зайцев", "Соловьёв", "Борисов", "Яковлев", "Григорьев",
]
FEMALE_LAST_NAMES = [name + "а" for name in MALE_LAST_NAMES]

# Latin spelling of each family name, for e-mail addresses (same order as MALE_LAST_NAMES).
LAST_NAMES_LATIN = [
    "ivanov", "smirnov", "kuznetsov", "popov", "vasiliev", "petrov", "sokolov", "mikhailov",
    "novikov", "fedorov", "morozov", "volkov", "alekseev", "lebedev", "semenov", "egorov",
    "pavlov", "kozlov", "stepanov", "nikolaev", "orlov", "andreev", "makarov", "nikitin",
    "zakharov", "zaitsev", "solovyov", "borisov", "yakovlev", "grigoriev",
]

EMAIL_DOMAIN = "guests.innkeep.example"


def draw(seed: int, column: str, n: int, key: str = "id") -> Column:
    """A value in 0..n-1 drawn from the hash of (key, seed, column)."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed), F.lit(column)), F.lit(n))


def _pick(values: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def generate_clients(spark: SparkSession, start_id: int, count: int = 200, seed: int = 42) -> DataFrame:
    """``count`` guests with ids start_id .. start_id + count − 1. Emails contain the id, so
    they are unique within the output."""
    ids = spark.range(start_id, start_id + count)
    female = draw(seed, "gender", 2) == 1
    first = F.when(
        female, _pick(FEMALE_FIRST_NAMES, draw(seed, "first_name", len(FEMALE_FIRST_NAMES)))
    ).otherwise(_pick(MALE_FIRST_NAMES, draw(seed, "first_name", len(MALE_FIRST_NAMES))))
    last_index = draw(seed, "last_name", len(MALE_LAST_NAMES))
    last = F.when(female, _pick(FEMALE_LAST_NAMES, last_index)).otherwise(_pick(MALE_LAST_NAMES, last_index))
    email = F.concat(_pick(LAST_NAMES_LATIN, last_index), F.lit("."), F.col("id").cast("string"), F.lit("@" + EMAIL_DOMAIN))
    return ids.select(
        F.col("id").alias("client_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        email.alias("email"),
    )


def next_id(df: DataFrame, column: str) -> int:
    """Largest value of ``column`` + 1 (1 for an empty table): a one-row aggregate."""
    top = df.agg(F.max(column)).first()[0]
    return (top or 0) + 1


def generate_bookings(
    spark: SparkSession,
    rooms: DataFrame,
    guests: DataFrame,
    start_id: int,
    count: int = 401,
    today: str | dt.date = "2025-07-01",
    seed: int = 42,
) -> DataFrame:
    """``count`` bookings from ``start_id``: uniform room from ``rooms`` and guest from
    ``guests``; check-in within 365 days either side of ``today``; 1–21 nights; price
    1,000–100,000; status confirmed, cancelled or completed with weights 0.5, 0.1, 0.4.

    Rooms and guests are numbered densely by id (a distributed numbering) and joined on the
    drawn position, so nothing is collected to the driver."""
    day = today if isinstance(today, dt.date) else dt.date.fromisoformat(today)
    room_ids = number_rows(rooms.select("room_id").distinct(), "room_id", out="_room_pos")
    guest_ids = number_rows(guests.select("client_id").distinct(), "client_id", out="_guest_pos")
    room_count = room_ids.agg(F.count(F.lit(1))).scalar()
    guest_count = guest_ids.agg(F.count(F.lit(1))).scalar()
    ids = spark.range(start_id, start_id + count)
    hashed = ids.select(
        "id",
        (F.pmod(F.xxhash64("id", F.lit(seed), F.lit("room_id")), room_count) + 1).alias("_room_pos"),
        (F.pmod(F.xxhash64("id", F.lit(seed), F.lit("client_id")), guest_count) + 1).alias("_guest_pos"),
        F.date_add(F.lit(day), (draw(seed, "check_in_date", 731) - 365).cast("int")).alias("check_in_date"),
        (draw(seed, "nights", 21) + 1).cast("int").alias("_nights"),
        (draw(seed, "total_price", 99_001) + 1000).cast("int").alias("total_price"),
        draw(seed, "status", 10).alias("_status"),
    )
    status = (
        F.when(F.col("_status") < 5, F.lit(CONFIRMED))
        .when(F.col("_status") < 6, F.lit(CANCELLED))
        .otherwise(F.lit(COMPLETED))
    )
    return (
        hashed.join(room_ids, "_room_pos")
        .join(guest_ids, "_guest_pos")
        .select(
            F.col("id").alias("booking_id"),
            "client_id",
            "room_id",
            "check_in_date",
            F.date_add("check_in_date", F.col("_nights")).alias("check_out_date"),
            "total_price",
            status.alias("status"),
        )
    )
