"""Declared model of the lodging database: schemas, keys, references, rules and defaults.

Everything that loading, integrity checks, deletes and writers need to know about a table is
declared here once, as data, so the jobs that use it stay generic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Booking status labels, stored in Russian: confirmed, cancelled, completed.
CONFIRMED = "подтверждено"
CANCELLED = "отменено"
COMPLETED = "завершено"
BOOKING_STATUSES = (CONFIRMED, CANCELLED, COMPLETED)

# Room status labels, stored in Russian: free, occupied.
FREE = "свободен"
OCCUPIED = "занят"
ROOM_STATUSES = (FREE, OCCUPIED)

# Change-feed operations.
INSERT = "insert"
UPDATE = "update"
CHANGE_OPS = (INSERT, UPDATE)

# Longest text a VARCHAR column accepts, in characters.
MAX_TEXT = 200


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child names the first column of ``parent``."""

    column: str
    parent: str
    cascade: bool  # True: deleting the parent deletes the child; False: the child blocks it


@dataclass(frozen=True)
class Table:
    name: str
    ddl: str
    required: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    text_columns: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    enum: tuple[str, tuple[str, ...]] | None = None
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        fields = []
        for part in self.ddl.split(","):
            name, type_name = part.split()
            fields.append(T.StructField(name, _TYPES[type_name], True))
        return T.StructType(fields)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def key(self) -> str:
        return self.columns[0]


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}

# Default marker for "the date of the write"; writers replace it with their ``today``.
TODAY = object()

HOTELS = Table(
    "hotels",
    "hotel_id BIGINT, name STRING, stars INT, city STRING, email STRING",
    required=("name", "city", "email"),
    text_columns=("name", "city", "email"),
    unique=("email",),
)
GUESTS = Table(
    "guests",
    "client_id BIGINT, first_name STRING, last_name STRING, email STRING",
    required=("first_name", "last_name", "email"),
    text_columns=("first_name", "last_name", "email"),
    unique=("email",),
)
ROOMS = Table(
    "rooms",
    "room_id BIGINT, hotel_id BIGINT, room_type STRING, price INT, capacity INT",
    required=("hotel_id", "price", "capacity"),
    references=(Reference("hotel_id", "hotels", cascade=True),),
    text_columns=("room_type",),
)
BOOKINGS = Table(
    "bookings",
    "booking_id BIGINT, client_id BIGINT, room_id BIGINT, check_in_date DATE, "
    "check_out_date DATE, total_price INT, status STRING",
    required=("client_id", "room_id", "check_in_date", "check_out_date", "total_price"),
    references=(
        Reference("client_id", "guests", cascade=False),
        Reference("room_id", "rooms", cascade=False),
    ),
    enum=("status", BOOKING_STATUSES),
    defaults={"status": CONFIRMED},
)
PAYMENTS = Table(
    "payments",
    "payment_id BIGINT, booking_id BIGINT, amount INT, date DATE",
    required=("booking_id", "amount"),
    references=(Reference("booking_id", "bookings", cascade=True),),
    defaults={"date": TODAY},
)
REVIEWS = Table(
    "reviews",
    "review_id BIGINT, hotel_id BIGINT, client_id BIGINT, rating INT, date DATE",
    required=("hotel_id", "client_id", "rating"),
    references=(
        Reference("hotel_id", "hotels", cascade=True),
        Reference("client_id", "guests", cascade=False),
    ),
    defaults={"date": TODAY},
)
HOTEL_SERVICES = Table(
    "hotel_services",
    "service_id BIGINT, hotel_id BIGINT, name STRING, price INT",
    required=("hotel_id", "name", "price"),
    references=(Reference("hotel_id", "hotels", cascade=True),),
    text_columns=("name",),
)
ROOM_STATUS_HISTORY = Table(
    "room_status_history",
    "history_id BIGINT, room_id BIGINT, status STRING, valid_from DATE, valid_to DATE",
    required=("room_id", "valid_from"),
    references=(Reference("room_id", "rooms", cascade=True),),
    enum=("status", ROOM_STATUSES),
    defaults={"status": FREE},
)

# The eight stored tables, parents before children.
TABLES: dict[str, Table] = {
    t.name: t
    for t in (HOTELS, GUESTS, ROOMS, BOOKINGS, PAYMENTS, REVIEWS, HOTEL_SERVICES, ROOM_STATUS_HISTORY)
}

BOOKING_CHANGES = Table(
    "booking_changes",
    BOOKINGS.ddl + ", op STRING, seq BIGINT, changed_at TIMESTAMP",
)
GUEST_CHANGES = Table(
    "guest_changes",
    GUESTS.ddl + ", op STRING, seq BIGINT, changed_at TIMESTAMP",
)
FEEDS: dict[str, Table] = {t.name: t for t in (BOOKING_CHANGES, GUEST_CHANGES)}

ALL_TABLES: dict[str, Table] = {**TABLES, **FEEDS}


def row_rules() -> list[tuple[str, str, Column]]:
    """Per-row value rules as (table, rule name, test). A row fails when its test is false;
    a NULL test passes, as a CHECK constraint does."""
    return [
        ("hotels", "stars_range", F.col("stars").between(1, 5)),
        ("reviews", "rating_range", F.col("rating").between(1, 5)),
        ("rooms", "room_price_positive", F.col("price") > 0),
        ("rooms", "capacity_positive", F.col("capacity") > 0),
        ("bookings", "total_price_positive", F.col("total_price") > 0),
        ("payments", "amount_positive", F.col("amount") > 0),
        ("bookings", "stay_dates", F.col("check_out_date") > F.col("check_in_date")),
        (
            "room_status_history",
            "validity_interval",
            F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")),
        ),
    ]


def children_of(parent: str) -> list[tuple[Table, Reference]]:
    """Tables with a foreign key to ``parent``."""
    return [(t, r) for t in TABLES.values() for r in t.references if r.parent == parent]
