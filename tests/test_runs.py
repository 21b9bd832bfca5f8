"""Multi-step runs: the analysis charts and the generation unit."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from innkeep.operators import analyses
from innkeep.plans import runs
from innkeep.schema import ALL_TABLES, CONFIRMED, FREE
from innkeep.sources.tables import read_tables

ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32()}


def write_tables(folder, tables: dict[str, list[tuple]]) -> None:
    """Writes invented rows as one Parquet file per table."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        spec = ALL_TABLES[name]
        schema = pa.schema([(f.name, ARROW[f.dataType.simpleString()]) for f in spec.schema.fields])
        columns = list(zip(*rows)) if rows else [[] for _ in spec.columns]
        pq.write_table(pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema),
                       folder / f"{name}.parquet")


def test_charts_are_the_three_analyses(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    got = Counter(tuple(r) for r in runs.hypothesis_charts_run(spark, folder, str(tmp_path / "charts")).collect())
    db = read_tables(spark, folder, ["bookings", "rooms", "hotels", "reviews"])
    facts = analyses.booking_facts(db)
    want = Counter()
    for r in analyses.rating_distribution(analyses.review_facts(db)).collect():
        want[("rating_by_stars", str(r.stars), r.n, r.median)] += 1
    for r in analyses.cancellations_by_price(spark, facts).collect():
        want[("cancel_by_price", r.label, r.bookings_count, r.cancellation_pct)] += 1
    for r in analyses.monthly_seasonality(facts).collect():
        want[("bookings_by_month", str(r.month), r.bookings_count, None)] += 1
    assert got == want


def small_tables(open_from: dt.date) -> dict[str, list[tuple]]:
    # An invented hotel with ten rooms, each with a current free history row from open_from.
    return {
        "guests": [(1, "a", "b", "a@b.test")],
        "rooms": [(r, 1, None, 1000, 2) for r in range(1, 11)],
        "bookings": [(5, 1, 1, dt.date(2024, 1, 1), dt.date(2024, 1, 2), 100, CONFIRMED)],
        "room_status_history": [(r, r, FREE, open_from, None) for r in range(1, 11)],
    }


def test_generation_unit_is_written_whole(spark, tmp_path):
    folder = tmp_path / "ok"
    write_tables(folder, small_tables(dt.date(2020, 1, 1)))
    out = str(tmp_path / "out_ok")
    got = dict(tuple(r) for r in runs.generate_data_run(spark, str(folder), out).collect())
    confirmed = spark.read.parquet(f"{out}/decisions").filter(f"status = '{CONFIRMED}'").count()
    assert got == {"guests": 200, "bookings": 401, "room_status_history": confirmed}
    assert spark.read.parquet(f"{out}/bookings").count() == 402
    assert spark.read.parquet(f"{out}/room_status_history").count() == 10 + confirmed


def test_generation_unit_is_refused_whole(spark, tmp_path):
    folder = tmp_path / "refused"
    write_tables(folder, small_tables(dt.date(2030, 1, 1)))  # every room's current row starts later
    out = str(tmp_path / "out_refused")
    got = dict(tuple(r) for r in runs.generate_data_run(spark, str(folder), out).collect())
    assert got == {"guests": 200, "bookings": 0, "room_status_history": 0}
    assert spark.read.parquet(f"{out}/guests").count() == 201
    assert spark.read.parquet(f"{out}/rejected").count() > 0
