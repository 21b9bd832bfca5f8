"""Jobs on large tables: what they shuffle and hold is as large as the stays, not as their nights or groupings."""

from __future__ import annotations

from innkeep.functions.intervals import occupied_runs
from innkeep.operators.analyses import daily_occupancy, hotel_kpis_by_month
from innkeep.operators.booking_history import booking_history
from innkeep.operators.occupancy_history import rebuild_room_history
from innkeep.operators.revenue import revenue_cube
from innkeep.schema import CONFIRMED

from fixtures import D, make_db


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def stays_db(spark):
    return make_db(
        spark,
        hotels=[(1, "H", 5, "C", "h@h.test")],
        rooms=[(100, 1, "R", 5, 1), (101, 1, "S", 5, 1)],
        bookings=[(1, 1, 100, D(2024, 1, 30), D(2024, 2, 3), 10, CONFIRMED), (2, 1, 100, D(2024, 1, 31), D(2024, 2, 2), 3, CONFIRMED),
                  (3, 1, 100, D(2024, 2, 3), D(2024, 2, 4), 7, CONFIRMED), (3, 1, 101, D(2024, 2, 2), D(2024, 2, 5), 10, CONFIRMED)],
        payments=[(1, 1, 5, D(2024, 1, 1)), (2, 3, 5, D(2024, 1, 1)), (3, 3, 5, D(2024, 2, 1))],
    )


def test_runs_join_stays_that_overlap_or_touch(spark):
    stays = [(1, D(2024, 1, 1), D(2024, 1, 9)), (1, D(2024, 1, 2), D(2024, 1, 3)), (1, D(2024, 1, 9), D(2024, 1, 10)),
             (1, D(2024, 1, 12), D(2024, 1, 13)), (1, D(2024, 1, 20), D(2024, 1, 20)), (2, D(2024, 1, 3), D(2024, 1, 4))]
    runs = occupied_runs(spark.createDataFrame(stays, "k INT, a DATE, b DATE"), "k", "a", "b")
    assert sorted(map(tuple, runs.collect())) == [
        (1, D(2024, 1, 1), D(2024, 1, 10)), (1, D(2024, 1, 12), D(2024, 1, 13)), (2, D(2024, 1, 3), D(2024, 1, 4)),
    ]


def test_rebuilt_history_lists_no_nights(spark, capsys):
    assert "sequence(" not in plan(rebuild_room_history(stays_db(spark)), capsys)


def test_occupancy_lists_nights_after_the_hotels_are_added_up(spark, capsys):
    db = stays_db(spark)
    got = [tuple(r)[1:4] for r in daily_occupancy(db).orderBy("night").collect()]
    assert got == [(D(2024, 1, 30), 1, 2), (D(2024, 1, 31), 1, 2), (D(2024, 2, 1), 1, 2), (D(2024, 2, 2), 2, 2), (D(2024, 2, 3), 2, 2), (D(2024, 2, 4), 1, 2)]
    above, _, below = plan(daily_occupancy(db), capsys).partition("explode(sequence(")
    assert "Window" in below and "Window" not in above


def test_monthly_figures_split_stays_by_month_not_by_night(spark, capsys):
    db = stays_db(spark)
    got = [tuple(r) for r in hotel_kpis_by_month(db).select("month", "occupied_nights", "revenue", "adr").orderBy("month").collect()]
    assert got == [(D(2024, 1, 1), 2, 6.5, 6.5 / 3), (D(2024, 2, 1), 6, 23.5, 23.5 / 7)]
    assert "INTERVAL '1' MONTH" in plan(hotel_kpis_by_month(db), capsys)


def test_revenue_groupings_hold_no_bookings(spark, capsys):
    db = stays_db(spark)
    total = revenue_cube(db).where("all_cities AND all_stars AND all_room_types AND all_months").collect()
    assert [tuple(r)[-3:] for r in total] == [(25, 5, 2)]
    of_rooms = revenue_cube(db).where("all_cities AND all_stars AND NOT all_room_types AND all_months").orderBy("room_type").collect()
    assert [tuple(r)[-3:] for r in of_rooms] == [(15, 3, 2), (10, 2, 1)]
    expanded = [line for line in plan(revenue_cube(db), capsys).splitlines() if "Expand" in line]
    assert expanded and not any("booking_id" in line for line in expanded)


def test_stored_bookings_are_shuffled_once_for_their_history(spark, capsys):
    db = stays_db(spark)
    decisions = db["bookings"].selectExpr("*", "1L seq", "true accepted").limit(0)
    changes = spark.createDataFrame([], "seq BIGINT, changed_at TIMESTAMP")
    found = booking_history(db["bookings"].union(db["bookings"]), decisions, changes)
    assert sorted((r.booking_id, r.version) for r in found.collect()) == [(1, 1), (2, 1), (3, 1), (3, 1)]
    assert "hashpartitioning(booking_id" in plan(found, capsys) and "REPARTITION_BY_COL" in plan(found, capsys)
