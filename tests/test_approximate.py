"""Approximate aggregates stay within their stated error against exact brute-force answers."""

import bisect
from collections import defaultdict

import duckdb

from innkeep.plans import jobs


def test_distinct_guests_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.month: (r.bookings_count, r.distinct_guests) for r in jobs.approx_distinct_guests_by_month(spark, folder).collect()}
    exact = duckdb.connect().execute(
        f"SELECT strftime(check_in_date, '%Y-%m'), count(*), count(DISTINCT client_id) "
        f"FROM '{folder}/bookings.parquet' GROUP BY 1"
    ).fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, count, distinct in exact:
        assert got[month][0] == count
        assert abs(got[month][1] - distinct) <= 0.05 * distinct


def test_price_quartiles_within_one_percent_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = duckdb.connect().execute(
        f"SELECT h.stars, b.total_price FROM '{folder}/bookings.parquet' b "
        f"JOIN '{folder}/rooms.parquet' r ON b.room_id = r.room_id JOIN '{folder}/hotels.parquet' h ON r.hotel_id = h.hotel_id"
    ).fetchall()
    by_class = defaultdict(list)
    for stars, price in rows:
        by_class[stars].append(price)
    got = jobs.approx_price_quartiles(spark, folder).collect()
    assert {r.stars for r in got} == set(by_class)
    for r in got:
        values = sorted(by_class[r.stars])
        n = len(values)
        assert r.n == n
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert v in set(values)
            assert bisect.bisect_left(values, v) <= (p + 0.01) * n
            assert bisect.bisect_right(values, v) >= (p - 0.01) * n
