"""Price levels against all ways to cut short series. All prices are made up."""

import datetime as dt
import random
from itertools import combinations
from math import log

import pytest

from innkeep.operators.price_breaks import period_lengths, price_breaks_by_hotel
from innkeep.schema import CANCELLED, CONFIRMED

from fixtures import ROOMS, make_db

D = dt.date


def cost(prices, cuts):
    n, total = len(prices), 0
    steps = [(a - b) ** 2 for a, b in zip(prices, prices[1:])]
    for a, b in zip([0, *cuts], [*cuts, n]):
        mean = sum(prices[a:b]) / (b - a)
        total += sum((p - mean) ** 2 for p in prices[a:b])
    return total + len(cuts) * 3 * log(n) * (sum(steps) / len(steps) / 2 if steps else 0)


def test_cuts_cost_least_of_all():
    rng, several = random.Random(8), 0
    for _ in range(300):
        n = rng.randint(1, 10)
        level = [rng.choice([100, 900]) if i == n // 2 else 0 for i in range(n)]
        prices = [500 + sum(level[: i + 1]) + rng.randint(0, 20) for i in range(n)]
        lengths = period_lengths(prices)
        cuts = [sum(lengths[:i]) for i in range(1, len(lengths))]
        least = min(cost(prices, own) for k in range(n) for own in combinations(range(1, n), k))
        assert sum(lengths) == n and cost(prices, cuts) == pytest.approx(least, abs=1e-6)
        several += len(lengths) > 1
    assert several > 50
    assert period_lengths([0.1] * 40) == [40]


def test_periods_of_a_hotel(spark):
    months = [D(2024 + i // 12, i % 12 + 1, 5) for i in range(16) if i != 4]
    bookings = [(i, 1, 100 + i % 2, day, day + dt.timedelta(2), 200 + i % 3 if i < 9 else 900 + i % 3, CONFIRMED) for i, day in enumerate(months)]
    ignored = [(90, 1, 100, D(2024, 1, 1), D(2024, 1, 2), 10**6, CANCELLED), (91, 1, 100, D(2024, 1, 2), D(2024, 1, 2), 10**6, CONFIRMED)]
    one = (92, 1, 103, D(2024, 3, 31), D(2024, 4, 3), 100, CONFIRMED)
    got = sorted(map(tuple, price_breaks_by_hotel(make_db(spark, rooms=ROOMS, bookings=bookings + ignored + [one])).collect()))
    assert [row[:5] for row in got] == [
        (1, 1, D(2024, 1, 1), D(2024, 10, 1), 9), (1, 2, D(2024, 11, 1), D(2025, 4, 1), 6), (3, 1, D(2024, 3, 1), D(2024, 3, 1), 1),
    ]
    assert [row[5] for row in got] == pytest.approx([100.5, 450.5, 100 / 3])
