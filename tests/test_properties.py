"""Property tests: distribution statistics against numpy and pandas on random inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from innkeep.operators import analyses
from innkeep.schema import CANCELLED, COMPLETED

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def box_plot(values: list[int]) -> tuple:
    """Quartiles by linear interpolation and whiskers at the furthest values within 1.5 IQR."""
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    iqr = q3 - q1
    inside_low = [v for v in values if v >= q1 - 1.5 * iqr]
    inside_high = [v for v in values if v <= q3 + 1.5 * iqr]
    low = min(min(inside_low), q1)
    high = max(max(inside_high), q3)
    outliers = sorted({v for v in values if v < low or v > high})
    return float(q1), float(med), float(q3), float(low), float(high), outliers


@SETTINGS
@given(st.lists(st.lists(st.integers(min_value=-1, max_value=7), min_size=1, max_size=40), min_size=1, max_size=4))
def test_rating_distribution_matches_numpy(spark, classes):
    rows = [(r, stars, "c") for stars, ratings in enumerate(classes) for r in ratings]
    facts = spark.createDataFrame(rows, "rating INT, stars INT, city STRING")
    got = {r.stars: r for r in analyses.rating_distribution(facts).collect()}
    for stars, ratings in enumerate(classes):
        row = got[stars]
        want = box_plot(ratings)
        assert row.n == len(ratings)
        assert (row.q1, row.median, row.q3, row.whisker_low, row.whisker_high) == pytest.approx(want[:5])
        assert row.outliers == want[5]


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(min_value=-500, max_value=20000), st.sampled_from([CANCELLED, COMPLETED, None])),
        min_size=1,
        max_size=60,
    ),
    st.integers(min_value=1, max_value=7),
)
def test_price_bands_match_pandas_cut(spark, rows, bins):
    facts = spark.createDataFrame(rows, "room_price INT, status STRING")
    got = {r.band: r for r in analyses.cancellations_by_price(spark, facts, bins=bins).collect()}
    frame = pd.DataFrame(rows, columns=["p", "s"])
    # Interval labels are rounded for display; the edges used for binning come from retbins.
    frame["band"], edges = pd.cut(frame["p"], bins=bins, retbins=True)
    frame["c"] = frame["s"] == CANCELLED
    grouped = frame.groupby("band", observed=False)["c"]
    assert sorted(got) == list(range(1, bins + 1))
    for k, (count, share) in enumerate(zip(grouped.count(), grouped.mean()), start=1):
        assert got[k].bookings_count == count
        assert got[k].low == pytest.approx(edges[k - 1], rel=1e-12, abs=1e-12)
        assert got[k].high == pytest.approx(edges[k], rel=1e-12, abs=1e-12)
        assert got[k].label == f"{int(edges[k - 1])}-{int(edges[k])} руб."
        if count:
            assert got[k].cancellation_pct == pytest.approx(share * 100)
        else:
            assert got[k].cancellation_pct is None
