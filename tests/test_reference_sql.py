"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from innkeep import sql
from innkeep.plans import jobs

from compare import assert_same_rows, duckdb_over

# Jobs whose result has a reference statement; ordered jobs with LIMIT compare the top rows.
NAMES = sql.names()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_over(folder)


# On the odd copy, history ids repeat: two current rows of a room can tie on (valid_from,
# history_id), and either row is a right answer, so that comparison is skipped there.
TIES_ON_REPEATED_KEYS = {"current_room_status"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, con, name):
    if folder.endswith("odd") and name in TIES_ON_REPEATED_KEYS:
        pytest.skip("ties on repeated keys")
    job = getattr(jobs, name)
    got = job(spark, folder).collect()
    want = con.execute(sql.reference_sql(name)).fetchall()
    assert_same_rows(got, want)
