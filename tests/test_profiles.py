import pytest

from tests.compare import assert_same, duckdb_result
from txmetrics.plans import profiles

CASES = [
    ("user_profile", ["user_id"]),
    ("user_profile_trailing", ["user_id"]),
    ("user_profile_all_users", ["user_id"]),
    ("window_panel", ["label", "window_start", "user_id", "direction"]),
]


@pytest.mark.parametrize("name,key", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, key, folder):
    tables = f"{data_root}/{folder}"
    job = getattr(profiles, name)
    sql = getattr(profiles, f"{name.upper()}_SQL")
    assert_same(job(spark, tables), duckdb_result(tables, sql), key)


def test_dashboard_profile_equals_batch_profile(spark, sf001):
    got = sorted(tuple(r) for r in profiles.analyst_dashboard(spark, sf001).collect())
    expected = sorted(tuple(r) for r in profiles.user_profile(spark, sf001).collect())
    assert got == expected
