import pytest

from tests.compare import assert_same, duckdb_result
from txmetrics.plans import metrics

CASES = [
    ("lifetime_metrics", ["user_id", "direction"]),
    ("lifetime_rates", ["user_id", "direction"]),
    ("sliding_3h", ["window_start", "user_id", "direction"]),
    ("sliding_7d", ["window_start", "user_id", "direction"]),
    ("sliding_3w", ["window_start", "user_id", "direction"]),
    ("sliding_3mo", ["window_start", "user_id", "direction"]),
    ("latest_window", ["label", "user_id", "direction"]),
    ("trailing_metrics", ["user_id", "direction"]),
    ("counterparty_deltas", ["user_id", "direction", "window_start"]),
    ("user_legs", None),
]


@pytest.mark.parametrize("name,key", CASES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, key, folder):
    tables = f"{data_root}/{folder}"
    job = getattr(metrics, name)
    sql = getattr(metrics, f"{name.upper()}_SQL")
    assert_same(job(spark, tables), duckdb_result(tables, sql), key)
