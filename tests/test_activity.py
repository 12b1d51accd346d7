import pytest

from tests.compare import assert_same, duckdb_result
from txmetrics.plans import activity

CASES = [
    ("recent_activity", None),
    ("last_seen_users", ["user_id"]),
    ("recent_users", ["user_id"]),
    ("last_seconds", None),
    ("anomaly_threshold", None),
    ("anomaly_flags", None),
    ("anomaly_flags_small_sample", None),
    ("activity_panel", None),
]


@pytest.mark.parametrize("name,key", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, key, folder):
    tables = f"{data_root}/{folder}"
    job = getattr(activity, name)
    sql = getattr(activity, f"{name.upper()}_SQL")
    assert_same(job(spark, tables), duckdb_result(tables, sql), key)


def test_last_seconds_falls_back_after_an_idle_hour(spark, sf001):
    import datetime as dt

    from txmetrics.operators.recent import latest_event_time
    from txmetrics.sources.tables import read_history

    later = latest_event_time(read_history(spark, sf001)) + dt.timedelta(hours=1)
    rows = activity.last_seconds(spark, sf001, as_of=later).collect()
    newest = activity.recent_activity(spark, sf001).collect()[:50]
    assert rows == newest


def test_approx_flags_stay_within_the_rank_band(spark, sf001):
    from txmetrics.operators.quantiles import exact_percentile
    from txmetrics.sources.tables import read_history

    history = read_history(spark, sf001)
    low = exact_percentile(history, "amount", 0.94)
    high = exact_percentile(history, "amount", 0.96)
    rows = activity.approx_anomaly_flags(spark, sf001).collect()
    for r in rows:
        if r.tx_type == "fraud_alert":
            assert r.anomaly == "FRAUD"
        elif r.amount != r.amount:
            assert r.anomaly == ""
        elif r.amount >= high:
            assert r.anomaly == "HIGH"
        elif r.amount < low:
            assert r.anomaly == ""
    flagged = [r.amount for r in rows if r.anomaly == "HIGH"]
    plain = [r.amount for r in rows if r.anomaly == "" and r.amount == r.amount]
    assert not flagged or not plain or min(flagged) > max(plain)


def test_exact_percentile_matches_numpy_with_skew_and_infinities(spark):
    import numpy as np

    from txmetrics.operators.quantiles import exact_percentile

    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(100, 50, 30_000).round(2), np.full(20_000, 42.0), [np.inf, -np.inf, 1e9]])
    df = spark.createDataFrame([(float(v),) for v in values] + [(float("nan"),), (None,)], "v double")
    for q in (0.25, 0.5, 0.95, 0.999):
        expected = np.quantile(values, q)
        got = exact_percentile(df, "v", q)
        assert got == pytest.approx(expected, rel=1e-12), q
    assert exact_percentile(df, "v", 0.0) == float("-inf")
    assert exact_percentile(df, "v", 1.0) == float("inf")
