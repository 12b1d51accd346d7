"""Physical-plan checks: the properties that matter at scale, asserted from explain()."""

import contextlib
import io

from txmetrics.plans import activity, metrics, profiles, streams


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_windows_stay_in_the_jvm_and_scan_the_history_once(spark, sf001):
    plan = _plan(metrics.sliding_7d(spark, sf001))
    assert "EvalPython" not in plan
    # The formatted plan names each node twice: once in the tree, once in the details.
    assert plan.count("Scan parquet") == 2
    # Only the columns the windows need reach the scan.
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "msg_entity" not in read and "tx_id" not in read


def test_revised_windows_are_told_before_windows_get_rows(spark, sf001):
    plan = _plan(streams.late_window_revision(spark, sf001))
    # Comparing two window tables would join them row by row.
    assert "Join" not in plan and plan.count("Scan parquet") == 4


def test_top_k_is_not_a_full_sort(spark, sf001):
    plan = _plan(activity.recent_activity(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_trailing_horizon_reaches_the_scan(spark, sf001):
    plan = _plan(metrics.trailing_metrics(spark, sf001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("event_time" in line for line in pushed)


def test_profile_broadcasts_only_the_capped_user_list(spark, sf001):
    plan = _plan(profiles.user_profile(spark, sf001))
    assert "EvalPython" not in plan
    assert "BroadcastExchange" in plan
