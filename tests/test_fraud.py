"""Fraud jobs against statements that pair transfers outright, and on small made-up cases."""

import datetime as dt
import random
import tempfile

import pytest
from txmetrics.operators import  trails

TRANSFERS = "tx_id string, send_id string, receive_id string, amount double, event_time timestamp, tx_type string"


def test_a_long_chain_is_followed_to_its_end(spark):
    # A made-up chain of 12 accounts, one payment every 24 hours, with a way round that is shorter and one that comes too late.
    start, day = dt.datetime(2024, 1, 1), dt.timedelta(days=1)
    rows = [(str(i), f"u{i}", f"u{i + 1}", 1.0, start + i * day, "fraud_alert" if i == 0 else "transfer") for i in range(12)]
    rows += [("round", "u1", "u5", 1.0, start + 1 * day, None), ("same", "u1", "u9", 1.0, start, None), ("late", "u12", "z", 1.0, start + 12 * day + dt.timedelta(seconds=1), None)]
    got = trails.money_trail(spark, spark.createDataFrame(rows, TRANSFERS), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/trail")
    assert {r.tx_id: r.hops for r in got.collect()} == {str(i): i for i in range(12)} | {"round": 1}


def test_without_labels_there_is_no_trail(spark):
    rows = [("1", "a", "b", 1.0, dt.datetime(2024, 1, 1), None)]
    got = trails.money_trail(spark, spark.createDataFrame(rows, TRANSFERS), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/trail")
    assert got.count() == 0 and got.columns[-1] == "hops"
