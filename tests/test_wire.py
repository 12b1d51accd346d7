"""Decoding is checked against an independent reading of each record with
Python's json module; encoding by decoding its output again."""

import datetime as dt
import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duckdb_result
from txmetrics.functions.columns import parse_event_time
from txmetrics.functions.schema import RAW_RECORD_SCHEMA
from txmetrics.operators import wire
from txmetrics.plans import wire as jobs
from txmetrics.sources.tables import read_history

FIELDS = ["msg_entity", "app_type", "send_entity", "receive_entity", "send_id", "receive_id", "amount", "date", "tx_type", "tx_id"]


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def expected_reason(value):
    """Brute-force decision for one raw record."""
    if value is None:
        return "null_value", None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if obj.get("send_id") is None:
        return "missing_send_id", None
    if obj.get("receive_id") is None:
        return "missing_receive_id", None
    amount = obj.get("amount")
    if isinstance(amount, str) and amount in ("NaN", "Infinity", "-Infinity"):
        return "non_finite_amount", None
    if isinstance(amount, bool) or not isinstance(amount, (int, float)):
        return "missing_amount", None
    if math.isnan(amount) or math.isinf(amount):
        return "non_finite_amount", None
    return None, obj


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_and_rejects_partition_every_record(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = pq.read_table(f"{tables}/wire_messages.parquet").to_pylist()
    accepted = {(r.partition, r.offset): r for r in jobs.decode_transfers(spark, tables).collect()}
    refused = {(r.partition, r.offset): r.reason for r in jobs.rejected_messages(spark, tables).collect()}
    assert len(accepted) + len(refused) == len(raw)
    for rec in raw:
        key = (rec["partition"], rec["offset"])
        reason, obj = expected_reason(rec["value"])
        if reason:
            assert refused.get(key) == reason, (key, rec["value"][:200] if rec["value"] else None)
            continue
        row = accepted[key]
        for name in FIELDS:
            if name == "amount":
                assert row.amount == float(obj["amount"])
            else:
                assert getattr(row, name) == _text(obj.get(name)), (key, name)


def test_decoding_cases(spark):
    # Hand-made records, one per rule.
    cases = {
        b'{"send_id": "a", "receive_id": "b", "amount": 5, "date": "2024-01-01T12:00:00+02:00"}': None,
        b'{"send_id": 123456, "receive_id": "b", "amount": 1.5}': None,
        b'{"send_id": "", "receive_id": "b", "amount": -3.25, "memo": "x"}': None,
        b'{"send_id": "a", "receive_id": "a", "amount": 1.0, "date": "junk"}': None,
        b'{"send_id": "a", "receive_id": "b", "amount": "12.50"}': "missing_amount",
        b'{"send_id": "a", "receive_id": "b", "Amount": 12.5}': "missing_amount",
        b'{"send_id": "a", "receive_id": "b", "amount": "NaN"}': "non_finite_amount",
        b'{"send_id": "a", "receive_id": "b", "amount": NaN}': "non_finite_amount",
        b'{"send_id": "a", "RECEIVE_ID": "b", "amount": 1}': "missing_receive_id",
        b'{"receive_id": "b", "amount": 1}': "missing_send_id",
        b'[{"send_id": "a", "receive_id": "b", "amount": 1}]': "malformed",
        b'{"send_id": "a", "rec': "malformed",
        b'{"send_id": "a", "receive_id": "b", "amount": 1} trailing': "malformed",
        b'{"send_id": "a", "receive_id": "b", "amount": 1}{"x":1}': "malformed",
        b'{"send_id": "a", "receive_id": "b", "amount": 1},': "malformed",
        b'{"send_id": "a", "receive_id": "b", "amount": 1},"x":1': "malformed",
        b"{'send_id': 'a', 'receive_id': 'b', 'amount': 1}": "malformed",
        b' {"send_id": "a", "receive_id": "b", "amount": 1} ': None,
        b"": "malformed",
        b"\xc3\x28": "malformed",
        None: "null_value",
    }
    rows = [("t", 0, i, dt.datetime(2024, 7, 1), v) for i, v in enumerate(cases)]
    df = spark.createDataFrame(rows, RAW_RECORD_SCHEMA)
    got = {r.offset: r for r in wire.classify(df).collect()}
    for i, (value, reason) in enumerate(cases.items()):
        assert got[i].reason == reason, value
    assert got[0].amount == 5.0 and got[0].event_time == dt.datetime(2024, 1, 1, 10, 0)
    assert got[1].send_id == "123456"
    assert got[3].event_time is None


def test_numbers_in_text_fields_keep_their_text(spark):
    # Made-up messages: numbers written in ways that parsing would change.
    texts = ["1.50", "1e5", "-0", "12345678901234567890.10", "01", "1.", "+1"]
    values = [f'{{"send_id": {t} , "receive_id": "a \\"tx_id\\": 1.50,", "amount": 1.50, "tx_id":{t}}}'.encode() for t in texts]
    rows = [("t", 0, i, dt.datetime(2024, 7, 1), v) for i, v in enumerate(values)]
    got = {r.offset: r for r in wire.classify(spark.createDataFrame(rows, RAW_RECORD_SCHEMA)).collect()}
    for i, text in enumerate(texts):
        if i < 4:
            assert (got[i].send_id, got[i].tx_id, got[i].amount, got[i].receive_id) == (text, text, 1.5, 'a "tx_id": 1.50,')
        assert got[i].reason == (None if i < 4 else "malformed")


def test_event_time_needs_a_full_date_and_an_offset(spark):
    # Made-up date texts.
    texts = ["2024-07-01T10:00:00Z", "2024-07-01T10:00:00+05:30", "10:00:00Z", "2024", "2024-07-01", "2024-07-01T10:00:00", "2024-07-01T10:00:00 Europe/Paris"]
    got = spark.createDataFrame([(t,) for t in texts], "date string").select(parse_event_time("date").alias("t")).collect()
    assert [r.t for r in got] == [dt.datetime(2024, 7, 1, 10), dt.datetime(2024, 7, 1, 4, 30)] + [None] * 5


def test_derived_ids_do_not_follow_the_banks(spark, sf001):
    history = read_history(spark, sf001).where("tx_id IS NULL")
    other = wire.with_stable_ids(history).withColumn("send_entity", F.lit("bank_Z"))
    ids = lambda df: sorted(r.tx_id for r in df.collect())
    assert ids(other) == ids(wire.with_stable_ids(history)) and all(i[14] == "5" and i[19] in "89ab" for i in ids(other))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encode_round_trips_through_decode(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    history = spark.read.parquet(f"{tables}/transfer_history.parquet")
    finite = history.where(~F.isnan("amount") & (F.abs("amount") != float("inf")))
    encoded = jobs.encode_transfers(spark, tables)
    assert encoded.count() == finite.count()
    as_records = encoded.select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.encode("value", "UTF-8").alias("value"),
    )
    decoded = wire.decode(as_records).drop("partition", "offset", "tx_id", "date", "event_time")
    expected = finite.select(
        F.coalesce("msg_entity", F.lit("bank_X")).alias("msg_entity"),
        F.coalesce("app_type", F.lit("mobile_app")).alias("app_type"),
        "send_entity", "receive_entity", "send_id", "receive_id", "amount",
        F.coalesce("tx_type", F.lit("transfer")).alias("tx_type"),
    )
    assert decoded.exceptAll(expected).count() == 0
    assert expected.exceptAll(decoded).count() == 0
    times = wire.decode(as_records).where(F.col("event_time").isNotNull()).count()
    assert times == finite.where(F.col("event_time").isNotNull()).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_attach_banks_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(jobs.attach_banks(spark, tables), duckdb_result(tables, jobs.ATTACH_BANKS_SQL))


def test_published_ids_are_stable(spark, sf001):
    first = sorted(r.value for r in jobs.publish_transfers(spark, sf001).collect())
    second = sorted(r.value for r in jobs.publish_transfers(spark, sf001).collect())
    assert first == second
    assert all(json.loads(v)["tx_id"] for v in first)


def test_rejection_summary_and_lateness(spark, sf001):
    summary = jobs.rejection_summary(spark, sf001)
    assert summary.agg(F.sum("records")).first()[0] == jobs.rejected_messages(spark, sf001).count()
    late = jobs.late_record_report(spark, sf001).collect()
    assert all(r.lateness_seconds > 1200 and r.beyond_20m for r in late)
    assert all(r.beyond_2h == (r.lateness_seconds > 7200) for r in late)
