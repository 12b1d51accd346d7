"""Decoding and encoding of the JSON wire messages of the transfer topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txmetrics.functions.columns import format_utc, parse_event_time
from txmetrics.functions.schema import DECODED_COLUMNS, MESSAGE_FIELDS, MESSAGE_SCHEMA, TRANSFER_COLUMNS

CORRUPT = "_corrupt_record"
_TYPED = T.StructType(list(MESSAGE_SCHEMA.fields) + [T.StructField(CORRUPT, T.StringType())])
# A second, lenient reading in which every field is text: it tells a
# well-formed object whose amount is not a number from broken JSON.
_LENIENT = T.StructType([T.StructField("amount", T.StringType()), T.StructField(CORRUPT, T.StringType())])
_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}

#: A JSON number that stands for one of the text fields; quotes keep its text as it was sent.
_TEXT_FIELDS = "|".join(name for name in MESSAGE_FIELDS if name != "amount")
NUMBER_AS_TEXT = rf'("(?:{_TEXT_FIELDS})"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}}])'

REASONS = ["null_value", "malformed", "missing_send_id", "missing_receive_id", "missing_amount", "non_finite_amount"]


def _parsed(records: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    typed = F.from_json(F.regexp_replace(text, NUMBER_AS_TEXT, '$1"$2"'), _TYPED, _OPTIONS)
    return records.select("*", typed.alias("m"))


def _single_value(text: Column) -> Column:
    """Whether the text is one JSON value and nothing else: it must fit between two marks of an outer object."""
    outer = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "map<string,string>", {"allowSingleQuotes": "false"})
    return F.coalesce(F.array_sort(F.map_keys(outer)) == F.array(F.lit("end"), F.lit("value")), F.lit(False))


def _reason() -> Column:
    """First rejection reason that applies, NULL for an accepted record."""
    m = F.col("m")
    text = F.col("value").cast("string")
    # A conversion failure inside a well-formed object still fills the
    # corrupt-record column; only then is the lenient reading needed.
    lenient = F.from_json(text, _LENIENT, _OPTIONS)
    well_formed = F.when(
        m.isNull(), F.lit(False)
    ).when(
        m[CORRUPT].isNull(), F.lit(True)
    ).otherwise(lenient.isNotNull() & lenient[CORRUPT].isNull())
    amount = m["amount"]
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(F.col("value")) | ~well_formed | ~_single_value(text), F.lit("malformed"))
        .when(m["send_id"].isNull(), F.lit("missing_send_id"))
        .when(m["receive_id"].isNull(), F.lit("missing_receive_id"))
        .when(amount.isNull(), F.lit("missing_amount"))
        .when(F.isnan(amount) | (F.abs(amount) == float("inf")), F.lit("non_finite_amount"))
    )


def classify(records: DataFrame) -> DataFrame:
    """Raw records with the decoded message fields, ``event_time`` and ``reason``.

    The lenient parse runs only for the few records whose typed parse
    reported a problem.
    """
    parsed = _parsed(records).withColumn("reason", _reason())
    fields = [F.col(f"m.{name}").alias(name) for name in MESSAGE_FIELDS]
    return parsed.select(
        *[c for c in records.columns],
        *fields,
        parse_event_time(F.col("m.date")).alias("event_time"),
        "reason",
    )


def decode(records: DataFrame) -> DataFrame:
    """Accepted transfers: ``partition, offset``, the ten fields and ``event_time``.

    A record is accepted when its value is UTF-8 text holding one JSON object
    with ``send_id``, ``receive_id`` and a finite numeric ``amount``.  Keys
    are case-sensitive, extra keys are ignored, numbers in text fields keep
    their text, integers become doubles, and an unparsable ``date`` gives a
    NULL ``event_time`` without rejecting the record.
    """
    return classify(records).where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def rejects(records: DataFrame) -> DataFrame:
    """Refused records with the first reason that applies and the raw value."""
    return classify(records).where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")


def to_transfers(decoded: DataFrame) -> DataFrame:
    return decoded.select(*TRANSFER_COLUMNS)


def derived_tx_id(*columns: str) -> Column:
    """A UUID-shaped id derived from a row's fields.

    Stands in for a missing transfer id.  Being a pure function of the row,
    it is the same on every retry and in every copy written.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in columns]
    digest = F.sha2(F.concat_ws("\u0001", *parts), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"), F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def with_stable_ids(transfers: DataFrame) -> DataFrame:
    """Stored transfers with a missing ``tx_id`` derived from the row as stored, before anything is joined to it."""
    return transfers.withColumn("tx_id", F.coalesce("tx_id", derived_tx_id(*TRANSFER_COLUMNS)))


def encode(transfers: DataFrame) -> DataFrame:
    """The ten-field JSON message of each transfer with a finite amount.

    Missing entity, channel and type take the producer's defaults; the amount
    is rounded half away from zero to cents; ``date`` is the event time in
    UTC, or JSON null.  A missing ``tx_id`` gets a random UUID; see
    :func:`with_stable_ids` for ids that retries repeat.
    NULLs are written as JSON null, never omitted.
    """
    kept = transfers.where(F.col("amount").isNotNull() & ~F.isnan("amount") & (F.abs("amount") != float("inf")))
    message = F.struct(
        F.coalesce("msg_entity", F.lit("bank_X")).alias("msg_entity"),
        F.coalesce("app_type", F.lit("mobile_app")).alias("app_type"),
        F.col("send_entity"),
        F.col("receive_entity"),
        F.col("send_id"),
        F.col("receive_id"),
        F.round("amount", 2).alias("amount"),
        format_utc("event_time").alias("date"),
        F.coalesce("tx_type", F.lit("transfer")).alias("tx_type"),
        F.coalesce("tx_id", F.expr("uuid()")).alias("tx_id"),
    )
    return kept.select(F.to_json(message, {"ignoreNullFields": "false"}).alias("value"))
