"""Schemas of the transfer data model and the sliding-window specifications."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The ten fields of a transfer message, in wire order.
MESSAGE_FIELDS = [
    "msg_entity",
    "app_type",
    "send_entity",
    "receive_entity",
    "send_id",
    "receive_id",
    "amount",
    "date",
    "tx_type",
    "tx_id",
]

MESSAGE_SCHEMA = T.StructType(
    [T.StructField(name, T.DoubleType() if name == "amount" else T.StringType()) for name in MESSAGE_FIELDS]
)

# A stored transfer: the message fields plus the parsed event time.
TRANSFER_COLUMNS = MESSAGE_FIELDS + ["event_time"]
TRANSFER_SCHEMA = T.StructType(list(MESSAGE_SCHEMA.fields) + [T.StructField("event_time", T.TimestampType())])

# Raw records of the transfer topic, as the Kafka source presents them.
RAW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

DECODED_COLUMNS = ["partition", "offset"] + TRANSFER_COLUMNS

LEG_COLUMNS = ["user_id", "event_time", "amount", "counterparty_id", "direction", "tx_type", "tx_id"]

ACTIVITY_COLUMNS = ["tx_id", "send_id", "receive_id", "amount", "date", "tx_type", "event_time"]

WINDOW_METRIC_COLUMNS = [
    "user_id",
    "direction",
    "avg_amount",
    "tx_count",
    "total_amount",
    "distinct_counterparties",
    "window_start",
    "window_end",
]

LIFETIME_COLUMNS = [
    "user_id",
    "direction",
    "avg_amount",
    "tx_count",
    "total_amount",
    "distinct_counterparties",
    "first_event",
    "last_event",
]

RATE_UNITS = [
    ("avg_hourly_lifetime", 3_600),
    ("avg_daily_lifetime", 86_400),
    ("avg_weekly_lifetime", 604_800),
    ("avg_monthly_lifetime", 2_592_000),
]

SENT = "sent"
RECEIVED = "received"
FRAUD_LABEL = "fraud_alert"


@dataclass(frozen=True)
class WindowSpec:
    """An epoch-aligned sliding window: ``length`` seconds every ``slide`` seconds."""

    label: str
    length: int
    slide: int
    watermark: str

    @property
    def panes(self) -> int:
        """Number of windows that hold any one instant."""
        return self.length // self.slide


# The four sliding windows of the analyst view, with the watermark delay
# documented for their streaming form.
WINDOW_SPECS = {
    "3h": WindowSpec("3h", 3 * 3_600, 30 * 60, "20 minutes"),
    "7d": WindowSpec("7d", 7 * 86_400, 3_600, "2 hours"),
    "3w": WindowSpec("3w", 21 * 86_400, 6 * 3_600, "12 hours"),
    "3mo": WindowSpec("3mo", 90 * 86_400, 86_400, "2 days"),
}

# Trailing horizons in seconds, keyed by the same labels.
HORIZONS = {"3h": 10_800, "7d": 604_800, "3w": 1_814_400, "3mo": 7_776_000}
