"""The accepted-transfer history: one table that streams, backfills and readers share.

Records of the topic are loaded in batches.  Each load writes one segment of
accepted transfers and one of rejected records, then names them in the
manifest together with the offsets that they cover.  A segment counts only
once it stands there, and a record that any load covered before is left out.
So it doesn't matter which job loads a record, how often it tries, or where it
was interrupted.  Loads must not run at the same time; the slower one fails.

A history written elsewhere can be attached as the base.  It is read in place
until the first compaction takes its rows over, and is never changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txmetrics.functions.columns import utc_day
from txmetrics.functions.schema import TRANSFER_COLUMNS, TRANSFER_SCHEMA
from txmetrics.operators import wire
from txmetrics.sources.manifest import Manifest

#: Where a stored transfer came from, and the number of the load that added it (0: the base).
STORED_SCHEMA = T.StructType(list(TRANSFER_SCHEMA)).add("partition", "integer").add("offset", "long").add("load", "long").add("event_date", "date")
REJECTED_SCHEMA = "partition int, offset long, reason string, value binary"


class HistoryTable:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark, self.root, self.base = spark, root.rstrip("/"), base
        self.manifest = Manifest(spark, f"{self.root}/manifest")
        self._written: set[str] = set()

    # --- loading ------------------------------------------------------------------------

    def load(self, records: DataFrame) -> int:
        """Add the raw topic ``records`` that no load covered yet; returns how many."""
        number, state = self.manifest.latest()
        number, segments = number + 1, state.get("segments", [])
        classified = records.transform(wire.classify).persist()
        try:
            fresh = self._not_loaded(classified, segments)
            bounds = fresh.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"), F.count(F.lit(1)).alias("n")).collect()
            if not bounds:
                return 0
            name = f"{number:012d}-{uuid.uuid4().hex[:8]}"
            accepted = fresh.where("reason IS NULL").withColumn("load", F.lit(number).cast("long")).withColumn("event_date", utc_day("event_time"))
            self._write(accepted.select(*STORED_SCHEMA.names), "accepted", name)
            self._write(fresh.where("reason IS NOT NULL").select("partition", "offset", "reason", "value"), "rejected", name)
        finally:
            classified.unpersist()
        covered = [[b.partition, b.low, b.high] for b in bounds]
        added = {"name": name, "rejected": [name], "load": number, "offsets": covered}
        self.manifest.commit(number, state | {"segments": [*segments, added]})
        return sum(b.n for b in bounds)

    def _write(self, rows: DataFrame, kind: str, name: str) -> None:
        rows.write.parquet(self._folder(kind, name))
        self._written.add(self._folder(kind, name))

    def _folder(self, kind: str, name: str) -> str:
        return f"{self.root}/{kind}/{name}"

    def _not_loaded(self, records: DataFrame, segments: list[dict]) -> DataFrame:
        """Without the records in earlier segments.  New ones lie past all of them, which costs no look at their rows."""
        if not segments:
            return records
        covered = [(s["name"], p, low, high) for s in segments for p, low, high in s["offsets"]]
        bounds = {r.partition: (r.low, r.high) for r in records.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()}
        touched = {name for name, p, low, high in covered if p in bounds and low <= bounds[p][1] and bounds[p][0] <= high}
        if not touched:
            return records
        known = [s for s in segments if s["name"] in touched]
        accepted = self._read("accepted", [s["name"] for s in known], STORED_SCHEMA)
        rejected = self._read("rejected", [name for s in known for name in s["rejected"]], REJECTED_SCHEMA)
        keys = accepted.select("partition", "offset").unionByName(rejected.select("partition", "offset"))
        return records.join(keys, ["partition", "offset"], "left_anti")

    # --- reading ------------------------------------------------------------------------

    def _read(self, kind: str, names: list[str], schema) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self._folder(kind, name) for name in names])

    def last_load(self) -> int:
        """The number of the newest load."""
        return max((s["load"] for s in self.manifest.latest()[1].get("segments", [])), default=0)

    def stored(self, after: int | None = None) -> DataFrame:
        """All rows with their origin and ``event_date``, or only those of loads later than ``after``."""
        state = self.manifest.latest()[1]
        segments = state.get("segments", [])
        if after is not None:
            later = self._read("accepted", [s["name"] for s in segments if s["load"] > after], STORED_SCHEMA)
            return later.where(F.col("load") > after)
        parts = []
        if self.base is not None and not state.get("base_taken_over"):
            origin = {"partition": F.lit(None).cast("int"), "offset": F.lit(None).cast("long"), "load": F.lit(0).cast("long"), "event_date": utc_day("event_time")}
            parts.append(self.spark.read.parquet(self.base).select(*TRANSFER_COLUMNS).withColumns(origin))
        if segments or not parts:
            parts.append(self._read("accepted", [s["name"] for s in segments], STORED_SCHEMA))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def read(self, after: int | None = None) -> DataFrame:
        """The transfers: the ten message fields and ``event_time``."""
        return self.stored(after).select(*TRANSFER_COLUMNS)

    def rejected(self) -> DataFrame:
        """Every refused record, once, with the first reason that applies."""
        names = [name for s in self.manifest.latest()[1].get("segments", []) for name in s["rejected"]]
        return self._read("rejected", names, REJECTED_SCHEMA)

    # --- compaction ---------------------------------------------------------------------

    def compact(self) -> None:
        """Rewrite base and segments as one segment that is sorted by event date.

        Files get ranges of dates and Spark sizes them, so a reader of one date
        skips the other files and, within a file, the other pages.  One
        manifest entry switches from the old pieces to the new one; until then
        readers see the old ones.  Pieces that this object wrote are removed
        after the switch.  Others stay, for their owner to delete, as does the base.
        """
        number, state = self.manifest.latest()
        segments = state.get("segments", [])
        if len(segments) < 2 and (self.base is None or state.get("base_taken_over")):
            return
        number += 1
        name = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        self._write(self.stored().repartitionByRange("event_date", "event_time").sortWithinPartitions("event_date", "event_time"), "accepted", name)
        covered: dict[int, list[int]] = {}
        for p, low, high in (bounds for s in segments for bounds in s["offsets"]):
            known = covered.get(p, [low, high])
            covered[p] = [min(known[0], low), max(known[1], high)]
        merged = {
            "name": name,
            "rejected": [r for s in segments for r in s["rejected"]],
            "load": max((s["load"] for s in segments), default=0),
            "offsets": [[p, *bounds] for p, bounds in covered.items()],
        }
        self.manifest.commit(number, {"segments": [merged], "base_taken_over": self.base is not None or state.get("base_taken_over", False)})
        for segment in segments:
            folder = self._folder("accepted", segment["name"])
            if folder in self._written:
                self.manifest.remove(folder)
                self._written.remove(folder)
