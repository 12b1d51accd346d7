"""Importance resampling against sums and sorting in plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from txmetrics.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, low, high):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    return words, [" ".join(words[i : i + n]) for n in range(low, high + 1) for i in range(len(words) - n + 1)]


def _expected(docs, target, percent, least, low, high, buckets):
    bucket = lambda feature: zlib.crc32(feature.encode()) % buckets
    s = Counter(bucket(f) for _, text in docs for f in _features(text, low, high)[1])
    t = Counter(bucket(f) for text in target for f in _features(text, low, high)[1])
    all_s, all_t = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        words, features = _features(text, low, high)
        weight = sum(gain[bucket(f)] for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    ranked = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(ranked[: len(ranked) * percent // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


# Made-up texts: odd signs, other scripts, capitals that only some lower-casings change, very long and empty ones.
TEXTS = ["Red apples, RED pears; 3 plums!", "ÄPFEL äpfel İstanbul K", "一二 三 four", None, "", " \n--", "one " * 5000, "pears_and-plums\x7fdel"]


@pytest.mark.parametrize("low,high,buckets", [(1, 1, 10_000), (1, 3, 97)])
def test_weights_and_ranks_equal_plain_sums(spark, monkeypatch, low, high, buckets):
    monkeypatch.setattr(resampling, "PART_BYTES", 50)
    rng = np.random.default_rng(3)
    texts = TEXTS + [" ".join(rng.choice(["red", "pear", "plum", "fig", "lime"], rng.integers(0, 60))) for _ in range(150)]
    docs, target = list(enumerate(texts)), ["red plum fig", "pears and plums", None]
    table = spark.createDataFrame([(i, t, "x", 7) for i, t in docs], "doc_id long, text string, weight string, n_words int").repartition(5)
    got = resampling.resampled(table, spark.createDataFrame([(t,) for t in target], "text string"), 30, 20, (low, high), buckets)
    assert sorted(tuple(r) for r in got.collect()) == _expected(docs, target, 30, 20, low, high, buckets)


def test_empty_tables_repeated_rows_and_missing_ids(spark):
    schema, text = "doc_id long, text string", "word " * 30
    none = spark.createDataFrame([], schema)
    assert resampling.resampled(none, none).count() == 0
    rows = resampling.resampled(spark.createDataFrame([(5, text)] * 4 + [(None, text)] * 2, schema), none, 50).collect()
    assert len(rows) == 6 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]


def test_plane_sums_are_exact():
    rng = np.random.default_rng(4)
    counts, gain = rng.integers(0, 1 << 20, (9, 1000)), rng.integers(-(1 << 14), 1 << 14, 1000)
    assert (resampling.gain_sums(counts, resampling.signed_planes(gain)) == counts @ gain).all()
