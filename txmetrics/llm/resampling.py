"""Importance resampling: documents drawn so that they look like a target corpus.

Each document's words fall into hashed buckets.  A bucket's gain is the
logarithm of how much more common it is in the target than in the documents,
and a document's weight is the mean gain of its words.  Gumbel noise added to
the weights turns "take the highest" into a draw by importance.

The weights are summed on bit planes.  Plane i of a document holds bit i of
its count in every bucket, and the gains are cut into planes in the same way,
one set for each sign.  The bits that two planes share, times the power of two
that the planes stand for, add up to the exact sum of counts times gains.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.llm.order import with_total_before
from txmetrics.llm.storage import checkpointed
from txmetrics.sources.tables import table_path

BUCKETS = 10_000
#: Fewest and most words in a row that make a feature.
WORDS_IN_A_ROW = (1, 1)
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
SEED = 2024

#: Bytes of a text handled at a time, and documents whose planes are summed together.
PART_BYTES = 1 << 20
BATCH_TEXTS = 64

#: Lower-cases A to Z and turns every ASCII sign that is no letter or digit into a space; other bytes belong to words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def _feature_buckets(text: bytes | None, in_a_row: tuple[int, int], buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and buckets of the features, part by part, so that a very long text needs little memory."""
    text = (text or b"").translate(_WORD_BYTES)
    low, high = in_a_row
    at, before = 0, []
    while at < len(text):
        end = text.find(b" ", at + PART_BYTES)
        end = len(text) if end < 0 else end
        words = before + text[at:end].split()
        known, at = len(before), end
        for n in range(low, high + 1):
            if n == 1:
                runs = words[known:]
            else:
                runs = [b" ".join(words[i : i + n]) for i in range(max(0, known - n + 1), len(words) - n + 1)]
            yield (len(words) - known if n == low else 0), np.fromiter(map(crc32, runs), np.uint32, len(runs)) % buckets
        before = words[len(words) - high + 1 :] if high > 1 else []


def bucket_counts(texts: DataFrame, in_a_row: tuple[int, int] = WORDS_IN_A_ROW, buckets: int = BUCKETS) -> np.ndarray:
    """Features in each bucket over the column ``text`` of all rows; each task sends one row a bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in _feature_buckets(text.as_py(), in_a_row, buckets):
                    total += np.bincount(found, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    partial = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket
        counts[row.bucket] = row.n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the logarithm of each bucket's share in the target over its share in the documents."""
    n, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    pairs = zip(documents.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_documents + n) / ((s + 1) * (all_target + n)))) for s, t in pairs])


def _planes(numbers: np.ndarray) -> np.ndarray:
    """Bit planes of rows of whole numbers from 0, lowest bit first: planes x rows x 64-bit words."""
    padded = np.pad(numbers, ((0, 0), (0, -numbers.shape[1] % 64)))
    bits = max(1, int(padded.max(initial=0)).bit_length())
    return np.stack([np.packbits((padded >> i & 1).astype(np.uint8), axis=1).view(np.uint64) for i in range(bits)])


def gain_sums(counts: np.ndarray, gain_planes: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Exact sums of counts times gains for each row of ``counts``; ``gain_planes`` come from :func:`signed_planes`."""
    sums = np.zeros(len(counts), np.int64)
    for i, documents in enumerate(_planes(counts)):
        for factor, plane in gain_planes:
            sums += (factor << i) * np.bitwise_count(documents & plane).sum(axis=1, dtype=np.int64)
    return sums


def signed_planes(gain: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The bit planes of the gains above zero and of those below, each with the signed power of two it stands for."""
    return [(sign << j, plane[0]) for sign in (1, -1) for j, plane in enumerate(_planes(np.maximum(sign * gain, 0)[None, :]))]


def _weighed(text: Column, gain: np.ndarray, in_a_row: tuple[int, int]) -> Column:
    @F.pandas_udf("n_words long, n_features long, weight long")
    def of(texts: pd.Series) -> pd.DataFrame:
        planes, results = signed_planes(gain), []
        for at in range(0, len(texts), BATCH_TEXTS):
            part = texts[at : at + BATCH_TEXTS]
            counts, words = np.zeros((len(part), len(gain)), np.int64), np.zeros(len(part), np.int64)
            for row, text in enumerate(part):
                for n, found in _feature_buckets(text, in_a_row, len(gain)):
                    words[row] += n
                    counts[row] += np.bincount(found, minlength=len(gain))
            features = counts.sum(axis=1)
            weight = gain_sums(counts, planes) // np.maximum(features, 1)
            results.append(pd.DataFrame({"n_words": words, "n_features": features, "weight": weight}))
        return pd.concat(results) if results else pd.DataFrame({"n_words": [], "n_features": [], "weight": []}, dtype="int64")

    return of(text)


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = LEAST_WORDS, in_a_row: tuple[int, int] = WORDS_IN_A_ROW,
              buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs(doc_id, text)``.

    Of the rows with at least ``least_words`` words the ``percent`` percent
    with the highest scores are drawn and ranked from 1; the others have no
    rank.  ``target`` needs a column ``text``; other columns are ignored.

    A null or empty text has no features and weight 0.  Ties go to the smaller
    ``doc_id``, null first; equal rows are drawn one by one.  Texts are read in
    parts, whatever their length.  Empty tables are allowed.
    """
    gain = gains(bucket_counts(docs, in_a_row, buckets), bucket_counts(target, in_a_row, buckets))
    weighed = docs.select("doc_id", _weighed(F.col("text").cast("binary"), gain, in_a_row).alias("w")).select("doc_id", "w.*")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    drawn = scored.where(F.col("n_words") >= least_words).count() * percent // 100
    keys = scored.select("*", (F.col("n_words") < least_words).alias("_short"), (-F.col("score")).alias("_lower"), F.monotonically_increasing_id().alias("_row"))
    ranked = with_total_before(keys, ["_short", "_lower", "doc_id", "_row"], F.lit(1), "_above")
    rank = F.when(F.col("_above") < drawn, F.col("_above") + 1).cast("long")
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents drawn to resemble the benchmark texts, with every document's weight and score."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return resampled(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
