"""Packing of tokenized documents into fixed-length sequences along a Hilbert curve.

Each document's token ids are hashed into a short vector, which a fixed
random projection takes to a few dimensions.  The position on a Hilbert
curve through that space orders the documents, so that neighbours in the
stream hold similar tokens.  The stream is then cut every ``length`` ids.
A sequence can start in one document and end in the next, so only the
stream's tail could be padded; it is cut into sequences whose lengths are
powers of two and need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.llm.order import with_total_before
from txmetrics.llm.storage import checkpointed
from txmetrics.llm.tokens import encoder, vocabulary_path
from txmetrics.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 0

BUCKETS = 256
DIMENSIONS = 4
BITS = 8
#: Projected coordinates are spread over the grid from minus to plus this many standard deviations.
REACH = 3.0

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of grid points, one row of ``dimensions`` coordinates below ``2**bits`` each.

    Works from the highest bit down: the reflections and exchanges that each
    level of the curve applies are undone for all points together, then the
    bits are interleaved and Gray-decoded.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(x)):
            high = (x[axis] >> level & 1).astype(bool)
            exchanged = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, exchanged)
            x[axis] ^= exchanged
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level & 1)
    shift = 1
    while shift < bits * len(x):
        key ^= key >> shift
        shift *= 2
    return key


def curve_positions(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert positions of documents given as arrays of token ids."""
    rng = np.random.default_rng(0)
    projection = rng.choice([-1.0, 1.0], (BUCKETS, DIMENSIONS))
    bucket = lambda ids: (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(56)).astype(np.int64)
    counts = np.stack([np.bincount(bucket(ids), minlength=BUCKETS) for ids in documents])
    weights = np.sqrt(counts)
    vectors = weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)
    # The sum of unit-vector parts with random signs has a standard deviation of about one.
    grid = np.clip((vectors @ projection / REACH + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_keys(grid.astype(np.int64))


def tokenized(text: Column, path: str) -> Column:
    """Per text its packed token ids with the end mark, their number, and its place on the curve; a null text is empty."""

    @F.pandas_udf("ids binary, n long, place long")
    def encode(texts: pd.Series) -> pd.DataFrame:
        tokens = encoder(path)
        ids = []
        for text in texts:
            packed = tokens.encode(text or "")
            packed.append(END_OF_DOCUMENT)
            ids.append(np.frombuffer(packed, packed.typecode))
        places = curve_positions(ids) if ids else np.zeros(0, np.int64)
        return pd.DataFrame({"ids": [i.tobytes() for i in ids], "n": np.array([len(i) for i in ids], np.int64), "place": places})

    return encode(text)


def cuts(total: int, length: int) -> tuple[int, np.ndarray]:
    """Where the full sequences end, and the ends of the sequences that share the tail, in powers of two."""
    full = total - total % length
    tail = [1 << b for b in range(length.bit_length(), -1, -1) if (total - full) >> b & 1]
    return full, full + np.cumsum([0, *tail])


def pack(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of documents with their place in sequences of ``length`` ids, ids as little-endian 32-bit integers.

    Every row of ``docs(doc_id, text)`` is packed, repeated ones repeatedly.
    An empty table gives no piece; an empty text is its end mark alone.
    """
    encoded = docs.select("doc_id", tokenized(F.col("text"), vocabulary).alias("t"))
    encoded = checkpointed(encoded.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "t.*"))
    full, tail = cuts(encoded.agg(F.sum("n")).first()[0] or 0, length)
    # Ties at one place are split by row_id, so that many documents there are spread too.
    begins = with_total_before(encoded.select("row_id", "n", "place"), ["place", "row_id"], F.col("n"), "begins").select("row_id", "begins")
    placed = encoded.select("row_id", "doc_id", "ids", "n").join(begins, "row_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ids, n, begins in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "n", "begins"))):
                ids = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4")
                inner = np.arange(begins - begins % length + length, min(begins + n, full), length)
                edges = np.unique(np.concatenate(([begins, begins + n], inner, tail[(tail > begins) & (tail < begins + n)])))
                for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                    late = int(np.searchsorted(tail, start, side="right")) - 1 if start >= full else 0
                    first = int(tail[late]) if start >= full else start - start % length
                    rows.append((doc_id, start - begins, end - start, n, start // length if start < full else full // length + late, start - first, ids[start - begins : end - begins].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 6 + [pa.binary()])]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return placed.select("doc_id", "ids", "n", "begins").mapInArrow(cut, PIECES)


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(table_path(tables_dir, "documents")), vocabulary_path(VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
