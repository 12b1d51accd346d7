"""SimHash near-duplicates found by covering locality-sensitive hashing.

A document's fingerprint sums the bits of its hashed word shingles.  To find
all fingerprints within ``distance`` bits, the 64 bit positions are dealt to
the non-zero vectors of a ``distance + 1`` dimensional space over GF(2).
Each non-zero vector v gives one mask: the positions whose vector has an odd
product with v.  For any ``distance`` positions some v is orthogonal to all
their vectors, so two fingerprints that differ only there agree under that
mask: every pair within the radius collides in some table.

Inside a collision only the unmasked bits can differ.  Two members are
linked exactly if they share a word at ``distance / 2`` flips of those bits,
so members are grouped by such words and linked to the least of each group.
This takes a fixed number of rows per member, however large the collision.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.llm.components import connected_components
from txmetrics.llm.storage import checkpointed
from txmetrics.sources.tables import table_path

SHINGLE_WORDS = 3
DISTANCE = 2
HASH_SEED = 42
#: Hashes whose bits are counted at once, so that memory does not follow a text's length.
BLOCK = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: a bit is set if more than half of the shingle hashes have it; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(line[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = hashes[at : at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each text as a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def covering_masks(distance: int = DISTANCE) -> list[int]:
    """Bit masks under which any two words within ``distance`` bits agree at least once."""
    vectors = range(1, 1 << (distance + 1))
    dealt = [i % len(vectors) + 1 for i in range(64)]
    return [sum(1 << i for i, u in enumerate(dealt) if (u & v).bit_count() % 2) for v in vectors]


def _signed(word: int) -> int:
    return word - (1 << 64) if word >> 63 else word


def _flips(mask: int, count: int) -> list[int]:
    free = [i for i in range(64) if not mask >> i & 1]
    return [_signed(sum(1 << i for i in bits)) for n in range(count + 1) for bits in combinations(free, n)]


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` whose components are those of all pairs of ``prints(fp)`` within ``distance`` bits.

    ``distance`` must be even.  ``prints`` holds each fingerprint once.
    """
    if distance % 2 or distance < 2:
        raise ValueError("distance must be a positive even number of bits")
    masks = covering_masks(distance)
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(_signed(m)).alias("key")) for i, m in enumerate(masks)]))
    hashed = prints.select("fp", tables.alias("t")).select("fp", "t.*")
    collisions = hashed.groupBy("table", "key").agg(F.min("fp").alias("least"), F.max("fp").alias("most")).where("least < most")
    members = checkpointed(hashed.join(collisions.select("table", "key"), ["table", "key"]).select("fp", "table"))
    flips = F.element_at(F.array(*[F.array(*[F.lit(x) for x in _flips(m, distance // 2)]) for m in masks]), F.col("table") + 1)
    words = members.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("word"))
    shared = words.groupBy("word").agg(F.min("fp").alias("least"), F.max("fp").alias("most")).where("least < most")
    return words.join(shared.select("word", "least"), "word").select(F.col("fp").alias("a"), F.col("least").alias("b")).where("a != b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fp`` (long), ``component_id``: the smallest ``doc_id`` reachable over links of at most ``distance`` bits.

    A null text is empty; texts without words share the fingerprint zero and
    are linked like any other.  Repeated rows stay repeated.  A null
    ``doc_id`` never names a component unless it holds no other id.
    """
    prints = checkpointed(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    rooted = _rooted(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), distance)
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = checkpointed(rooted.join(least, "root").select("fp", "component_id"))
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")


def _rooted(distinct: DataFrame, distance: int) -> DataFrame:
    """``distinct``, which holds each ``fp`` once, with the least fingerprint of its class as ``root``."""
    distinct = checkpointed(distinct)
    labels = connected_components(near_links(distinct.select("fp"), distance)).withColumnsRenamed({"node": "fp", "component": "root"})
    return distinct.join(labels, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def simhash_classes(spark, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its class of near copies."""
    found = near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of each class of near copies: that of the smallest ``doc_id``.

    Where different rows share that ``doc_id``, the one with the least hash
    over its columns stays, and of rows that are equal in every column one.
    A null ``doc_id`` comes after all others.  Whole rows travel in one
    column, so further columns may have any name.
    """
    # Maps have no hash of their own.
    columns = [F.to_json(F.struct(docs[f"`{f.name}`"])) if "map<" in f.dataType.simpleString() else docs[f"`{f.name}`"] for f in docs.schema]
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64(*columns).alias("hash"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "hash")
    prints = rows.select(order.alias("first"), fingerprint(F.col("text"), shingle_words).alias("fp"))
    rooted = _rooted(prints.groupBy("fp").agg(F.min("first").alias("first")), distance)
    firsts = checkpointed(rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.doc_id", "first.hash"))
    same = rows["doc_id"].eqNullSafe(firsts["doc_id"]) & (rows["hash"] == firsts["hash"])
    return rows.join(firsts, same, "left_semi").dropDuplicates(["doc_id", "hash"]).select("row.*")
