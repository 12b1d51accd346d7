"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length one, so a cosine of at least c means a distance
of at most e with e**2 = 2 - 2c.  They are sorted by the cells of a grid of
width e on their leading principal dimensions and cut into blocks.  The join
starts with the whole sequence against itself and halves both intervals
again and again; a pair of intervals whose bounding boxes lie further apart
than e is skipped.  Spark does this down to pairs of blocks, then one task
per pair goes on to small tiles, where all cosines are computed.

Links are never listed.  Each task returns for a vector how many partners it
has there and one vector of its local component, so a large group of near
copies costs as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from txmetrics.llm.components import connected_components
from txmetrics.llm.order import with_total_before
from txmetrics.llm.storage import broadcast_if_small, checkpointed
from txmetrics.sources.tables import table_path

COSINE = 0.9
#: Principal dimensions that carry the grid and the bounding boxes.
DIMENSIONS = 8
#: Vectors in a block, of which a task holds two, and in a side of a tile.
BLOCK_ROWS, TILE_ROWS = 16_384, 1_024


def packed_vectors(vector: Column, code: str) -> Column:
    """Vectors as bytes of the NumPy type ``code``; null if nothing can link to them."""

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        packed = []
        for v in vectors:
            v = None if v is None else np.asarray(v, code)
            usable = v is not None and np.isfinite(v).all() and v.any()
            packed.append((v + np.zeros(1, code)).tobytes() if usable else None)  # turns -0 into 0
        return pd.Series(packed, dtype=object)

    return pack(vector)


def _units(packed: pd.Series, width: int, code: str) -> np.ndarray:
    """Vectors of length one in double precision, the shorter ones filled up with zeros."""
    size = np.dtype(code).itemsize * width
    vectors = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in packed), code).reshape(-1, width).astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int, code: str, dimensions: int) -> np.ndarray:
    """Leading eigenvectors of the covariance over all of ``vectors(vector)``, one a column."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            if len(batch):
                units = np.pad(_units(batch["vector"], width, code), ((0, 0), (0, 1)), constant_values=1.0)
                total += units.T @ units
        rows, columns = np.triu_indices(width + 1)
        yield pd.DataFrame({"i": rows, "j": columns, "value": total[rows, columns]})

    sums = vectors.select("vector").mapInPandas(moments, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((width + 1, width + 1))
    total[sums["i"], sums["j"]] = total[sums["j"], sums["i"]] = sums["value"]
    mean = total[:width, width] / max(total[width, width], 1.0)
    covariance = total[:width, :width] / max(total[width, width], 1.0) - np.outer(mean, mean)
    return np.linalg.eigh(covariance)[1][:, ::-1][:, :dimensions]


def _box(parts: list[Column], low: str = "low", high: str = "high") -> list[Column]:
    return [F.array(*[F.min(p) for p in parts]).alias(low), F.array(*[F.max(p) for p in parts]).alias(high)]


def near_blocks(boxes: DataFrame, blocks: int, dimensions: int, reach: float) -> DataFrame:
    """Pairs ``a <= b`` of blocks whose boxes ``(block, low, high)`` are at most ``reach`` apart, found by halving intervals."""
    pairs = boxes.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    lows, highs = ([F.col(side)[i] for i in range(dimensions)] for side in ("low", "high"))
    for level in range((blocks - 1).bit_length() - 1, -1, -1):
        wide = boxes.groupBy(F.shiftright("block", level).alias("block")).agg(
            F.array(*[F.min(x) for x in lows]).alias("low"), F.array(*[F.max(x) for x in highs]).alias("high"))
        halves = lambda side: F.explode(F.array(2 * F.col(side), 2 * F.col(side) + 1)).alias(side)
        pairs = pairs.select(halves("a"), "b").select("a", halves("b")).where("a <= b")
        for side in ("a", "b"):
            pairs = pairs.join(wide.select(F.col("block").alias(side), F.col("low").alias(f"low_{side}"), F.col("high").alias(f"high_{side}")), side)
        gap = lambda i: F.greatest(F.col("low_a")[i] - F.col("high_b")[i], F.col("low_b")[i] - F.col("high_a")[i], F.lit(0.0))
        apart = sum((F.pow(gap(i), F.lit(2)) for i in range(1, dimensions)), F.pow(gap(0), F.lit(2)))
        pairs = checkpointed(pairs.where(apart <= reach**2).select("a", "b"))
    return pairs


def _tiles(places: np.ndarray, first: tuple[int, int], second: tuple[int, int], reach: float) -> Iterator[tuple[slice, slice]]:
    """Pairs of short intervals that may hold links, by the same halving within one task."""
    stack = [(first, second)]
    while stack:
        (a, b), (c, d) = stack.pop()
        if a == b or c == d:
            continue
        one, two = places[a:b], places[c:d]
        gap = np.maximum(0, np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)))
        if gap @ gap > reach**2:
            continue
        if max(b - a, d - c) <= TILE_ROWS:
            yield slice(a, b), slice(c, d)
        elif a == c:
            middle = (a + b) // 2
            stack += [((a, middle), (a, middle)), ((a, middle), (middle, b)), ((middle, b), (middle, b))]
        elif b - a >= d - c:
            stack += [((a, (a + b) // 2), (c, d)), (((a + b) // 2, b), (c, d))]
        else:
            stack += [((a, b), (c, (c + d) // 2)), ((a, b), ((c + d) // 2, d))]


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the components of linked members; ``root`` names the least member of each."""
    while len(a):
        one, two = root[a], root[b]
        apart = one != two
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root[:] = root[root]


def joined(rows: pd.DataFrame, axes: np.ndarray, code: str, cosine: float) -> pd.DataFrame:
    """Partners of each vector within one pair of blocks: ``position``, ``n`` and a member of its ``component``."""
    rows = rows.sort_values("position", ignore_index=True)
    units = _units(rows["vector"], len(axes), code)
    places, copies, n = units @ axes, rows["copies"].to_numpy(float), len(rows)
    partners, root = np.zeros(n), np.arange(n)
    middle = int((rows["block"] == rows["a"]).sum())
    second = (0, n) if middle == n else (middle, n)
    for one, two in _tiles(places, (0, middle), second, reach(cosine)):
        near = units[one] @ units[two].T >= cosine
        a, b = np.nonzero(np.triu(near, 1) if one == two else near)
        if len(a):
            a, b = a + one.start, b + two.start
            partners += np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
            _merge(root, a, b)
    linked, position = partners > 0, rows["position"].to_numpy()
    return pd.DataFrame({"position": position[linked], "n": partners[linked].astype(np.int64), "component": position[root[linked]]})


def reach(cosine: float) -> float:
    """The distance between vectors of length one at that cosine, and a little more for rounding."""
    return float(np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9)


def near_vectors(vectors: DataFrame, cosine: float = COSINE, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` for each row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other rows with a cosine of at least ``cosine``,
    and ``component_id`` is the smallest ``vec_id`` reachable over links.
    Equal vectors are joined once and counted with their copies.  Vectors that
    are null, empty, zero or hold a null or non-finite part link to nothing;
    shorter vectors count as filled up with zeros.  Repeated rows stay.
    """
    code = "<f4" if vectors.schema["embedding"].dataType == ArrayType(FloatType()) else "<f8"
    rows = checkpointed(vectors.select("vec_id", packed_vectors(F.col("embedding"), code).alias("vector")))
    distinct = checkpointed(rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    count, size = distinct.agg(F.count("*"), F.max(F.octet_length("vector"))).first()
    alone = F.col("vec_id").alias("component_id")
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone)
    width = size // np.dtype(code).itemsize
    dimensions = min(dimensions, width)
    axes, step = principal_axes(distinct, width, code, dimensions), reach(cosine)

    @F.pandas_udf("array<double>")
    def place(packed: pd.Series) -> pd.Series:
        return pd.Series(list(_units(packed, width, code) @ axes), dtype=object)

    placed = distinct.withColumn("place", place("vector"))
    placed = placed.withColumn("cell", F.transform("place", lambda x: F.floor(x / step).cast("int")))
    placed = with_total_before(placed, ["cell", "vector"], F.lit(1), "position").withColumn("block", F.floor(F.col("position") / BLOCK_ROWS))
    placed = checkpointed(placed.drop("cell"))
    boxes = checkpointed(placed.groupBy("block").agg(*_box([F.col("place")[i] for i in range(dimensions)])))
    pairs = near_blocks(boxes, -(-count // BLOCK_ROWS), dimensions, step)
    members = checkpointed(pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block")))
    dealt = placed.select("block", "position", "copies", "vector").join(broadcast_if_small(members), "block")
    links = checkpointed(dealt.groupBy("a", "b").applyInPandas(lambda rows: joined(rows, axes, code, cosine), "position long, n long, component long"))

    roots = connected_components(links.select(F.col("position").alias("a"), F.col("component").alias("b"))).withColumnsRenamed({"node": "position", "component": "root"})
    partners = links.groupBy("position").agg(F.sum("n").alias("n"))
    rooted = placed.select("vector", "position", "first_id", "copies").join(roots, "position", "left").join(partners, "position", "left")
    rooted = checkpointed(rooted.select("vector", "first_id", F.coalesce("root", "position").alias("root"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(least, "root").select("vector", "n_links", "component_id")
    found = rows.where("vector IS NOT NULL").join(classes, "vector").select("vec_id", "n_links", "component_id")
    return found.unionByName(rows.where("vector IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), alone))


def vector_classes(spark, tables_dir: str) -> DataFrame:
    """Every vector with its number of links and its class; the first of each class is kept."""
    found = near_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
