"""Document lengths in flat token files that have no index.

Such a file is nothing but token ids of a fixed width, with an end mark after
each document.  Each file is cut into blocks, and every block is searched for
end marks at once.  A document may begin many blocks before its end mark; a
prefix scan over the blocks gives each one the last end mark before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes searched at a time; a multiple of every token width.
BLOCK_BYTES = 1 << 22


def _end_marks(end_id: int, code: str, block_bytes: int):
    width = np.dtype(code).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                ids = np.frombuffer(content.as_buffer(), code)
                for block, at in enumerate(range(0, max(len(ids), 1), block_bytes // width)):
                    part = ids[at : at + block_bytes // width]
                    ends = np.flatnonzero(part == end_id) + at
                    columns = [[path], [block], [ends], [len(ids)]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.list_(pa.int64()), pa.int64()))], names=["file", "block", "ends", "size"])

    return search


def document_lengths(spark: SparkSession, path: str, end_id: int, code: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file``, ``document`` (from 0), ``start`` and ``n_tokens`` of each document in the files below ``path``.

    ``code`` is the NumPy type of an id.  The end mark is not counted.  Ids
    after a file's last end mark are a document too, empty documents have 0
    tokens, and an empty file has no document.  Each file is read whole by one
    task, so files must stay below 2 GB; one whose size is no multiple of the
    id width raises an error.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    blocks = files.mapInArrow(_end_marks(end_id, code, block_bytes), "file string, block long, ends array<long>, size long")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.select(
        "file", "size", "ends",
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(earlier), F.lit(-1)).alias("last_end"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents"),
        (F.lead("block").over(Window.partitionBy("file").orderBy("block"))).isNull().alias("closing"),
    )
    # The end of a file closes its last document unless an end mark stands there.
    last = F.coalesce(F.try_element_at("ends", F.lit(-1)), "last_end")
    ends = F.when(F.col("closing") & (last < F.col("size") - 1), F.concat("ends", F.array("size"))).otherwise(F.col("ends"))
    each = stitched.withColumn("ends", ends).select("file", "documents", "last_end", "ends", F.posexplode("ends").alias("at", "end"))
    start = F.coalesce(F.get("ends", F.col("at") - 1), "last_end") + 1
    return each.select("file", (F.col("documents") + F.col("at")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
