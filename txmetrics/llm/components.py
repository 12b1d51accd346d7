"""Connected components of a link table by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for the nodes of ``links(a, b)`` that are not the smallest of their component.

    Each round every node hooks onto its smallest neighbour, the hooks are
    flattened to their roots, and the links are rewritten between roots.
    Links only ever shrink, and minima are combined before the shuffle, so a
    node with very many links costs one row per task.  Self-links, repeated
    links and nulls are ignored; an empty table gives an empty result.
    """
    edges = checkpointed(_between(links, F.col("a"), F.col("b")))
    labels = None
    while not edges.isEmpty():
        hooks = _flattened(checkpointed(edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component"))))
        if labels is None:
            labels = hooks
        else:
            labels = checkpointed(_moved(labels, "component", hooks).unionByName(hooks))
        edges = _moved(_moved(edges, "high", hooks), "low", hooks)
        edges = checkpointed(_between(edges, F.col("high"), F.col("low")))
    if labels is None:
        return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return labels


def _between(df: DataFrame, a, b) -> DataFrame:
    return df.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()


def _moved(df: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """``df`` with the nodes in ``column`` replaced by the roots that they hang on."""
    up = hooks.select(F.col("node").alias("_node"), F.col("component").alias("_root"))
    moved = df.join(up, df[column] == up["_node"], "left")
    return moved.withColumn(column, F.coalesce("_root", column)).drop("_node", "_root")


def _flattened(hooks: DataFrame) -> DataFrame:
    """Hooks that point at roots: each pass doubles the distance covered."""
    while True:
        up = hooks.select(F.col("node").alias("_node"), F.col("component").alias("_root"))
        above = hooks.join(up, hooks["component"] == up["_node"], "left")
        if above.where("_root IS NOT NULL").isEmpty():
            return hooks
        hooks = checkpointed(above.select("node", F.coalesce("_root", "component").alias("component")))
