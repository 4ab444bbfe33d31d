"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstream.llm.common import saved

EDGES = "node long, parent long"


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over each batch: every node of it with its smallest partner."""
    for batch in batches:
        up: dict[int, int] = {}

        def root(x: int) -> int:
            while (p := up.get(x, x)) != x:
                up[x] = up.get(p, p)
                x = p
            return x

        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = root(a), root(b)
            up[max(a, b)] = min(a, b)
        pairs = [(x, root(x)) for x in up]
        pairs = [(x, r) for x, r in pairs if x != r]
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["node", "parent"])


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node reachable from it.

    ``links`` has long columns ``a`` and ``b``; links to null or to itself do
    nothing. Returns ``node, component`` for all nodes but the smallest of each
    component. Links are first contracted by a union-find in each task. Then
    each round hooks the partners of a node to the smallest of them and makes
    every node skip to its parent's parent, until nothing moves. All steps are
    aggregates and joins that Spark can split, and each round is written to the
    shared folder, so neither one task nor the driver ever holds the graph.
    """
    edges = saved(links.select("a", "b").dropna().where("a <> b").mapInArrow(_forests, EDGES).distinct(), "links")
    while True:
        low = edges.groupBy("node").agg(F.min("parent").alias("low"))
        hooks = edges.join(low, "node").where("parent <> low").select(F.col("parent").alias("node"), F.col("low").alias("parent"), F.lit(True).alias("moved"))
        above = low.select(F.col("node").alias("low"), F.col("low").alias("above"))
        jumps = low.join(above, "low", "left").select("node", F.coalesce("above", "low").alias("parent"), F.col("above").isNotNull().alias("moved"))
        edges = saved(jumps.union(hooks).distinct(), "links")
        if edges.where("moved").isEmpty():
            return edges.select("node", F.col("parent").alias("component"))
