"""A Merkle manifest of a dataset, checked by resuming copied hash states.

The records of each tree are put in order, and every eight neighbours hash to one
parent, level by level, until one node is left, the tree's subroot. The subroots
form a tree of the same kind, whose top is the root of the dataset.

A parent keeps a copy of its hash state from before each child. To see what root a
replaced record leads to, each parent on its way up resumes the state before the
replaced child, takes in the replacement and then only the siblings to its right.

Trees are cut into blocks of 4,096 neighbours, which are built and folded as groups
of their own, so that a tree of any size is spread over all tasks. The tops of
blocks are the nodes of the next, smaller table; from the last one, the way up
to the root is handed down to the blocks again, one row for each.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstream.llm.common import joined, saved

#: Children of a parent, and levels of a block.
FAN, LEVELS = 8, 4
WAY = "slots array<int>, runs array<string>, subroot string, root string"
NEW = ("subroot", "root", "proof", "folded_root")


def record_digest(*fields: Column) -> Column:
    """SHA-256 of fields in order: each its length in UTF-8 bytes, a colon and its text, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Block:
    """Neighbouring nodes of a tree of ``size`` nodes, with the hash states of all their parents."""

    def __init__(self, nodes: list[str], size: int, levels: int = LEVELS):
        self.levels, self.states = [nodes], []
        while size > 1 and len(self.states) < levels:
            parents, states = [], []
            for first in range(0, len(nodes), FAN):
                state = sha256()
                for node in nodes[first : first + FAN]:
                    states.append(state.copy())
                    state.update(node.encode())
                parents.append(state.hexdigest())
            self.states.append(states)
            self.levels.append(parents)
            nodes, size = parents, -(-size // FAN)
        self.top = nodes[0]

    def way(self, k: int) -> tuple[list[int], list[str]]:
        """The slot of node k and of each of its parents, and the run of siblings that each is part of."""
        slots, runs = [], []
        for nodes in self.levels[:-1]:
            first = k - k % FAN
            slots.append(k - first)
            runs.append("".join(nodes[first : first + FAN]))
            k //= FAN
        return slots, runs

    def fold(self, k: int, node: str) -> str:
        """The top that results if node k is replaced."""
        for nodes, states in zip(self.levels[:-1], self.states, strict=True):
            state = states[k].copy()
            state.update("".join([node, *nodes[k + 1 : k - k % FAN + FAN]]).encode())
            node, k = state.hexdigest(), k // FAN
        return node


def siblings(slots: Sequence[int], runs: Sequence[str]) -> list[str]:
    """What stands beside the node in each run, from left to right."""
    return [run[: 64 * slot] + run[64 * slot + 64 :] for slot, run in zip(slots, runs, strict=True)]


def _placed(nodes: DataFrame, tree: Column, order: Sequence[str]) -> DataFrame:
    """Number the nodes of each tree from 0, and add how many the tree has.

    Nodes are sorted over all tasks at once. Each task then needs only the number
    of nodes that the tasks before it hold, a row for each tree and task.
    """
    spread = nodes.withColumn("tree", tree).repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    spread = saved(spread.withColumn("row", F.monotonically_increasing_id()).withColumn("task", F.shiftright("row", 33)), "sorted")
    parts = spread.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = saved(parts.select("tree", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("tree")).alias("size")), "counts")
    return joined(spread, parts, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def _blocks(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.floor(F.col("place") / FAN**levels)).groupBy("tree", "block")


def _block(rows: pa.Table, levels: int) -> tuple[np.ndarray, Block]:
    order = np.argsort(rows["place"].to_numpy())
    return order, Block(rows["node"].take(pa.array(order)).to_pylist(), rows["size"][0].as_py(), levels)


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top of every block, as the nodes of a smaller table."""

    def top(rows: pa.Table) -> pa.Table:
        size, block = -(-rows["size"][0].as_py() // FAN**levels), rows["place"][0].as_py() // FAN**levels
        return pa.table({"tree": rows["tree"][:1], "place": [block], "size": [size], "node": [_block(rows, levels)[1].top]})

    return saved(_blocks(nodes.select("tree", "place", "size", "node"), levels).applyInArrow(top, "tree string, place long, size long, node string"), "tops")


def _levels(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes and the tops above them, until every tree has a single node left."""
    largest, found = nodes.agg(F.max("size")).first()[0] or 0, [nodes]
    while len(found) == 1 or largest > 1:
        found.append(_tops(found[-1], levels))
        largest = -(-largest // FAN**levels)
    return found


def _ways(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """The way from every node to the root, given that of each block's top."""

    def extend(rows: pa.Table, top: pa.Table) -> pa.Table:
        order, block = _block(rows, levels)
        up, own = top.to_pylist()[0], [block.way(k) for k in range(len(order))]
        n = len(order)
        columns = {"tree": rows["tree"], "place": rows["place"].take(pa.array(order)), "node": pa.array(block.levels[0]), "slots": pa.array([s + up["slots"] for s, _ in own], pa.list_(pa.int32())), "runs": [r + up["runs"] for _, r in own], "subroot": pa.array([up["subroot"]] * n, pa.string()), "root": [up["root"]] * n}
        return pa.table(columns)

    return saved(_blocks(nodes, levels).cogroup(_tops_of(above)).applyInArrow(extend, f"tree string, place long, node string, {WAY}"), "ways")


def _tops_of(above: DataFrame):
    return above.select("tree", F.col("place").alias("block"), "slots", "runs", "subroot", "root").groupBy("tree", "block")


def merkle_manifest(records: DataFrame, tree: Column, order: Sequence[str], leaf: str, replacement: str, digests: bool = False, levels: int = LEVELS) -> DataFrame:
    """The subroot, root and proof of every record, and the root that its replacement leads to.

    ``tree`` parts the records into trees, of which null comes first; ``order`` names the columns that
    order a tree, nulls first, ties by ``leaf``. ``leaf`` and ``replacement`` name columns of hex digests.
    All columns pass through, except those named like the new ones: ``subroot``, ``root``, ``proof`` (the
    siblings of each level up to the root, one text a level, or with ``digests`` the SHA-256 of them all)
    and ``folded_root``. Repeated rows are leaves of their own. ``levels`` sets the size of a block, 8 to that power. A tree with one record has its leaf as subroot.
    """
    kept = [c for c in records.columns if c not in NEW]
    sorted_by = [f"order_{k}" for k in range(len(order))]
    # A blank before the tree's text lets null, as empty text, come first.
    nodes = records.select(F.struct(*kept).alias("record"), F.coalesce(F.concat(F.lit(" "), tree.cast("string")), F.lit("")).alias("name"), F.col(leaf).alias("node"), F.col(replacement).alias("other"), *(F.col(c).alias(n) for c, n in zip(order, sorted_by, strict=True)))
    leaves = saved(_placed(saved(nodes, "leaves"), F.col("name"), [*sorted_by, "node"]).drop("name", *sorted_by), "leaves")
    tables = _levels(leaves, levels)
    # The subroots are the nodes of one more tree.
    subroots = _levels(saved(_placed(tables[-1].select(F.col("tree").alias("name"), "node"), F.lit(""), ["name"]), "subroots"), levels)
    ways = subroots[-1].select("tree", "place", F.array().cast("array<int>").alias("slots"), F.array().cast("array<string>").alias("runs"), F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(subroots[:-1]):
        ways = _ways(nodes.select("tree", "place", "size", "node"), ways, levels)
    names = subroots[0].select("place", "name")
    ways = ways.drop("tree").join(names, "place").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "slots", "runs", F.col("node").alias("subroot"), "root")
    for nodes in reversed(tables[1:-1]):
        ways = _ways(nodes, ways, levels)

    def fold(rows: pa.Table, top: pa.Table) -> pa.Table:
        order, block = _block(rows, levels)
        up = top.to_pylist()[0]
        # The states before the block's top and its parents are kept once for all records of the block.
        states = [(sha256(run[: 64 * slot].encode()), run[64 * slot + 64 :].encode()) for slot, run in zip(up["slots"], up["runs"], strict=True)]
        beside, proofs, roots = siblings(up["slots"], up["runs"]), [], []
        for k, node in enumerate(rows["other"].take(pa.array(order)).to_pylist()):
            proof = siblings(*block.way(k)) + beside
            proofs.append(sha256("".join(proof).encode()).hexdigest() if digests else proof)
            node = block.fold(k, node)
            for state, right in states:
                state = state.copy()
                state.update(node.encode() + right)
                node = state.hexdigest()
            roots.append(node)
        n = len(roots)
        return pa.table({"record": rows["record"].take(pa.array(order)), "subroot": [up["subroot"]] * n, "root": [up["root"]] * n, "proof": proofs, "folded_root": roots})

    kind = "string" if digests else "array<string>"
    schema = leaves.select("record", F.lit("").alias("subroot"), F.lit("").alias("root"), F.lit(None).cast(kind).alias("proof"), F.lit("").alias("folded_root")).schema
    return _blocks(leaves, levels).cogroup(_tops_of(ways)).applyInArrow(fold, schema).select("record.*", *NEW)
