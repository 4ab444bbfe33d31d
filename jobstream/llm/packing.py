"""Packing documents into sequences by a grouping genetic algorithm.

Token counts are dealt at random into lots of about 4,000 pieces, which are
packed on their own. Several islands evolve packings of each lot. Crossover puts
whole well-filled bins of one packing into another, dissolves the bins that held
the same pieces, and best-fits what these leave over. Between epochs the best
packing of each island moves to the next one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstream.llm.bpe import column_ids
from jobstream.llm.common import saved

CAPACITY = 2048
LOT, ISLANDS, EPOCHS, GENERATIONS, POPULATION = 4_000, 2, 2, 12, 4


def best_fit(sizes: np.ndarray, order: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Put the pieces of ``order`` into the fullest bins with room, or new ones.

    ``bins`` has the bin of every piece already placed and -1 for the others.
    """
    bins = bins.copy()
    placed = bins >= 0
    n = int(bins.max(initial=-1)) + 1
    free = capacity - np.bincount(bins[placed], sizes[placed], n).astype(np.int64)
    stacks: dict[int, list[int]] = {}
    for b, f in enumerate(free.tolist()):
        stacks.setdefault(f, []).append(b)
    mask = sum(1 << f for f in stacks)
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        room = mask >> size
        if room:
            left = (room & -room).bit_length() - 1
            stack = stacks[left + size]
            b = stack.pop()
            if not stack:
                mask ^= 1 << (left + size)
        else:
            b, n, left = n, n + 1, capacity - size
        bins[i] = b
        stack = stacks.setdefault(left, [])
        if not stack:
            mask |= 1 << left
        stack.append(b)
    return bins


def numbered(bins: np.ndarray) -> np.ndarray:
    """The same packing with bins numbered from 0 without gaps."""
    return np.unique(bins, return_inverse=True)[1]


def cost(sizes: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Number of bins, then how evenly filled they are; less is better."""
    fill = np.bincount(bins, sizes)
    return len(fill), -float((fill**2).sum())


def cross(sizes: np.ndarray, base: np.ndarray, donor: np.ndarray, rng: np.random.Generator, capacity: int) -> np.ndarray:
    """Inject well-filled bins of ``donor`` into ``base`` and repair it."""
    fill = np.bincount(donor, sizes)
    chosen = (fill >= np.quantile(fill, 0.5)) & (rng.random(len(fill)) < 0.3)
    injected = chosen[donor]
    broken = np.zeros(base.max() + 1, bool)
    broken[base[injected]] = True
    bins = np.where(broken[base], -1, base)
    bins[injected] = donor[injected] + base.max() + 1
    loose = np.flatnonzero(bins < 0)
    bins[~(bins < 0)] = numbered(bins[~(bins < 0)])
    return best_fit(sizes, loose[np.argsort(-sizes[loose], kind="stable")], bins, capacity)


def evolve(sizes: np.ndarray, start: list[np.ndarray], seed: int, capacity: int = CAPACITY) -> list[np.ndarray]:
    """Packings after some generations, the best one first.

    Ends early when no packing can have fewer bins.
    """
    rng = np.random.default_rng(seed)
    empty = np.full(len(sizes), -1, np.int64)
    found = list(start)
    while len(found) < POPULATION:
        noise = rng.normal(1, 0.1 * len(found), len(sizes)) if found or seed % ISLANDS else 1
        found.append(best_fit(sizes, np.argsort(-sizes * noise, kind="stable"), empty, capacity))
    found.sort(key=lambda b: cost(sizes, b))
    for _ in range(GENERATIONS):
        if cost(sizes, found[0])[0] <= -(-int(sizes.sum()) // capacity):
            break
        a, b = rng.choice(len(found), 2, replace=False)
        child = cross(sizes, found[a], found[b], rng, capacity)
        found = sorted([*found, child], key=lambda x: cost(sizes, x))[:POPULATION]
    return found


def token_pieces(documents: DataFrame, definition: str, capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """Cut each document's tokens, with ``end`` after them, into pieces.

    Returns ``doc_id, piece, start, length, ids_crc32``; only documents longer
    than ``capacity`` have several pieces. A null text has the end token alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, length, crc = [], [], [], []
            for k, ids in enumerate(column_ids(batch["text"], definition)):
                data = np.append(ids, end).astype("<u4").tobytes()
                for a in range(0, len(data), 4 * capacity):
                    row.append(k)
                    start.append(a // 4)
                    length.append(min(capacity, (len(data) - a) // 4))
                    crc.append(zlib.crc32(data[a : a + 4 * capacity]))
            start = pa.array(start, pa.int64())
            piece = pa.array(np.array(start) // capacity, pa.int32())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row, pa.int64())), piece, start, pa.array(length, pa.int64()), pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _evolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            sizes = np.array(row["sizes"], np.int64)
            start = [np.frombuffer(b, np.int32).astype(np.int64) for b in row["packings"]]
            found = evolve(sizes, start, (row["lot"] * ISLANDS + row["island"]) * EPOCHS + row["epoch"])
            forms = [b.astype(np.int32).tobytes() for b in found]
            yield pa.RecordBatch.from_pylist([row | {"packings": forms, "epoch": row["epoch"] + 1, "bins": int(found[0].max()) + 1}], _ISLANDS)


_ISLANDS = pa.schema([("lot", pa.int64()), ("island", pa.int32()), ("epoch", pa.int32()), ("sizes", pa.list_(pa.int64())), ("packings", pa.list_(pa.binary())), ("bins", pa.int64())])


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and place of every piece, in the order of the lot's pieces."""
    for batch in batches:
        for lot, sizes, packing in zip(*(batch[c].to_pylist() for c in ("lot", "sizes", "packing")), strict=True):
            bins, sizes = np.frombuffer(packing, np.int32), np.array(sizes)
            order = np.argsort(bins, kind="stable")
            before = np.cumsum(sizes[order]) - sizes[order]
            first = np.searchsorted(bins[order], np.arange(bins.max() + 1))
            offset = np.empty(len(bins), np.int64)
            offset[order] = before - before[first][bins[order]]
            yield pa.RecordBatch.from_arrays([pa.array([lot] * len(bins)), pa.array(np.arange(len(bins), dtype=np.int32)), pa.array(bins.astype(np.int64)), pa.array(offset)], ["lot", "place", "bin", "offset"])


def pack_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Pack whole documents into sequences of at most 2,048 tokens.

    ``documents`` has ``doc_id`` and ``text``; other columns are not read, and
    repeated rows are packed as often as they occur. ``definition`` is the
    content of a tokenizer's JSON file. Returns per piece ``doc_id, piece,
    start, length, ids_crc32, sequence_id`` and ``offset``, its place there.
    """
    pieces = saved(token_pieces(documents, definition).withColumn("dealt", F.monotonically_increasing_id()), "pieces")
    named = ["doc_id", "piece", "start", "length", "ids_crc32"]
    full = pieces.where(F.col("length") == CAPACITY).select(*named, (-1 - F.col("dealt")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = pieces.where(F.col("length") < CAPACITY)
    lots = max(1, -(-rest.count() // LOT))
    items = saved(
        rest.withColumn("lot", F.pmod(F.xxhash64("dealt"), F.lit(lots)).cast("long")).groupBy("lot")
        .agg(F.sort_array(F.collect_list(F.struct("dealt", *named))).alias("items")), "lots",
    )
    islands = items.select("lot", F.explode(F.array(*(F.lit(i) for i in range(ISLANDS)))).alias("island"), F.lit(0).alias("epoch"), F.col("items.length").alias("sizes"), F.expr("cast(array() as array<binary>)").alias("packings"), F.lit(0).cast("long").alias("bins"))
    for epoch in range(EPOCHS):
        if epoch:
            guests = islands.select("lot", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("packings")[0].alias("guest"))
            islands = islands.join(guests, ["lot", "island"]).withColumn("packings", F.concat(F.array("guest"), "packings")).select(*_ISLANDS.names)
        islands = saved(islands.repartition(lots * ISLANDS, "lot", "island").mapInArrow(_evolved, islands.schema), "islands")
    best = islands.groupBy("lot").agg(F.min_by(F.struct("sizes", F.col("packings")[0].alias("packing")), F.struct("bins", "island")).alias("best")).select("lot", "best.*")
    placed = best.mapInArrow(_placed, "lot long, place int, bin long, offset long")
    dealt = items.select("lot", F.posexplode("items").alias("place", "item")).select("lot", "place", *(f"item.{c}" for c in named))
    packed = dealt.join(placed, ["lot", "place"]).select(*named, (F.col("lot") * (1 << 20) + F.col("bin")).alias("sequence_id"), "offset")
    return packed.unionByName(full)
