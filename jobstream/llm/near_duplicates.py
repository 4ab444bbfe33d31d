"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its five-word shingles. Its signature keeps 16 bits
of each of 32 minima, and the distance of two signatures is the number of
places where they differ. The signature is cut into eight chunks of four
places. Two signatures that differ in at most 15 places must differ in at most
one place of some chunk, so every such pair meets under a key made of a chunk
without one of its places. At a similarity of 0.75 the chance that more than
15 places differ is about 0.2 %.

Signatures only propose families of documents; links are confirmed on the full
sets of shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstream.llm.common import U64, constants, in_blocks, joined, looked_up, mix, ranges, run_starts, runs, saved
from jobstream.llm.components import connected_components
from jobstream.llm.shingles import column_sets, linked_forest

PLACES, CHUNKS, DISTANCE = 32, 8, 15
PERCENT = 75
CELL_ROWS, CELL_BYTES = 2_000, 8 << 20
#: Cells in which all pairs of signatures are compared at once, and for how many signatures.
SMALL_CELL, LEFT_AT_ONCE = 64, 1 << 13
_FACTORS = constants(PLACES, 23)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the minimum of the set under each of 32 hash functions."""
    low = np.full(PLACES, ~U64(0))
    for at in range(0, len(shingles), 4096):
        part = shingles[at : at + 4096]
        low = np.minimum(low, (part[None, :] * _FACTORS[:, None]).min(axis=1))
    return (mix(low) >> U64(48)).astype(np.uint16)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, first, second, signs = [], [], [], []
        for found in column_sets(batch["text"]):
            sizes.append(len(found))
            first.append(int(found.sum(dtype=U64).view(np.int64)))
            second.append(int(mix(found).sum(dtype=U64).view(np.int64)))
            signs.append(signature(found).tobytes())
        columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(signs, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Signatures of an Arrow column as rows of 16-bit numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, PLACES)


def chunk_keys(signs: np.ndarray) -> np.ndarray:
    """All keys of each signature: every chunk with its allowed errors left out."""
    width, errors = PLACES // CHUNKS, DISTANCE // CHUNKS
    parts = signs.reshape(len(signs), CHUNKS, width).astype(U64)
    keys = []
    for chunk in range(CHUNKS):
        for k, kept in enumerate(combinations(range(width), width - errors)):
            value = np.full(len(signs), chunk * 64 + k + 1, U64)
            for place in kept:
                value = mix(value ^ (parts[:, chunk, place] << U64(17)))
            keys.append(value)
    return np.stack(keys, axis=1).view(np.int64)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = chunk_keys(matrix(batch["signature"]))
            rows = np.repeat(np.arange(batch.num_rows), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), batch["doc_id"].take(pa.array(rows)), batch["signature"].take(pa.array(rows))], ["key", "doc_id", "signature"])


def signature_links(kind: type, distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Within each cell, links that connect the signatures within the distance.

    A signature is a row of numbers of the given kind, a multiple of eight bytes long;
    the distance of two is the number of places where they differ.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["key", "lo", "hi"]):
            size = np.diff(np.append(run_starts(rows, ["key", "lo", "hi"]), rows.num_rows))
            rows, size = rows.filter(pa.array(np.repeat(size > 1, size))), size[size > 1]
            if not len(size):
                continue
            signs = np.frombuffer(b"".join(rows["signature"].to_pylist()), U64).reshape(rows.num_rows, -1)
            a, b = cell_links(np.append(0, np.cumsum(size)), signs, 8 * np.dtype(kind).itemsize, distance)
            ids = rows["doc_id"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return link


def cell_links(starts: np.ndarray, signs: np.ndarray, width: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect, within each cell, all signatures within the distance.

    Cells lie between ``starts``, the last of which is the number of rows. ``signs`` has a
    signature to a row, in 64-bit words of places of ``width`` bits, a power of two up to 16.
    """
    size = np.diff(starts)
    rows, size = np.flatnonzero(np.repeat(size > 1, size)), size[size > 1]
    if not len(size):
        return rows, rows
    words = np.ascontiguousarray(np.take(signs, rows, axis=0).T)
    lowest = U64(sum(1 << at for at in range(0, 64, width)))

    def near(x, y) -> np.ndarray:
        apart = 0
        for word in words:
            bits = word[x] ^ word[y]
            for step in (1, 2, 4, 8)[: width.bit_length() - 1]:
                bits |= bits >> U64(step)
            apart = apart + np.bitwise_count(bits & lowest).astype(np.int16)
        return apart <= distance

    # Most cells are done once all their signatures are compared with the first.
    first = np.cumsum(size) - size
    head = np.repeat(first, size)
    close = near(slice(None), head)
    done = np.logical_and.reduceat(close, first)
    tail = close & (head != np.arange(len(head)))
    links = [(head[tail], np.flatnonzero(tail))]
    small = ~done & (size > 2) & (size <= SMALL_CELL)
    # In small cells, each signature that is left is compared with all that were linked or come before it.
    left = np.flatnonzero(np.repeat(small, size) & ~close)
    ends = np.repeat(first + size, size)[left]
    for at in range(0, len(left), LEFT_AT_ONCE):
        x, end = left[at : at + LEFT_AT_ONCE], ends[at : at + LEFT_AT_ONCE]
        count = end - head[x] - 1
        y, x = ranges(head[x] + 1, count), np.repeat(x, count)
        kept = close[y] | (y < x)
        x, y = x[kept], y[kept]
        kept = near(x, y)
        links += _spanning(x[kept], y[kept], np.where(close, head, np.arange(len(head))))
    for k in np.flatnonzero(~done & (size > SMALL_CELL)):
        rest = np.arange(first[k] + 1, first[k] + size[k])
        reached, rest = rest[close[rest]].tolist(), rest[~close[rest]]
        while len(rest):
            if reached:
                x = reached.pop()
            else:
                x, rest = int(rest[0]), rest[1:]
            found = near(rest, x)
            links.append((np.full(np.count_nonzero(found), x), rest[found]))
            reached += rest[found].tolist()
            rest = rest[~found]
    a, b = (rows[np.concatenate(side)] for side in zip(*links, strict=True))
    return a, b


def _spanning(x: np.ndarray, y: np.ndarray, up: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Enough of the links between x (ascending) and y to connect the same rows.

    ``up`` names the row to which each is linked already. Every x keeps its first link;
    of the others, one between any two trees that these make.
    """
    new = np.append(True, x[1:] != x[:-1])[: len(x)]
    up[x[new]] = y[new]
    while not np.array_equal(above := up[up], up):
        up = above
    a, b = up[x], up[y]
    apart = np.unique(np.minimum(a, b)[a != b] * len(up) + np.maximum(a, b)[a != b])
    return [(y[new], x[new]), (apart // len(up), apart % len(up))]


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def confirmed_links(sets_of: Callable[[pa.Array], Iterable[np.ndarray]], percent: int, forest: Callable = linked_forest) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Within each cell of a family, a spanning forest of the links between full sets."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["family", "lo", "hi"]):
            starts = np.append(run_starts(rows, ["family", "lo", "hi"]), rows.num_rows).tolist()
            links: list[tuple[int, int]] = []
            everyone, found = rows["doc_id"].to_pylist(), iter(sets_of(rows["text"]))
            for begin, end in zip(starts, starts[1:], strict=False):
                ids = everyone[begin:end]
                sets = list(islice(found, end - begin))
                links += ((ids[x], ids[y]) for x, y in forest(sets, percent))
            yield _links(links)

    return link


def confirmed_groups(proposed: DataFrame, texts_of: Callable[[DataFrame], DataFrame], sets_of: Callable[[pa.Array], Iterable[np.ndarray]], percent: int, forest: Callable = linked_forest) -> DataFrame:
    """Turn proposed links into groups of texts that are truly alike.

    ``proposed`` has ``a`` and ``b``. Only texts with a proposed link are read in full:
    ``texts_of`` gets a table of their ``doc_id`` and returns ``doc_id`` and ``text`` of
    these and maybe of others. Large families are compared in blocks. ``forest`` finds the links among the sets of a block.
    Returns ``node, component``.
    """
    families = connected_components(proposed)
    members = saved(families.select("node", "component").union(families.select("component", "component")).distinct().toDF("doc_id", "family"), "families")
    found = saved(joined(texts_of(members), members, "doc_id").dropDuplicates(["doc_id"]), "members")
    cells = in_blocks(found, "family", "doc_id", CELL_BYTES, F.octet_length("text") + CELL_BYTES // CELL_ROWS)
    return connected_components(cells.mapInArrow(confirmed_links(sets_of, percent, forest), "a long, b long"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets are alike.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are not
    read. Documents are linked if 100 * intersection >= 75 * union. Returns one
    row per input row: ``doc_id, n_shingles, component_id`` (smallest doc_id
    reachable by links, itself included) and ``kept`` (the document is that
    smallest one). Texts that are null or have no words link with nothing.
    Repeated rows share one result. A row without doc_id links with nothing,
    has no component and is kept.

    Equal sets count as one document until the end, so exact copies cost no
    comparison. Groups of alike documents that are too large for one task are
    compared in blocks.
    """
    signed = saved(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_signed, "doc_id long, n_shingles long, set_a long, set_b long, signature binary"), "signatures")
    kinds = ["set_a", "set_b", "n_shingles"]
    known = signed.where("doc_id is not null and n_shingles > 0")
    distinct = saved(known.groupBy(*kinds).agg(F.min(F.struct("doc_id", "signature")).alias("x"), F.count("*").alias("copies")).select(*kinds, "copies", "x.*"), "sets")
    keyed = distinct.select("doc_id", "signature").mapInArrow(_keyed, "key long, doc_id long, signature binary")
    proposed = in_blocks(keyed, "key", "doc_id", CELL_ROWS).mapInArrow(signature_links(np.uint16, DISTANCE), "a long, b long")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    groups = confirmed_groups(proposed, lambda _: texts, column_sets, PERCENT)
    labelled = distinct.drop("signature", "copies").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(*kinds, F.coalesce("component", "doc_id").alias("component"))
    return looked_up(signed.drop("signature"), labelled, kinds, distinct, "doc_id").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
