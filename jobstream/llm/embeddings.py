"""Near-duplicate vectors by an inverted multi-index.

Unit vectors are cut into halves, and each half has a codebook of its own. A
vector's cell is its pair of nearest codes, so a few codes span a fine grid. The
planes between codes tell how far a vector is from each other cell at least.
That distance is a sum over the halves, so a search walks the codes of both
halves in order of distance and visits the nearest cells first. It ends at the
radius within which sampled vectors, moved as far as a link allows, meet again
with the target recall. Every pair that meets is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstream.llm.common import joined, looked_up, run_starts, runs, saved
from jobstream.llm.components import connected_components

LEAST = 0.93
#: Vectors that are compared as a block, and bounds on what is fitted on a sample.
MOST_ROWS, MOST_CODES, SAMPLE_A_CODE = 2_000, 1024, 64
#: Share of links at the very limit that the traversal has to reach, and trials for each sampled vector.
TARGET_RECALL, TRIALS = 0.999, 16
#: Allowance for rounding in squared distances, and numbers held at once.
SLACK, AT_ONCE = 1e-6, 1 << 20


def codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Codes of a sample of half vectors by Lloyd's method."""
    codes = points[np.linspace(0, len(points) - 1, size).astype(int)].copy()
    for _ in range(10):
        near = _distances(points, codes).argmin(axis=1)
        for k in range(size):
            if (near == k).any():
                codes[k] = points[near == k].mean(axis=0)
    return codes


def _distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ codes.T + (codes**2).sum(axis=1)[None, :]


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _reach(points: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest code, and the least squared distance to the points of every code."""
    away = _distances(points, codes)
    own = away.argmin(axis=1)
    apart = np.stack([np.sqrt(((codes - c) ** 2).sum(axis=1)) for c in codes])[own]
    ahead = away - away.min(axis=1)[:, None]
    return own, np.divide(ahead, 2 * apart, out=np.zeros_like(ahead), where=apart > SLACK) ** 2


Books = tuple[np.ndarray, np.ndarray]


def _halves(vectors: np.ndarray, books: Books) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    half = vectors.shape[1] // 2
    return *_reach(vectors[:, :half], books[0]), *_reach(vectors[:, half:], books[1])


def search_radius(sample: np.ndarray, books: Books, least: float, recall: float = TARGET_RECALL) -> float:
    """Squared distance to cells up to which links at the limit are found with ``recall``.

    Every sampled vector is moved to a cosine of ``least`` towards others of the
    sample, and both ends have to visit each other's cell. No link is further
    from a cell than its own length, which bounds the radius.
    """
    rng, needed = np.random.default_rng(0), []
    for _ in range(TRIALS):
        aside = sample[rng.permutation(len(sample))]
        aside = aside - (aside * sample).sum(axis=1)[:, None] * sample
        length = np.linalg.norm(aside, axis=1)
        apart = length > SLACK
        ends, aside = sample[apart], aside[apart] / length[apart, None]
        a, first, b, second = _halves(ends, books)
        c, third, d, fourth = _halves(least * ends + (1 - least**2) ** 0.5 * aside, books)
        row = np.arange(len(ends))
        needed.append(np.maximum(first[row, c] + second[row, d], third[row, a] + fourth[row, b]))
    far = np.concatenate(needed)
    most = 2 - 2 * least
    return min(most, float(np.quantile(far, recall, method="higher"))) + SLACK if len(far) else most + SLACK


def near_cells(vectors: np.ndarray, books: Books, radius: float) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each unit vector's cell, and the cells that its search visits, nearest first."""
    wide, home, cells = len(books[1]), [], []
    step = max(1, AT_ONCE // (len(books[0]) + wide))
    for at in range(0, len(vectors), step):
        a, first, b, second = _halves(vectors[at : at + step], books)
        home.append(a * wide + b)
        rows, columns = first.argsort(axis=1, kind="stable"), second.argsort(axis=1, kind="stable")
        for i, j, x, y in zip(rows, columns, np.take_along_axis(first, rows, 1), np.take_along_axis(second, columns, 1), strict=True):
            x, y = x[: np.searchsorted(x, radius, "right")], y[: np.searchsorted(y, radius, "right")]
            away = (x[:, None] + y[None, :]).ravel()
            order = away.argsort(kind="stable")[: np.count_nonzero(away <= radius)]
            cells.append(i[order // len(y)] * wide + j[order % len(y)])
    return np.concatenate(home), cells


def near_vectors(embeddings: DataFrame, least: float = LEAST) -> DataFrame:
    """Group vectors of equal label whose cosine is at least ``least``.

    ``embeddings`` has ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label`` (integer); other columns are not read. Vectors that are null, zero
    or hold null or non-finite components, and those without label, link with
    nothing; so do vectors of different lengths. Returns per row ``vec_id,
    n_links`` (other vectors linked directly), ``component_id`` (smallest vec_id
    reachable, itself included) and ``kept`` (the vector is that one).

    Searches visit cells up to a recall of 0.999 for links at the very limit, and
    closer links are found more surely. Equal vectors count as one until the end.
    Cells with very many vectors are compared in blocks, and each task returns
    counts and a spanning forest, never all its links. Vectors without any
    structure are near many cells, and then most pairs of a label are compared.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & norm.isNotNull() & (norm > 0) & (norm < float("inf"))
    rows = saved(rows.withColumn("unit", F.when(usable, F.transform("v", lambda x: x / norm))).drop("v"), "vectors")
    known = rows.where("unit is not null")
    kinds = saved(known.groupBy("label", "unit").agg(F.min("vec_id").alias("kind"), F.count("*").alias("copies")), "kinds")
    widths = kinds.groupBy("label", F.size("unit").alias("n")).count().groupBy("n").agg(F.sum("count").alias("all"), F.max("count").alias("most"))
    links = [_linked(kinds.where(F.size("unit") == r.n), r.n, r["all"], r.most, least) for r in widths.collect()]
    found = links[0] if links else kinds.select("kind", F.col("kind").alias("b"), F.lit(0).cast("long").alias("n")).limit(0)
    for more in links[1:]:
        found = found.union(more)
    found = saved(found, "links")
    counts = found.groupBy("kind").agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null").select(F.col("kind").alias("a"), "b"))
    classes = kinds.join(counts, "kind", "left").join(groups.toDF("kind", "component"), "kind", "left")
    classes = classes.select("label", "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "kind").alias("component_id"))
    labelled = looked_up(rows, classes, ["label", "unit"], kinds, "vec_id")
    component = F.coalesce("component_id", "vec_id")
    return labelled.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _linked(kinds: DataFrame, width: int, count: int, most: int, least: float) -> DataFrame:
    """Links of vectors of one length: ``kind, b, n``, a forest and partial counts.

    ``count`` is the number of vectors, ``most`` that of the largest label.
    """
    size = min(MOST_CODES, max(2, math.ceil((most / MOST_ROWS) ** 0.5)))
    share = min(1.0, 2 * SAMPLE_A_CODE * size / count)
    chosen = kinds.where(F.pmod(F.xxhash64("kind"), F.lit(1 << 20)) <= int(share * (1 << 20))).select("unit").limit(SAMPLE_A_CODE * size)
    sample = np.array([r.unit for r in chosen.collect()] or np.zeros((1, width)), np.float64)
    size = min(size, len(sample))
    books = codebook(sample[:, : width // 2], size), codebook(sample[:, width // 2 :], size)
    radius = search_radius(sample, books, least)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home, cells = near_cells(_vectors(batch["unit"]), books, radius)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int64()), pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "home", "cells"])

    placed = kinds.mapInArrow(place, "label long, unit array<double>, kind long, copies long, home long, cells array<long>")
    blocks = saved(placed.groupBy("label", F.col("home").alias("cell")).agg(F.ceil(F.count("*") / MOST_ROWS).alias("blocks")), "blocks")
    block = lambda cell, part: F.shiftleft(cell, 32) + part
    own = joined(placed, blocks.withColumnsRenamed({"cell": "home", "blocks": "parts"}), ["label", "home"])
    own = own.select("label", "unit", "kind", "copies", block(F.col("home"), F.pmod(F.xxhash64("kind"), "parts")).alias("own"), F.explode("cells").alias("cell"))
    met = joined(own, blocks, ["label", "cell"]).withColumn("part", F.explode(F.expr("sequence(0L, blocks - 1)")))
    other = block(F.col("cell"), F.col("part"))
    pairs = met.select("label", F.least("own", other).alias("lo"), F.greatest("own", other).alias("hi"), "own", "kind", "copies", "unit")
    pairs = pairs.repartition("label", "lo", "hi").sortWithinPartitions("label", "lo", "hi")
    return pairs.mapInArrow(lambda batches: _compared(batches, least), "kind long, b long, n long")


def _compared(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Exact cosines between two blocks, or within one; every pair meets once."""
    for rows in runs(batches, ["label", "lo", "hi"]):
        starts = np.append(run_starts(rows, ["label", "lo", "hi"]), rows.num_rows).tolist()
        out: list[tuple[int, int | None, int]] = []
        for begin, end in zip(starts, starts[1:], strict=False):
            part = rows.slice(begin, end - begin)
            ids, copies, own = (part[c].to_numpy() for c in ("kind", "copies", "own"))
            lo, hi = part["lo"][0].as_py(), part["hi"][0].as_py()
            left, right = np.flatnonzero(own == lo), np.flatnonzero(own == hi)
            if not len(left) or not len(right):
                continue
            units = _vectors(part["unit"])
            x, y = np.nonzero(units[left] @ units[right].T >= least)
            x, y = left[x], right[y]
            if lo == hi:
                x, y = x[x < y], y[x < y]
            if not len(x):
                continue
            n = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
            group = np.arange(len(ids))
            while True:
                low = group.copy()
                np.minimum.at(low, x, group[y])
                np.minimum.at(low, y, group[x])
                low = low[low]
                if (low == group).all():
                    break
                group = low
            out += ((k, None, int(c)) for k, c in zip(ids.tolist(), n.tolist(), strict=True) if c)
            out += ((int(ids[i]), int(ids[group[i]]), 0) for i in np.flatnonzero(group != np.arange(len(ids))))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(3)], ["kind", "b", "n"])
