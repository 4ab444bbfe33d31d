"""Removing lines that repeat, exactly or nearly, across all documents.

A line is the set of its strings of five bytes. At a similarity of 0.7, a line
may differ from another in one letter from 33 bytes on, and in a word of five
letters from 55 bytes on. MinHash signatures of 48 minima are laid out as a
grid and cut into 24 bands of four, along its rows and along its columns; lines
that share a band and, by four bits of each, 26 of all minima are candidates. That finds 99.2 % of
the true links at a similarity of 0.7, and 99.9 % at 0.75. Exact Jaccard
similarities confirm the links, a distributed union-find turns them into
groups, and the first line of each group stays.

Band keys travel in packed records, many to a row: a task deals the records of its
lines out to parts by key, and each part is sorted and compared as a whole. Keys of
very many lines are cut into blocks, of which any two meet in a part of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstream.llm.common import U64, constants, free_name, joined, mix, ranges, saved, text_slices
from jobstream.llm.near_duplicates import cell_links, confirmed_groups
from jobstream.llm.shingles import FOLDED_BYTE, SPACE, prefix_sums

WIDTH, PLACES, ROWS = 5, 48, 4
PERCENT = 70
#: Shorter lines hold too few strings to compare; only their exact copies repeat.
LEAST_BYTES = 20
#: Of all minima, of which four bits each are compared, how many may differ. A looser
#: rule chains unlike lines of a large corpus into one family.
DISTANCE = 22
#: Of all minima, how many must agree before two lines of a large family are compared in full.
AGREEING, LARGE_FAMILY = 24, 24
#: Text that is hashed at once, so that all steps find it in the processor's cache.
LINE_SLICE = 1 << 17
#: 64-bit words of the filter by which tasks pick the lines to compare in full.
FILTER_WORDS = 1 << 20
_FACTORS = constants(PLACES, 41)
_GRID = np.arange(PLACES)
#: The minima of each band.
_BANDS = np.concatenate([_GRID.reshape(-1, ROWS), _GRID.reshape(ROWS, -1).T])
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bands that are shuffled at once, to keep shuffles small.
BANDS_AT_ONCE = 8
#: Half of a band key, the line, and four bits of each of its minima.
RECORD = np.dtype([("key", np.uint32), ("line", np.int64), ("signs", np.uint8, PLACES // 2)])
#: Records of a part; lines of a block of a frequent key; one line in how many is counted to find such keys.
PART_RECORDS, BLOCK_LINES, COUNTED = 250_000, 20_000, 64
#: Bound of the number of frequent keys, which every task gets.
FREQUENT_KEYS = 1_000_000


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text and place of every line of several texts, without its line break."""
    breaks = np.flatnonzero(data == 0x0A)
    text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    at = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((at, text))
    at, text = at[order], text[order]
    stop = np.append(at[1:] - 1, 0)
    last = np.append(text[1:] != text[:-1], True)
    stop[last] = offsets[text[last] + 1]
    first = np.searchsorted(text, np.arange(len(offsets) - 1))
    return at, stop, text, np.arange(len(at)) - first[text]


def _lines(data: np.ndarray, offsets: np.ndarray, least: int = LEAST_BYTES) -> tuple[np.ndarray, ...]:
    """Bounds, text, place and hash of the lines of enough bytes that are not blank; A-Z equal a-z."""
    start, end, text, place = line_bounds(data, offsets)
    good = (end - start >= least) & (end > start)
    # Only a line that begins with white space can be blank.
    maybe = np.flatnonzero(good)
    maybe = maybe[SPACE[data[start[maybe]]]]
    if len(maybe):
        size = end[maybe] - start[maybe]
        good[maybe] = np.logical_or.reduceat(~SPACE[data[ranges(start[maybe], size)]], np.cumsum(size) - size)
    start, end, text, place = start[good], end[good], text[good], place[good]
    total, down = prefix_sums(data, FOLDED_BYTE)
    return start, end, text, place, mix((total[end] - total[start]) * down[start]).view(np.int64), total, down


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slice of texts, where its lines stand, and the signatures of those that are long enough.

    The latter are listed once a slice, with 16 bits of each of their 48 minima. Those of a
    fixed share of the lines stand in a column of their own as well, to count keys by.
    """
    for batch in batches:
        for row, data, offsets in text_slices(batch["text"], LINE_SLICE):
            start, end, text, place, line, total, down = _lines(data, offsets, 1)
            owner = batch["doc_id"].take(pa.array(text + row))
            known, first = np.unique(line, return_index=True)
            long = end[first] - start[first] >= LEAST_BYTES
            first = np.sort(first[long])
            # Bounds of a line's strings; what lies between two lines is passed over.
            bounds = np.stack([start[first], end[first] - WIDTH + 1], axis=1).ravel()
            strings = np.append(mix((total[WIDTH:] - total[:-WIDTH]) * down[: max(0, len(total) - WIDTH)]), U64(0)) if len(first) else total
            least = minima(strings, bounds)[::2]
            packed = [place.astype(np.int32), line, line[first], least, least[line[first] % COUNTED == 0]]
            columns = [pa.ListArray.from_arrays(pa.array([0, len(owner)], pa.int32()), owner), *(pa.array([x.tobytes()], pa.binary()) for x in packed)]
            yield pa.RecordBatch.from_arrays(columns, ["owners", "places", "found", "lines", "minima", "counted"])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Document, place and hash of every line of the scanned slices."""
    for batch in batches:
        columns = [batch["owners"].flatten(), *(pa.array(np.frombuffer(b"".join(batch[c].to_pylist()), kind)) for c, kind in (("places", np.int32), ("found", np.int64)))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "place", "line"])


def minima(strings: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """16 bits of the minimum, under 48 hash functions, of the strings from each head up to the next."""
    values = (strings >> U64(32)).astype(np.uint32)
    if not len(heads):
        return np.zeros((0, PLACES), np.uint16)
    least, hashed = np.empty((PLACES, len(heads)), np.uint32), np.empty_like(values)
    for f, own in zip(_FACTORS.astype(np.uint32), least, strict=True):
        np.minimum.reduceat(np.multiply(values, f, out=hashed), heads, out=own)
    return np.ascontiguousarray((mix(least.astype(U64)) >> U64(48)).astype(np.uint16).T)


def _band_keys(least: np.ndarray, band: int) -> np.ndarray:
    return mix(np.take(least, _BANDS[band], axis=1).view(U64)[:, 0] + constants(len(_BANDS), 43)[band]).view(np.int64)


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Line ids and minima of all slices of a batch."""
    return np.frombuffer(b"".join(batch["lines"].to_pylist()), np.int64), np.frombuffer(b"".join(batch["minima"].to_pylist()), np.uint16).reshape(-1, PLACES)


def _frequent_keys(signed: DataFrame, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys of more lines than a block, estimated from a fixed share of the lines, and their number of blocks."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = np.frombuffer(b"".join(batch["counted"].to_pylist()), np.uint16).reshape(-1, PLACES)
            keys, counts = np.unique(np.concatenate([_band_keys(least, k) for k in range(len(_BANDS))]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    found = signed.select("counted").mapInArrow(sample, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") * COUNTED > block).toPandas().sort_values("key")
    return found["key"].to_numpy(np.int64), -(-found["n"].to_numpy(np.int64) * COUNTED // block)


def _dealt(signed: DataFrame, bands: range, parts: int, frequent) -> DataFrame:
    """Packed records of some bands of each line, dealt out to parts in which equal keys meet."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, blocks = frequent.value
        for batch in batches:
            line, least = _unpacked(batch)
            records = np.zeros(len(line) * len(bands), RECORD)
            records["line"] = np.tile(line, len(bands))
            keys = np.concatenate([_band_keys(least, k) for k in bands])
            records["key"] = keys.view(U64) >> U64(32)
            few = least.astype(np.uint8) & 15
            records["signs"] = np.tile(few[:, ::2] << 4 | few[:, 1::2], (len(bands), 1))
            part = ((keys.view(U64) & U64(0xFFFFFFFF)) % U64(parts)).astype(np.int64 if len(hot) or parts > 1 << 16 else np.uint16)
            if len(hot):
                at = np.minimum(np.searchsorted(hot, keys), len(hot) - 1)
                often = hot[at] == keys
                rows, n = np.flatnonzero(often), blocks[at[often]]
                own = (mix(records["line"][rows].view(U64)) % n.astype(U64)).astype(np.int64)
                other, rows, own = ranges(np.zeros(len(n), np.int64), n), np.repeat(rows, n), np.repeat(own, n)
                meet = other != own
                low, high = np.minimum(own, other)[meet].astype(U64), np.maximum(own, other)[meet].astype(U64)
                cells = -1 - (mix(mix(keys[rows[meet]].view(U64) + low) + high) >> U64(1)).astype(np.int64)
                records, part = np.concatenate([records[~often], records[rows[meet]]]), np.concatenate([part[~often], cells])
            order = np.argsort(part, kind="stable")
            part = part[order]
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
            offsets = (np.append(first, len(part)) * RECORD.itemsize).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(np.take(records, order))])
            yield pa.RecordBatch.from_arrays([pa.array(part[first].astype(np.int64)), packed], ["part", "records"])

    return signed.select("lines", "minima").mapInArrow(deal, "part long, records binary")


def _compared(rows: pa.Table) -> pa.Table:
    """Links between the lines of a part that share a key and enough minima."""
    records = np.frombuffer(b"".join(rows["records"].to_pylist()), RECORD)
    # Half of a line's hash is enough to bring its copies together.
    order = np.argsort(records["key"].astype(U64) << U64(32) | records["line"].view(U64) >> U64(32))
    key, line = np.take(records["key"], order), np.take(records["line"], order)
    new = np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1]))[: len(key)]
    key, line, order = key[new], line[new], order[new]
    starts = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)]), len(key))
    a, b = cell_links(starts, np.take(records["signs"], order, axis=0).view(U64), 4, DISTANCE)
    return pa.table({"a": line[a], "b": line[b]})


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query as soon as it ends, not when the driver collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _proposed(signed: DataFrame) -> DataFrame:
    """Links between lines that share a band; a few bands at a time, to keep shuffles small."""
    lines = signed.agg(F.sum(F.octet_length("lines"))).first()[0] or 0
    block = max(BLOCK_LINES, lines // 8 * len(_BANDS) // FREQUENT_KEYS)
    frequent = signed.sparkSession.sparkContext.broadcast(_frequent_keys(signed, block))
    parts, links = 1 + lines // 8 * BANDS_AT_ONCE // PART_RECORDS, []
    with shuffles_removed(signed.sparkSession):
        for first in range(0, len(_BANDS), BANDS_AT_ONCE):
            dealt = _dealt(signed, range(first, min(first + BANDS_AT_ONCE, len(_BANDS))), parts, frequent)
            links.append(saved(dealt.groupBy("part").applyInArrow(_compared, "a long, b long"), "proposed"))
    return reduce(DataFrame.union, links)


def _line_texts(documents: DataFrame, members: DataFrame) -> DataFrame:
    """The texts of the lines that ``members`` lists, and of few others.

    Every task gets a bit for each line, which some lines share. That keeps the filter at
    8 MB however many lines there are, and most lines in the tasks that read them.
    """
    word = F.col("doc_id").bitwiseAND(F.lit(FILTER_WORDS - 1)).alias("word")
    found = members.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, cast(shiftrightunsigned(doc_id, 58) as int)))").alias("bits")).toPandas()
    bits = np.zeros(FILTER_WORDS, np.int64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    wanted = documents.sparkSession.sparkContext.broadcast(bits.view(U64))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = wanted.value
        for batch in batches:
            for _, data, offsets in text_slices(batch["text"], LINE_SLICE):
                start, end, _, _, line, _, _ = _lines(data, offsets)
                own = np.flatnonzero(known[line & (FILTER_WORDS - 1)] >> (line.view(U64) >> U64(58)) & U64(1))
                line, first = np.unique(line[own], return_index=True)
                first = own[first]
                size = (end - start)[first]
                texts = pa.Array.from_buffers(pa.string(), len(line), [None, pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int32)), pa.py_buffer(data[ranges(start[first], size)])])
                yield pa.RecordBatch.from_arrays([pa.array(line), texts], ["doc_id", "text"])

    return documents.mapInArrow(read, "doc_id long, text string")


def line_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct five-byte strings of each line."""
    for _, data, offsets in text_slices(column):
        total, down = prefix_sums(data, FOLDED_BYTE)
        strings = mix((total[WIDTH:] - total[:-WIDTH]) * down[: max(0, len(total) - WIDTH)])
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            found = np.sort(strings[a : max(a, b - WIDTH + 1)])
            new = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=new[1:])
            yield found[new]


def sketched_forest(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Like ``linked_forest``; in a large family only sets whose minima agree are compared in full."""
    rest = np.flatnonzero([len(s) > 0 for s in sets])
    signs = minima(np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])).astype(np.uint8) if LARGE_FAMILY <= len(sets) == len(rest) else None
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            close = range(len(rest)) if signs is None else np.flatnonzero((signs[rest] == signs[x]).sum(axis=1) >= AGREEING).tolist()
            near = [k for k in close if _alike(sets[x], sets[rest[k]], percent)]
            if near:
                yield from ((x, int(y)) for y in rest[near])
                reached += rest[near].tolist()
                rest = np.delete(rest, near)


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have the Jaccard similarity."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = np.count_nonzero(both[1:] == both[:-1])
    return 100 * common >= percent * (len(a) + len(b) - common)


def deduplicate_lines(documents: DataFrame) -> DataFrame:
    """Remove every line that repeats an earlier one, exactly or nearly.

    ``documents`` needs ``doc_id`` and ``text``; other columns pass through,
    except ``removed_lines``, which is replaced by the number of lines taken out.
    Lines are parted by line feeds; blank ones stay. Lines are alike if they are
    equal but for the case of A-Z or, from 20 bytes on, if the Jaccard similarity of
    their strings is at least 0.7. Of each group the line of the smallest doc_id,
    and there the first, stays. Repeated rows count
    as one document and keep the same lines. Null texts and rows without doc_id
    stay as they are. A document may end up with an empty text.
    """
    known = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    scanned = saved(known.mapInArrow(_scanned, f"owners array<{kind}>, places binary, found binary, lines binary, minima binary, counted binary"), "scanned")
    lines = scanned.select("owners", "places", "found").mapInArrow(_listed, f"doc_id {kind}, place int, line long")
    groups = saved(confirmed_groups(_proposed(scanned.select("lines", "minima", "counted")), lambda members: _line_texts(known, members), line_sets, PERCENT, sketched_forest).toDF("line", "component"), "groups")
    first = lines.groupBy("line").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
    heads = groups.select("component").distinct().withColumn("line", F.col("component"))
    alike = joined(first, groups.unionByName(heads), "line", "left").where("n > 1 or component is not null")
    alike = saved(alike.select("line", F.coalesce("component", "line").alias("component"), "first"), "alike")
    stays = alike.groupBy("component").agg(F.min("first").alias("stays"))
    repeated = saved(alike.join(stays, "component").select("line", "stays"), "repeated")
    gone = joined(lines, repeated, "line").where("stays <> struct(doc_id, place)")
    places = free_name(documents.columns, "repeated_places")
    gone = gone.groupBy("doc_id").agg(F.collect_set("place").alias(places))
    kept = [c for c in documents.columns if c not in ("text", "removed_lines")]
    rows = documents.select(*kept, F.col("text")).join(gone, "doc_id", "left").select(*kept, "text", places)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch["text"].to_pylist(), []
            for k, own in enumerate(batch[places].to_pylist()):
                counts.append(len(own or ()))
                if own:
                    out = set(own)
                    texts[k] = "\n".join(x for i, x in enumerate(texts[k].split("\n")) if i not in out)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, batch["text"].type), pa.array(counts, pa.int64())], [*kept, "text", "removed_lines"])

    order = [c for c in documents.columns if c != "removed_lines"]
    return rows.mapInArrow(remove, documents.select(*kept, "text", F.lit(0).cast("long").alias("removed_lines")).schema).select(*order, "removed_lines")
