"""Aligning the tokens of two tokenizers by pointer jumping.

A byte-level tokenizer and a piece tokenizer spell the same bytes, a blank and the
text. Every token of either points to the token farthest to the right that it
overlaps, itself included. Doubling these successors for all tokens of a slice of
texts at once leads each to the last token of its group; groups end where tokens
of both tokenizers end together.

The two tokens that end a group together are linked. One of them then ends with
the bytes of the other, so the pairs that can ever be linked follow from the
vocabularies alone. Their number bounds the table of counts, however large the
corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from jobstream.llm.byte_bpe import SLICE_CHARS, Labels, Pairs, encoder
from jobstream.llm.common import free_name

COMMA, BAR, SEMICOLON = b",|;"
COUNTS = {"n_a": "long", "n_b": "long", "n_groups": "long", "groups": "string", "links": "binary"}


class Aligner:
    """Two tokenizers, and the numbered pairs of their tokens that can end together."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self.a, self.b = encoder(ranks), SentencePieceProcessor(model_proto=pieces)
        sign = lambda i: b"" if self.b.is_control(i) or self.b.is_unknown(i) else bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        spelt = {i: sign(i) for i in range(self.b.get_piece_size())}
        self.spelt_b = Labels(spelt)
        ends_a = {self.a.bytes.data[s : s + n].tobytes(): [i] for i, (s, n) in enumerate(zip(self.a.bytes.starts.tolist(), self.a.bytes.sizes.tolist(), strict=True)) if n}
        ends_b: dict[bytes, list[int]] = {}
        for i, token in spelt.items():
            if token:
                ends_b.setdefault(token, []).append(i)
        pairs = [(a, b) for token, own in ends_a.items() for k in range(len(token)) for b in ends_b.get(token[k:], ()) for a in own]
        pairs += [(a, b) for token, own in ends_b.items() for k in range(1, len(token)) for a in ends_a.get(token[k:], ()) for b in own]
        self.pairs = np.array(pairs, np.int64).reshape(-1, 2)
        self.numbers = Pairs(self.pairs[:, 0], self.pairs[:, 1], np.arange(len(pairs)))
        self.decimals = Labels({i: b"%d " % i for i in range(max(len(self.a.bytes.sizes), len(spelt)))})

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and counts of both tokenizers; texts that either cannot spell have none."""
        ids_a, count_a = self.a.encode([" " + t for t in texts])
        found = self.b.encode(texts, num_threads=1)
        count_b = np.array([len(x) for x in found], np.int64)
        ids_b = np.fromiter(chain.from_iterable(found), np.int32, int(count_b.sum()))
        end_a, end_b = (np.append(0, np.cumsum(labels.sizes[ids]))[np.append(0, np.cumsum(count))] for labels, ids, count in ((self.a.bytes, ids_a, count_a), (self.spelt_b, ids_b, count_b)))
        data_a, data_b = self.a.bytes.write(ids_a).tobytes(), self.spelt_b.write(ids_b).tobytes()
        good = np.array([bool(t) and b" " + t.encode() == data_a[end_a[i] : end_a[i + 1]] == data_b[end_b[i] : end_b[i + 1]] for i, t in enumerate(texts)], bool)
        return ids_a[np.repeat(good, count_a)], count_a * good, ids_b[np.repeat(good, count_b)], count_b * good

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, bytes, np.ndarray]]:
        """Per text: tokens of each tokenizer, groups, their ids as text, and the numbers of the linked pairs."""
        ids_a, count_a, ids_b, count_b = self.tokens(texts)
        end_a, end_b = np.cumsum(self.a.bytes.sizes[ids_a]), np.cumsum(self.spelt_b.sizes[ids_b])
        group_a, group_b, last_a, last_b = groups(end_a, end_b)
        links = self.numbers.find(ids_a[last_a], ids_b[last_b])
        # Within each group the ids of the first tokenizer come before those of the second.
        size_a, size_b = np.bincount(group_a, minlength=len(last_a)), np.bincount(group_b, minlength=len(last_a))
        begin = np.cumsum(size_a + size_b) - size_a - size_b
        place_a = begin[group_a] + np.arange(len(ids_a)) - (np.cumsum(size_a) - size_a)[group_a]
        place_b = (begin + size_a)[group_b] + np.arange(len(ids_b)) - (np.cumsum(size_b) - size_b)[group_b]
        ids, marks = np.zeros(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), COMMA, np.uint8)
        ids[place_a], ids[place_b] = ids_a, ids_b
        marks[place_a[last_a]], marks[place_b[last_b]] = BAR, SEMICOLON
        written = self.decimals.write(ids)
        ends = np.cumsum(self.decimals.sizes[ids])
        written[ends - 1] = marks
        tokens = np.append(0, np.cumsum(count_a + count_b))
        at = np.append(0, ends)[tokens]
        first = np.searchsorted(begin, tokens)
        for i, (a, b) in enumerate(zip(count_a.tolist(), count_b.tolist(), strict=True)):
            yield a, b, int(first[i + 1] - first[i]), written[at[i] : max(at[i], at[i + 1] - 1)].tobytes(), links[first[i] : first[i + 1]]


def groups(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group of every token of two spellings of the same bytes, given where the tokens end.

    Also returns the last token of either spelling in each group.
    """
    # Tokens are numbered by where they end; of two that end together, the second spelling's comes later.
    over_a, over_b = np.searchsorted(end_b, end_a), np.searchsorted(end_a, end_b)
    own_a = np.arange(len(end_a)) + over_a
    own_b = np.arange(len(end_b)) + np.searchsorted(end_a, end_b, "right")
    farthest = np.zeros(len(end_a) + len(end_b), np.int64)
    farthest[own_a] = own_b[over_a]
    farthest[own_b] = np.maximum(own_b, own_a[over_b])
    while not np.array_equal(jumped := farthest[farthest], farthest):
        farthest = jumped
    last = np.flatnonzero(farthest == np.arange(len(farthest)))
    group = np.searchsorted(last, farthest)
    return group[own_a], group[own_b], np.searchsorted(own_a, last - 1), np.searchsorted(own_b, last)


@lru_cache(maxsize=1)
def aligner(ranks: bytes, pieces: bytes) -> Aligner:
    """The two tokenizers of these files' contents, once per process."""
    return Aligner(ranks, pieces)


def align_texts(documents: DataFrame, ranks: bytes, pieces: bytes, digests: bool = False) -> DataFrame:
    """Align the tokens that two tokenizers make of every whole text.

    ``ranks`` and ``pieces`` are the contents of a byte-level vocabulary and of a
    piece model. Needs a string column ``text``; other columns pass through, except
    those named like the new ones, which are replaced. Adds ``n_a``, ``n_b`` and
    ``n_groups``; ``groups``, the ids of each group as in ``a1,a2|b1;a3|b2,b3``, or
    with ``digests`` their SHA-256; and ``links``, the numbers of the linked pairs as
    packed 32-bit integers. Texts that are null, empty or changed by a tokenizer have
    no tokens, no groups and no links. Repeated rows are aligned each.
    """
    kept = [c for c in documents.columns if c not in COUNTS]
    text = free_name(documents.columns, "aligned_text")
    schema = documents.select(*kept, *(F.lit(None).cast(t).alias(c) for c, t in COUNTS.items())).schema

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = aligner(ranks, pieces)
        for batch in batches:
            texts, start = [t or "" for t in batch[text].to_pylist()], 0
            sizes = np.cumsum([len(t) for t in texts])
            while start < len(texts):
                stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_CHARS, "right")))
                rows = [(a, b, n, (sha256(ids).hexdigest() if digests else ids.decode()) if a else "", links.tobytes()) for a, b, n, ids, links in machine.align(texts[start:stop])]
                part = batch.slice(start, stop - start)
                types = [pa.int64()] * 3 + [pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))], [*kept, *COUNTS])
                start = stop

    return documents.select(*kept, F.col("text").alias(text)).mapInArrow(work, schema)


def count_links(aligned: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """How often each pair of tokens is linked in all aligned texts: ``pair, a, b, n_links``.

    Every task adds up its own texts first. There are at most as many rows as the
    two vocabularies have pairs of which one token ends with the other.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(aligner(ranks, pieces).pairs), np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["links"].to_pylist()), np.int32), minlength=len(total))
        pair = np.flatnonzero(total)
        a, b = aligner(ranks, pieces).pairs[pair].T
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pair, a, b, total[pair])], ["pair", "a", "b", "n_links"])

    found = aligned.select("links").mapInArrow(count, "pair long, a long, b long, n_links long")
    return found.groupBy("pair", "a", "b").agg(F.sum("n_links").alias("n_links"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """How common the links of each aligned text are in the corpus.

    ``counts`` comes from ``count_links``; it is bounded by the vocabularies, so every
    task gets it whole. In place of ``links`` come ``n_links``; ``n_best``, those
    links whose pair is the most frequent of its second token, ties included; and
    ``count_sum``, the pairs' counts added up over the links.
    """
    rows = counts.toPandas()
    total = np.zeros(int(rows["pair"].max()) + 1 if len(rows) else 0, np.int64)
    best = np.zeros(len(total), bool)
    total[rows["pair"]] = rows["n_links"]
    best[rows["pair"]] = rows["n_links"] == rows.groupby("b")["n_links"].transform("max")
    shared = aligned.sparkSession.sparkContext.broadcast((total, best))
    new = ["n_links", "n_best", "count_sum"]
    kept = [c for c in aligned.columns if c not in (*new, "links")]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, best = shared.value
        for batch in batches:
            found = [np.frombuffer(x, np.int32) for x in batch["links"].to_pylist()]
            columns = [[len(x) for x in found], [int(best[x].sum()) for x in found], [int(total[x].sum()) for x in found]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *(pa.array(c, pa.int64()) for c in columns)], [*kept, *new])

    return aligned.select(*kept, "links").mapInArrow(rate, aligned.select(*kept, *(F.lit(None).cast("long").alias(c) for c in new)).schema)
