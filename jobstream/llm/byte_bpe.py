"""Byte-level byte-pair encoding and decoding on padded matrices.

A text is cut by a split pattern, and the different pieces of a slice of texts are
laid out as rows of token ids, in matrices of rows of like length, padded at the
end. In each round every row merges its leftmost pair of the smallest rank: an
open hash table gives the ranks of pairs, the second token of the merged pair
drops out of each row, so the matrix narrows by one column, and only the two
pairs beside the merged token are looked up again. Rows without a pair to merge
leave the matrix.

Pieces too long for a matrix are rows of their own. There all occurrences of the
smallest pair merge in one round, unless that would differ from merging them one
by one.
"""

from __future__ import annotations

import json
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstream.llm.bpe import ranges
from jobstream.llm.common import U64, free_name

#: How texts are cut before merging: endings, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
EMPTY = ~U64(0)
#: Widths of the matrices, in tokens; longer pieces are merged on their own.
WIDTHS = (2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 14, 16, 20, 24, 32, 48, 64, 96, 128)
MATRIX_CELLS = 1 << 20
#: Characters of text whose pieces are held at once, and that are cut in one go.
SLICE_CHARS, WINDOW_CHARS = 2 << 20, 1 << 20


class Pairs:
    """Hash table from two neighbouring tokens to the token that they merge into."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(4 * len(merged)).bit_length())
        self.keys, self.merged, self.probes = np.full(1 << self.bits, EMPTY), np.full(1 << self.bits, NONE), 0
        keys, merged = self._key(left, right), merged.astype(np.int32)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == EMPTY
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.merged[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)
            self.probes += 1

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(U64) << U64(32)) | right.astype(np.uint32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * U64(0x9E3779B97F4A7C15)) >> U64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or NONE."""
        shape, keys = left.shape, self._key(left, right).ravel()
        slots = self._slot(keys)
        there = self.keys[slots]
        found = np.where(there == keys, self.merged[slots], NONE)
        rest = np.flatnonzero((there != keys) & (there != EMPTY))
        for _ in range(1, self.probes):
            if not len(rest):
                break
            slots[rest] = (slots[rest] + 1) & (len(self.keys) - 1)
            there = self.keys[slots[rest]]
            hit = there == keys[rest]
            found[rest[hit]] = self.merged[slots[rest[hit]]]
            rest = rest[~hit & (there != EMPTY)]
        return found.reshape(shape)


class Labels:
    """Writes the label of each token id, one after the other."""

    def __init__(self, labels: dict[int, bytes]):
        parts = [labels.get(i, b"") for i in range(max(labels, default=-1) + 1)]
        self.sizes = np.array([len(x) for x in parts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def write(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.starts[ids], self.sizes[ids])]


class ByteEncoder:
    """Encodes and decodes with the ranks of a byte-level vocabulary.

    ``ranks`` maps the bytes of every token to its id; the smaller id merges
    first. All 256 single bytes must be tokens.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.split = regex.compile(split)
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        found = [(ranks[t[:k]], ranks[t[k:]], i) for t, i in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        self.pairs = Pairs(*np.array(found, np.int64).reshape(-1, 3).T)
        self.bytes = Labels({i: t for t, i in ranks.items()})
        self.decimals = Labels({i: b"%d " % i for i in ranks.values()})
        # A piece that is a token as a whole is encoded as that token, even if merging does not lead to it.
        tokens = list(ranks)
        ids, sizes = self._merge_all(b"".join(tokens), np.array([len(t) for t in tokens], np.int64))
        first = ids[np.cumsum(sizes) - sizes]
        self.whole = {t: ranks[t] for t, i, n in zip(tokens, first.tolist(), sizes.tolist(), strict=True) if n > 1 or i != ranks[t]}

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text, in lists of bounded length.

        Long texts are cut in windows. What the end of a window can change are its
        last two pieces, so the next window starts with these.
        """
        start, size = 0, WINDOW_CHARS
        while len(text) - start > size:
            found = self.split.findall(text, start, start + size)
            if len(found) < 3:
                size *= 2
                continue
            yield found[:-2]
            start, size = start + sum(map(len, found[:-2])), WINDOW_CHARS
        yield self.split.findall(text, start)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of several texts, one after the other, and the number of ids of each."""
        ids, counts = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        words: list[str] = []
        owners: list[tuple[int, int]] = []

        def flush() -> None:
            column = pa.array(words, pa.large_string()).dictionary_encode()
            kind, names = column.indices.to_numpy(), column.dictionary
            found, sizes = self._merge_pieces(names)
            heads = np.cumsum(sizes) - sizes
            ids.append(found[ranges(heads[kind], sizes[kind])])
            at = np.append(0, np.cumsum(sizes[kind]))
            ends = np.cumsum([n for _, n in owners])
            np.add.at(counts, [i for i, _ in owners], at[ends] - at[ends - [n for _, n in owners]])
            words.clear()
            owners.clear()

        held = 0
        for i, text in enumerate(texts):
            for found in self.pieces(text):
                words += found
                owners.append((i, len(found)))
                held += min(len(text), WINDOW_CHARS)
                if held >= SLICE_CHARS:
                    flush()
                    held = 0
        if words:
            flush()
        return np.concatenate(ids), counts

    def _merge_pieces(self, names: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of different pieces, and how many each has."""
        _, offsets, data = names.buffers()
        ends = np.frombuffer(offsets, np.int64)[names.offset : names.offset + len(names) + 1]
        raw = data.to_pybytes()[ends[0] : ends[-1]] if len(names) and data is not None else b""
        ids, sizes = self._merge_all(raw, np.diff(ends))
        if self.whole:
            heads = np.cumsum(sizes) - sizes
            for k, name in enumerate(names.to_pylist()):
                token = self.whole.get(name.encode())
                if token is not None:
                    ids[heads[k]] = token
                    ids[heads[k] + 1 : heads[k] + sizes[k]] = -1
                    sizes[k] = 1
            ids = ids[ids >= 0]
        return ids, sizes

    def _merge_all(self, raw: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces that lie one after the other, in buckets of like length."""
        letters = self.letters[np.frombuffer(raw, np.uint8)]
        starts, sizes = np.cumsum(lengths) - lengths, np.minimum(lengths, 1)
        rows, parts = [np.flatnonzero(lengths == 1)], [letters[starts[lengths == 1]]]
        shortest = 2
        for width in WIDTHS:
            bucket = np.flatnonzero((lengths >= shortest) & (lengths <= width))
            shortest = width + 1
            for some in np.split(bucket, range(MATRIX_CELLS // width, len(bucket), MATRIX_CELLS // width)):
                columns = np.arange(width)
                at = np.minimum(starts[some][:, None] + columns, max(0, len(letters) - 1))
                tokens = np.where(columns < lengths[some][:, None], letters[at] if len(some) else 0, np.int32(-1)).astype(np.int32)
                for left, ids in self._rounds(tokens):
                    sizes[some[left]] = (ids >= 0).sum(axis=1)
                    rows.append(some[left])
                    parts.append(ids[ids >= 0])
        for k in np.flatnonzero(lengths > WIDTHS[-1]).tolist():
            ids = self._merge_long(letters[starts[k] : starts[k] + lengths[k]])
            sizes[k] = len(ids)
            rows.append(np.array([k]))
            parts.append(ids)
        row = np.concatenate(rows)
        heads = np.cumsum(sizes) - sizes
        out = np.zeros(int(sizes.sum()), np.int32)
        out[ranges(heads[row], sizes[row])] = np.concatenate(parts)
        return out, sizes

    def _rounds(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge one pair in every row each round; yields rows that have no more, and their tokens."""
        row, ranks = np.arange(len(tokens)), self.pairs.find(tokens[:, :-1], tokens[:, 1:])
        while len(row):
            if not ranks.shape[1]:
                yield row, tokens
                return
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(row)), at]
            more = best != NONE
            if not more.all():
                yield row[~more], tokens[~more]
                row, tokens, ranks, at, best = row[more], tokens[more], ranks[more], at[more], best[more]
            own = np.arange(len(row))
            tokens[own, at] = best
            tokens, ranks = _without(tokens, at + 1), _without(ranks, at)
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self.pairs.find(tokens[before, at[before] - 1], best[before])
            behind = np.flatnonzero(at < ranks.shape[1])
            ranks[behind, at[behind]] = self.pairs.find(best[behind], tokens[behind, at[behind] + 1])

    def _merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Merge a single long row, all occurrences of its smallest pair at once where order allows."""
        ranks = self.pairs.find(tokens[:-1], tokens[1:])
        while len(ranks) and (best := ranks.min()) != NONE:
            at = np.flatnonzero(ranks == best)
            run = np.append(True, np.diff(at) > 1)
            first = at[run][np.cumsum(run) - 1]
            at = at[(at - first) % 2 == 0]
            # The pairs that one merge after the other would make on the way.
            behind = at[at + 2 < len(tokens)]
            sooner = (self.pairs.find(np.full(len(behind), best), tokens[behind + 2]) < best).any()
            merged = self._merged(tokens, at, best)
            after = self.pairs.find(merged[:-1], merged[1:])
            if sooner or (len(after) and after.min() < best):
                merged = self._merged(tokens, at[:1], best)
                after = self.pairs.find(merged[:-1], merged[1:])
            tokens, ranks = merged, after
        return tokens

    @staticmethod
    def _merged(tokens: np.ndarray, at: np.ndarray, token: int) -> np.ndarray:
        merged = tokens.copy()
        merged[at] = token
        return np.delete(merged, at + 1)


def _without(matrix: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The matrix without one cell of each row."""
    stays = np.ones(matrix.shape, bool)
    stays[np.arange(len(matrix)), at] = False
    return matrix[stays].reshape(len(matrix), matrix.shape[1] - 1)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from a file of lines that hold a token in Base64 and its rank, or from a tokenizer's JSON file."""
    if content.lstrip()[:1] == b"{":
        return _json_ranks(json.loads(content))
    return {b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line.strip())}


def _json_ranks(definition: dict) -> dict[bytes, int]:
    """Tokens written with a printable letter for each byte; their ids must rise with the merges."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    vocabulary, special = definition["model"]["vocab"], {t["content"] for t in definition["added_tokens"]}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in definition["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary do not follow the order of its merges")
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}


@lru_cache(maxsize=1)
def encoder(content: bytes, split: str = SPLIT) -> ByteEncoder:
    """The encoder of a rank file's content, once per process."""
    return ByteEncoder(read_ranks(content), split)


def _with_encodings(documents: DataFrame, content: bytes, new: dict[str, str], finish: Callable) -> DataFrame:
    """Replace or add the ``new`` columns, whose values ``finish`` makes from each text's ids."""
    kept = [c for c in documents.columns if c not in new]
    text = free_name(documents.columns, "encoded_text")
    schema = documents.select(*kept, *(F.lit(None).cast(t).alias(c) for c, t in new.items())).schema

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = encoder(content)
        for batch in batches:
            rows, held, size = [], [], 0
            for value in [*batch[text], None]:
                last = len(held) + len(rows) == batch.num_rows
                if last or size >= SLICE_CHARS:
                    ids, counts = machine.encode(held)
                    rows += [finish(machine, x) for x in np.split(ids, np.cumsum(counts)[:-1])] if held else []
                    held, size = [], 0
                if not last:
                    held.append(value.as_py() or "")
                    size += len(held[-1])
            columns = [pa.array([r[i] for r in rows], schema_type) for i, schema_type in enumerate(_arrow_types(new))]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns], [*kept, *new])

    return documents.select(*kept, F.col("text").alias(text)).mapInArrow(work, schema)


def _arrow_types(new: dict[str, str]) -> list[pa.DataType]:
    names = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
    return [names[t] for t in new.values()]


def encode_texts(documents: DataFrame, content: bytes) -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``content`` is that of a file of ranks. Needs a string column ``text``; other
    columns pass through, except those named like the new ones, which are replaced.
    Adds ``n_tokens``, ``token_ids`` (an array) and ``decoded`` (bytes). A null text
    is encoded as an empty one. Strings that look like special tokens are plain text.
    Equal texts have equal results; very long texts are cut in windows, with the
    same result.
    """
    return _with_encodings(documents, content, {"n_tokens": "long", "token_ids": "array<int>", "decoded": "binary"},
                           lambda machine, ids: (len(ids), ids, machine.bytes.write(ids).tobytes()))


def encoding_digests(documents: DataFrame, content: bytes) -> DataFrame:
    """Like ``encode_texts``, with SHA-256 digests in the place of ids and decoded bytes.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by a space) and
    ``decoded_sha256``, both lower-case hex.
    """
    return _with_encodings(documents, content, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"},
                           lambda machine, ids: (len(ids), sha256(machine.decimals.write(ids)[:-1]).hexdigest(), sha256(machine.bytes.write(ids)).hexdigest()))
