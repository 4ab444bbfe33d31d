"""Byte-pair encoding and decoding by a tokenization automaton.

The merges of a vocabulary are compiled into a deterministic automaton over
tokens. It accepts exactly the token sequences that byte-pair encoding makes,
so the encoding of a word is the one path whose labels spell the word, and
decoding writes the labels of the path's arcs.

At first every symbol may follow every other. Each merge (u, v), in order,
applies one gadget: the state behind u is split, and its copy no longer lets v
follow; an arc uv leads from wherever u may start to where v led. A state is
stored as what it forbids. What grows from v by later merges lies side by side
in one numbering of the tokens, so each merge adds a single interval, and a
transition is one search in a table of intervals.

The words of a slice of text are cut and told apart with numpy, and all
different ones take their transitions side by side.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobstream.llm.common import U64, free_name, one_model, ranges, text_slices
from jobstream.llm.shingles import EXACT_BYTE, prefix_sums, word_bounds

END = "</w>"
LETTER, DIGIT, OTHER, SPACE, ODD = range(5)
#: Words of more bytes are spelt one by one.
SHORT = 32
#: Spelt words that are kept for the next slices; beyond that, all are forgotten.
REMEMBERED = 200_000


def _kinds() -> np.ndarray:
    """What kind of piece each byte belongs to; bytes that need a closer look are ODD."""
    kinds = np.full(256, ODD, np.uint8)
    kinds[:128] = OTHER
    kinds[[0x20, *range(0x09, 0x0E)]] = SPACE
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
    kinds[0x30:0x3A] = DIGIT
    kinds[[0x27, 0x3C, 0x7C, *range(0x1C, 0x20)]] = ODD
    return kinds


_KINDS = _kinds()


class Automaton:
    """The deterministic automaton of a vocabulary with word ends."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)")
        self.label = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        letters = {self.splitter.pre_tokenize_str(chr(b))[0][0]: b for b in range(33, 127)}
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        letters |= dict(zip([*map(chr, sorted(plain)), *map(chr, range(256, 512))], [*sorted(plain), *(b for b in range(256) if b not in plain)], strict=False))
        self.byte_of = letters
        rules = [tuple(vocabulary[t] for t in (u, v, u + v)) for u, v in (m.split(" ") if isinstance(m, str) else m for m in merges)]
        self._number(vocabulary.values(), rules)
        self._follow(rules)
        del self.grown, self.after
        self._spell({t: i for t, i in vocabulary.items() if t not in self.special})
        self._forget()

    def _number(self, tokens, rules: list[tuple[int, int, int]]) -> None:
        """Number tokens so that all that grow from one by later merges are neighbours."""
        self.grown: dict[int, list[tuple[int, int]]] = {}
        for time, (u, _, uv) in enumerate(rules):
            self.grown.setdefault(u, []).append((time, uv))
        made = {uv for _, _, uv in rules}
        self.first, self.after = np.zeros(max(tokens) + 1, np.int64), {}
        count = 0
        waiting = [(t, False) for t in tokens if t not in made]
        while waiting:
            token, done = waiting.pop()
            if done:
                self.after[token] = count
                continue
            self.first[token] = count
            count += 1
            waiting.append((token, True))
            waiting += [(t, False) for _, t in self.grown.get(token, [])]

    def _follow(self, rules: list[tuple[int, int, int]]) -> None:
        """Apply the merge gadgets and write the table of forbidden intervals.

        The state behind uv is that behind v at the time of the merge, with the
        cuts that later merges make behind uv itself.
        """
        cuts: dict[int, list[tuple[int, int]]] = {}
        begun: dict[int, tuple[int, int]] = {}
        for time, (u, v, uv) in enumerate(rules):
            begun[uv] = v, len(cuts.get(v, ()))
            later = self.grown.get(v, [])
            k = bisect_left(later, (time, -1))
            cuts.setdefault(u, []).append((int(self.first[v]), self.after[later[k][1]] if k < len(later) else int(self.first[v]) + 1))
        own = {t: np.array(c, np.int64) for t, c in cuts.items()}
        keys, ends = [], []
        for token, name in self.label.items():
            if name.endswith(END) or name in self.special:
                continue
            parts, at, size = [], token, None
            while True:
                if at in own:
                    parts.append(own[at][:size])
                if at not in begun:
                    break
                at, size = begun[at]
            found = np.concatenate(parts) if parts else np.zeros((0, 2), np.int64)
            found = found[np.argsort(found[:, 0], kind="stable")]
            reach = np.maximum.accumulate(found[:, 1]) if len(found) else found[:, 1]
            new = np.ones(len(found), bool)
            new[1:] = found[1:, 0] > reach[:-1]
            last = np.append(new[1:], True)[: len(found)]
            keys.append(found[new, 0] + (token << 20))
            ends.append(reach[last] + (token << 20))
        self.cut_from, self.cut_to = np.concatenate([[-1], *keys]), np.concatenate([[-1], *ends])

    def allows(self, tokens: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Whether the state behind each token has an arc for the one that follows."""
        at = (tokens << 20) + self.first[following]
        return at >= self.cut_to[np.searchsorted(self.cut_from, at, "right") - 1]

    def _spell(self, vocabulary: dict[str, int]) -> None:
        """Hash table from a token's bytes, and whether a word ends there, to its id."""
        spelt = [(bytes(self.byte_of[c] for c in t.removesuffix(END)), t.endswith(END), i) for t, i in vocabulary.items()]
        self.longest = max(len(b) for b, _, _ in spelt)
        data = np.frombuffer(b"".join(b for b, _, _ in spelt), np.uint8)
        ends = np.cumsum([len(b) for b, _, _ in spelt])
        total, down = prefix_sums(data, EXACT_BYTE)
        starts = np.append(0, ends[:-1])
        keys = self._keys((total[ends] - total[starts]) * down[starts], np.array([e for _, e, _ in spelt]))
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array([i for _, _, i in spelt])[order]
        self.bucket = np.searchsorted(self.keys, np.arange((1 << 18) + 1, dtype=U64) << U64(46), "left")
        self.bucket[-1] = len(keys)
        self.deepest = int(np.diff(self.bucket).max())

    @staticmethod
    def _keys(hashes: np.ndarray, final: np.ndarray | bool) -> np.ndarray:
        mixed = (hashes + np.where(final, U64(0x632BE59BD9B4E019), U64(0))) * U64(0x9E3779B97F4A7C15)
        return (mixed ^ (mixed >> U64(32))) * U64(0xD6E8FEB86659FD93)

    def tokens(self, hashes: np.ndarray, final: np.ndarray | bool) -> np.ndarray:
        """The token with each hash; -1 if there is none."""
        keys = self._keys(hashes, final)
        low = (keys >> U64(46)).astype(np.int64)
        at, stop = self.bucket[low], self.bucket[low + 1]
        found = np.full(len(keys), -1)
        live = np.flatnonzero(at < stop)
        while len(live):
            same = self.keys[at[live]] == keys[live]
            found[live[same]] = self.ids[at[live[same]]]
            live = live[~same]
            at[live] += 1
            live = live[at[live] < stop[live]]
        return found

    def paths(self, total: np.ndarray, down: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spell many pieces at once: all token ids, and how many each piece has.

        Every beginning of a piece has one accepted path. Its last token is the
        one that ends there and that the state before it allows.
        """
        hashes = (total[starts + sizes] - total[starts]) * down[starts]
        whole = self.tokens(hashes, True)
        parts = [(np.flatnonzero(whole >= 0), whole[whole >= 0], np.ones((whole >= 0).sum(), np.int64))]
        rest = np.flatnonzero(whole < 0)
        short = rest[sizes[rest] <= SHORT]
        for k in range(0, len(short), 1 << 16):
            some = short[k : k + (1 << 16)]
            parts.append((some, *self._known_paths(total, down, starts[some], sizes[some], hashes[some])))
        for k in rest[sizes[rest] > SHORT].tolist():
            found = self._long_path(total, down, int(starts[k]), int(sizes[k]))
            parts.append((np.array([k]), found, np.array([len(found)])))
        counts = np.zeros(len(starts), np.int64)
        for where, _, n in parts:
            counts[where] = n
        heads = np.cumsum(counts) - counts
        ids = np.zeros(int(counts.sum()), np.int64)
        for where, found, n in parts:
            ids[ranges(heads[where], n)] = found
        return ids, counts

    def _forget(self) -> None:
        self.seen, self.seen_at, self.seen_count, self.seen_ids = np.zeros(0, U64), *np.zeros((3, 0), np.int64)

    def _known_paths(self, total: np.ndarray, down: np.ndarray, starts: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_short_paths``, but only words that are new take their transitions."""
        new = np.flatnonzero(~np.isin(hashes, self.seen))
        if len(new):
            ids, counts = self._short_paths(total, down, starts[new], sizes[new])
            keys = np.concatenate([self.seen, hashes[new]])
            order = np.argsort(keys, kind="stable")
            self.seen = keys[order]
            self.seen_at = np.concatenate([self.seen_at, len(self.seen_ids) + np.cumsum(counts) - counts])[order]
            self.seen_count = np.concatenate([self.seen_count, counts])[order]
            self.seen_ids = np.concatenate([self.seen_ids, ids])
        at = np.searchsorted(self.seen, hashes)
        counts = self.seen_count[at]
        ids = self.seen_ids[ranges(self.seen_at[at], counts)]
        if len(self.seen) > REMEMBERED:
            self._forget()
        return ids, counts

    def _long_path(self, total: np.ndarray, down: np.ndarray, start: int, size: int) -> np.ndarray:
        """Spell one long piece: all its tokens are looked up at once, then joined in order."""
        ends, sizes, tokens = [], [], []
        for n in range(1, min(size, self.longest) + 1):
            end = np.arange(start + n, start + size + 1)
            token = self.tokens((total[end] - total[end - n]) * down[end - n], end == start + size)
            hit = np.flatnonzero(token >= 0)
            ends.append(end[hit] - start)
            tokens.append(token[hit])
            sizes.append(np.full(len(hit), n))
        end, n, token = np.concatenate(ends), np.concatenate(sizes), np.concatenate(tokens)
        order = np.argsort(end, kind="stable")
        last, taken = [-1] * (size + 1), [0] * (size + 1)
        number = self.first[token]
        for e, n, t, f in zip(end[order].tolist(), n[order].tolist(), token[order].tolist(), number[order].tolist(), strict=True):
            before = last[e - n]
            if n == e or before >= 0 and (before << 20) + f >= self.cut_to[bisect_right(self.cut_from, (before << 20) + f) - 1]:
                last[e], taken[e] = t, n
        found, at = [], size
        while at:
            found.append(last[at])
            at -= taken[at]
        return np.array(found[::-1])

    def _short_paths(self, total: np.ndarray, down: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        longest = int(sizes[0])
        last = np.full((longest + 1, len(starts)), -1, np.int64)
        taken = np.zeros((longest + 1, len(starts)), np.int64)
        for at in range(1, longest + 1):
            live = np.arange(np.searchsorted(-sizes, -at, "right"))
            end = starts[live] + at
            final = sizes[live] == at
            for size in range(min(at, self.longest), 0, -1):
                begin = end[live] - size
                token = self.tokens((total[end[live]] - total[begin]) * down[begin], final[live])
                hit = np.flatnonzero(token >= 0)
                before = last[at - size, live[hit]]
                if size < at:
                    good = before >= 0
                    good[good] = self.allows(before[good], token[hit[good]])
                    hit = hit[good]
                last[at, live[hit]] = token[hit]
                taken[at, live[hit]] = size
                live = np.delete(live, hit)
                if not len(live):
                    break
        place, rows, steps = sizes.copy(), np.arange(len(sizes)), []
        counts = np.zeros(len(sizes), np.int64)
        while len(rows):
            steps.append((rows, last[place[rows], rows]))
            counts[rows] += 1
            place[rows] -= taken[place[rows], rows]
            rows = rows[place[rows] > 0]
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        heads = np.cumsum(counts[back])[order] - 1
        ids = np.zeros(int(counts.sum()), np.int64)
        for k, (rows, token) in enumerate(steps):
            ids[heads[rows] - k] = token
        return ids, counts[back]

    def _pieces(self, text: str) -> Iterator[bytes | int]:
        """Cut any text as the vocabulary's file says; special tokens come as ids."""
        for part in self.specials.split(text):
            if part in self.special:
                yield self.special[part]
            else:
                yield from (bytes(map(self.byte_of.__getitem__, p)) for p, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; strings of special tokens in them become their ids."""
        cut = [list(self._pieces(t)) for t in texts]
        pieces = [p for found in cut for p in found if isinstance(p, bytes)]
        data, sizes = np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces], np.int64)
        ids, counts = self.paths(*prefix_sums(data, EXACT_BYTE), np.cumsum(sizes) - sizes, sizes)
        spelt = iter(np.split(ids, np.cumsum(counts)[:-1]) if pieces else [])
        return [[i for p in found for i in ([p] if isinstance(p, int) else next(spelt).tolist())] for found in cut]

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs taken, joined by spaces."""
        return " ".join(self.label[i] for i in ids)

    def encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of several texts given as UTF-8 bytes, and where each text begins."""
        kinds = _KINDS[data]
        folded = data.copy()
        upper = (data >= 0x41) & (data <= 0x5A)
        second = np.flatnonzero(data[:-1] == 0xC3) + 1
        known = second[(data[second] != 0x97) & (data[second] != 0xB7)]
        kinds[known] = kinds[known - 1] = LETTER
        upper[known] = (data[known] >= 0x80) & (data[known] <= 0x9E)
        starts, ends, _ = word_bounds(data, offsets)
        odd = np.add.reduceat(kinds == ODD, starts) > 0 if len(starts) else np.zeros(0, bool)
        close = ranges(starts[odd], (ends - starts)[odd])
        kinds[close] = ODD
        upper[close] = False
        folded[upper] += 0x20
        new = np.ones(len(data), bool)
        new[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        new[offsets[:-1][offsets[:-1] < len(data)]] = True
        begin = np.flatnonzero(new)
        size = np.diff(np.append(begin, len(data)))
        real = kinds[begin] != SPACE
        begin, size = begin[real], size[real]
        total, down = prefix_sums(folded, EXACT_BYTE)
        _, where, kind = np.unique((total[begin + size] - total[begin]) * down[begin], return_index=True, return_inverse=True)
        counts = np.zeros(len(where), np.int64)
        strange = kinds[begin[where]] == ODD
        plain = where[~strange]
        ids, counts[~strange] = self.paths(total, down, begin[plain], size[plain])
        raw = data.tobytes()
        more = self.encode([raw[a : a + n].decode() for a, n in zip(begin[where[strange]].tolist(), size[where[strange]].tolist(), strict=True)])
        heads = np.zeros(len(where), np.int64)
        heads[~strange] = np.cumsum(counts[~strange]) - counts[~strange]
        counts[strange] = [len(m) for m in more]
        heads[strange] = len(ids) + np.cumsum(counts[strange]) - counts[strange]
        ids = np.concatenate([ids, *more]).astype(np.int64)
        places = np.append(0, np.cumsum(counts[kind]))
        return ids[ranges(heads[kind], counts[kind])], places[np.searchsorted(begin, offsets)]


@one_model
def automaton(definition: str) -> Automaton:
    """The compiled automaton of a vocabulary file's content, once per process."""
    return Automaton(definition)


def column_ids(column: pa.Array, definition: str) -> Iterator[np.ndarray]:
    """Token ids of every text of an Arrow string column, in order."""
    machine = automaton(definition)
    for _, data, offsets in text_slices(column):
        ids, at = machine.encode_slice(data, offsets)
        yield from np.split(ids, at[1:-1])


class Labels:
    """Writes token ids as text, each followed by a space."""

    def __init__(self, names: dict[int, str]):
        encoded = [names.get(i, "").encode() + b" " for i in range(max(names) + 1)]
        self.sizes = np.array([len(x) for x in encoded])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(encoded), np.uint8)

    def write(self, ids: np.ndarray) -> bytes:
        return self.data[ranges(self.starts[ids], self.sizes[ids])].tobytes()[:-1]


@one_model
def _labels(definition: str) -> tuple[Labels, Labels]:
    names = automaton(definition).label
    return Labels({i: str(i) for i in names}), Labels(names)


def _encoded(documents: DataFrame, definition: str, new: dict[str, str], finish: Callable[[bytes], object]) -> DataFrame:
    kept = [c for c in documents.columns if c not in new]
    text = free_name(documents.columns, "encoded_text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, names = _labels(definition)
        for batch in batches:
            rows = [(len(ids), finish(numbers.write(ids)), finish(names.write(ids))) for ids in column_ids(batch[text], definition)]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate([pa.int64(), pa.string(), pa.string()])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *columns], [*kept, *new])

    schema = documents.select(*kept, *(F.lit(None).cast(t).alias(c) for c, t in new.items())).schema
    return documents.select(*kept, F.col("text").alias(text)).mapInArrow(work, schema)


def encode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``definition`` is the content of a tokenizer's JSON file. Needs a string
    column ``text``; other columns pass through, except those named like the
    new ones, which are replaced. Adds ``n_tokens``, ``token_ids`` (decimal ids
    joined by a space) and ``decoded``. A null text is encoded as an empty one.
    """
    return _encoded(documents, definition, {"n_tokens": "long", "token_ids": "string", "decoded": "string"}, bytes.decode)


def encoding_digests(documents: DataFrame, definition: str) -> DataFrame:
    """Like ``encode_texts``, with SHA-256 digests in the place of the two texts.

    Adds ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` (lower-case hex).
    """
    return _encoded(documents, definition, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, lambda text: sha256(text).hexdigest())
