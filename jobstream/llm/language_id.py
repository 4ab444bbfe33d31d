"""Language identification by cross-parsing entropy.

A text is cut, from left to right, into the longest phrases that occur in a
language's sample text. The language whose sample needs the fewest phrases,
each weighted by the logarithm of the sample's length, is the text's language.
A suffix automaton of each sample gives the longest match in one step a byte,
and numpy takes that step for thousands of text windows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstream.llm.common import SLICE_BYTES, free_name, one_model, text_slices

SAMPLE_DOCUMENTS, SAMPLE_CHARS, LEAST_CHARS = 40, 800, 40
WINDOW = 1024
UNKNOWN = "und"


def language_samples(documents: DataFrame) -> dict[str, str]:
    """A bounded sample text for each language: 40 documents, 800 characters of each.

    ``documents`` holds the rows to learn from (``doc_id, text, lang``). Rows
    without letters or language teach nothing; texts under 40 characters are taken
    only where a language has too few longer ones. The sample is what a classifier
    is fitted on; its size does not grow with the input.
    """
    order = Window.partitionBy("lang").orderBy(F.length("text") < LEAST_CHARS, F.xxhash64("doc_id"), "doc_id")
    usable = documents.where("lang is not null and doc_id is not null").where(F.col("text").rlike(r"\p{L}"))
    chosen = usable.select("doc_id", "lang", F.row_number().over(order).alias("n")).where(F.col("n") <= SAMPLE_DOCUMENTS).select("doc_id", "lang")
    texts = usable.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", F.lower(F.substring("text", 1, SAMPLE_CHARS)).alias("text"))
    found = texts.groupBy("lang").agg(F.sort_array(F.collect_list("text")).alias("texts")).collect()
    return {row.lang: "\n".join(row.texts[:SAMPLE_DOCUMENTS]) for row in sorted(found)}


def suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in following[p]:
            following[p][c] = new
            p = link[p]
        if p >= 0:
            q = following[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and following[p].get(c) == q:
                    following[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return following


@one_model
def _tables(samples: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Symbols of bytes, one transition table for all languages, and where to begin.

    An entry is the next state's row; a negative one is the complement of the
    row reached when a new phrase begins with this byte. Each language has a last
    state of no phrase, behind bytes that its sample lacks.
    """
    raw = [s.encode() for s in samples]
    symbol = np.zeros(256, np.int64)
    symbol[:128] = 1
    used = sorted({b for s in raw for b in s if b >= 128 or 97 <= b <= 122})
    symbol[used] = np.arange(2, len(used) + 2)
    width = len(used) + 2
    tables, roots, base = [], [], 0
    for s in raw:
        following = suffix_automaton(symbol[np.frombuffer(s, np.uint8)].astype(np.uint8).tobytes())
        lost = len(following)
        first = np.full(width, lost)
        for c, t in following[0].items():
            first[c] = t
        step = np.tile(~((first + base) * width), (lost + 1, 1))
        for state, arcs in enumerate(following):
            for c, t in arcs.items():
                step[state, c] = (t + base) * width
        tables.append(step.astype(np.int32))
        roots.append((base + lost) * width)
        base += lost + 1
    return symbol, np.concatenate(tables).ravel(), np.array(roots), width


def phrase_counts(data: np.ndarray, offsets: np.ndarray, samples: tuple[str, ...]) -> np.ndarray:
    """Number of phrases of each text (row) by each sample (column).

    Texts are parsed in windows of 1,024 bytes, side by side; a phrase ends
    with its window.
    """
    symbol, step, roots, _ = _tables(samples)
    size = np.diff(offsets)
    pieces = -(-size // WINDOW)
    text = np.repeat(np.arange(len(size)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = offsets[text] + nth * WINDOW
    length = np.minimum(WINDOW, offsets[text + 1] - start)
    order = np.argsort(-length, kind="stable")
    start, length, text = start[order], length[order], text[order]
    symbols = symbol[data]
    live = np.searchsorted(-length, -np.arange(1, WINDOW + 1), "right")
    state = np.repeat(roots[:, None], len(start), axis=1).astype(np.int32)
    count = np.zeros(state.shape, np.int32)
    for i in range(int(length[0]) if len(length) else 0):
        k = live[i]
        reached = step[state[:, :k] + symbols[start[:k] + i]]
        new = reached >> 31
        state[:, :k] = reached ^ new
        count[:, :k] -= new
    return np.stack([np.bincount(text, c, len(size)) for c in count], axis=1)


def identify_language(documents: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``documents``.

    Needs a string column ``text``; the other columns pass through, except
    columns of these two names, which are replaced. A text that is null or has no
    letter is ``und`` with score 0, and so is every text if there are no
    samples. Ties go to the first language by name. The score is the runner-up's share of the
    phrases of the best two: 0.5 is a tie, more is surer; 1 with one language.
    """
    names = sorted(samples)
    texts = tuple(samples[n] for n in names)
    weight = np.array([np.log2(len(t) + 2) for t in texts])
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    if not names:
        return documents.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    lower, letter = (free_name(documents.columns, n) for n in ("lower_text", "has_letters"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, sure = [], []
            for _, data, offsets in text_slices(batch[lower], 2 * SLICE_BYTES):
                cost = phrase_counts(data, offsets, texts) * weight
                least = cost.argmin(axis=1)
                ranked = np.sort(cost, axis=1)
                second = ranked[:, 1] if len(names) > 1 else np.full(len(cost), np.inf)
                best += least.tolist()
                sure += (1 / (1 + ranked[:, 0] / np.maximum(second, 1e-9))).tolist()
            letters = batch[letter].to_pylist()
            columns = [batch[c] for c in kept]
            columns.append(pa.array([names[b] if has else UNKNOWN for b, has in zip(best, letters, strict=True)], pa.string()))
            columns.append(pa.array([s if has else 0.0 for s, has in zip(sure, letters, strict=True)], pa.float64()))
            yield pa.RecordBatch.from_arrays(columns, [*kept, "lang_pred", "score"])

    rows = documents.select(*kept, F.lower("text").alias(lower), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(letter))
    schema = documents.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(judge, schema)
