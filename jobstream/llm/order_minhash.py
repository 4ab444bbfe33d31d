"""Order MinHash fingerprints: similar for texts a few edits apart.

A text is the sequence of its 12-character strings. Equal ones are told apart
by numbering their occurrences. One hash function deals the numbered strings to
64 bins; each bin selects the two with the smallest hashes, keeps their order in
the text and hashes the pair. So moved text changes a fingerprint as edits do.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstream.llm.common import U64, mix
from jobstream.llm.shingles import powers

WIDTH, BINS = 12, 64
#: Strings looked at first for each bin; the rest only if a bin stays short of two.
LIKELY = 16
DOCUMENTS_A_RANGE, MOST_RANGES = 1_000, 10_000


def fingerprint(text: str) -> np.ndarray:
    """64 numbers of 16 bits; 0 for bins that no string fell into.

    A text shorter than 12 characters is a single string, an empty one has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(U64)
    slots = np.zeros(BINS, np.uint16)
    if not len(codes):
        return slots
    width = min(WIDTH, len(codes))
    up, down = powers(len(codes) + 1)
    total = np.zeros(len(codes) + 1, U64)
    np.cumsum((codes + U64(977)) * U64(0x9FB21C651E98DF25) * up[: len(codes)], out=total[1:])
    values = mix((total[width:] - total[:-width]) * down[: len(codes) - width + 1])
    shift = U64(len(values).bit_length())
    places = np.sort((values >> shift) << shift | np.arange(len(values), dtype=U64))
    kinds = places >> shift
    new = np.ones(len(kinds), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    begun = np.flatnonzero(new)
    nth = np.arange(len(kinds)) - np.repeat(begun, np.diff(np.append(begun, len(kinds))))
    numbered = mix((kinds << shift) + nth.astype(U64) * U64(0xD1B54A32D192ED03))
    for most in (LIKELY * BINS, len(numbered)):
        found = np.flatnonzero(numbered <= U64(min((1 << 64) - 1, (1 << 64) * most // len(numbered))))
        own = mix(numbered[found]) % U64(BINS)
        order = np.lexsort((numbered[found], own))
        at = np.searchsorted(own[order], np.arange(BINS + 1, dtype=U64))
        if (np.diff(at) >= 2).all():
            break
    filled = np.flatnonzero(np.diff(at))
    one = found[order[at[filled]]]
    two = found[order[np.minimum(at[filled] + 1, at[filled + 1] - 1)]]
    place = places & ((U64(1) << shift) - U64(1))
    swap = place[one] > place[two]
    one, two = np.where(swap, two, one), np.where(swap, one, two)
    slots[filled] = np.maximum(mix(numbered[one] * U64(3) + mix(numbered[two])) >> U64(48), U64(1))
    return slots


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal bins among those that either fingerprint fills; 1 for two empty texts."""
    used = (a > 0) | (b > 0)
    return float((a == b)[used].mean()) if used.any() else 1.0


def _hex(slots: np.ndarray) -> str:
    return slots.astype(">u2").tobytes().hex()


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text and a copy whose second half is another's.

    ``documents`` has ``doc_id`` (long) and ``text``; other columns are not
    read. In the copy the last floor(n / 2) of n characters are replaced by as
    many first ones (or all) of the next document in descending doc_id; the
    first follows the last. Nulls are empty texts, rows without doc_id come
    last, and rows of equal doc_id are ordered by text. Returns per row
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited`` and ``near_next``.

    The order is cut at ids found in the data; each cut's first document also
    goes to the range before, so every range is edited on its own and each text
    is shuffled once.
    """
    least = -(1 << 63)
    rows = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(least)).alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    count = rows.count()
    ranges = min(MOST_RANGES, -(-count // DOCUMENTS_A_RANGE)) or 1
    shares = [i / ranges for i in range(1, ranges + 1)]
    found = rows.select(F.percentile_approx("_id", shares, 4 * ranges).alias("cuts"), F.max("_id").alias("top")).first()
    cuts = np.unique(np.array([*(found.cuts or []), found.top or 0], np.int64))
    top = len(cuts) - 1

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.minimum(np.searchsorted(cuts, ids.to_numpy()), top)
        return pd.Series([[2 * k] if cuts[k] != i else [2 * k, 2 * (k + 1 if k < top else 0) + 1] for k, i in zip(own.tolist(), ids.tolist(), strict=True)])

    dealt = rows.withColumn("_place", F.explode(places("_id"))).withColumn("_range", F.shiftright("_place", 1)).repartition("_range").sortWithinPartitions("_range", "_place", F.desc("_id"), "text")
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for place, doc_id, text in zip(*(batch[c].to_pylist() for c in ("_place", "doc_id", "text")), strict=True):
                if held and held[0] % 2 and held[0] == place:
                    continue
                own = fingerprint(text)
                if held and held[0] % 2 == 0 and held[0] // 2 == place // 2:
                    _, last_id, last, slots = held
                    edited = last[: len(last) - len(last) // 2] + text[: len(last) // 2]
                    changed = fingerprint(edited)
                    out.append((last_id, len(last), sha256(edited.encode()).hexdigest(), _hex(slots), _hex(changed), likeness(slots, changed), likeness(slots, own)))
                held = place, doc_id, text, own
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [batch["doc_id"].type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()], strict=True)], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return dealt.mapInArrow(compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
