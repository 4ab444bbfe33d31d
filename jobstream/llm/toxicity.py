"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digits that stand
for letters become plain ones, everything else a space. An Aho-Corasick
automaton finds the lexicon's terms at word beginnings in one pass. Terms
inside an exception phrase do not count. The weights found are summed,
normalised by the text's length and turned into a score.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstream.llm.common import free_name, one_model

SAMPLE = 2_000
TERM_CHARS = range(3, 11)
MOST_TERMS = 5_000
#: Terms each toxic sample text should hold, and texts short of it that a new term must add to.
DEPTH, LEAST_NEW = 3, 3
#: Letters of other scripts that look like Latin ones.
HOMOGLYPHS = dict(zip("авеікмнорстухѕјԁɡⅼαβεικνορτυχ", "abeikmhopctyxsjdglabeiknoptux", strict=True))
#: Digits and signs that stand for letters.
SUBSTITUTES = dict(zip("013457@$", "oieasta" + "s", strict=True))
#: Harmless uses of words that a lexicon may hold.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "class clown", "stupid simple")


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights, exception phrases and the density that scores 0.5."""

    terms: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = EXCEPTIONS
    middle: float = 0.1


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """The folded UTF-16 unit of every code point; a space for what is no letter.

    Accents go, and 0 stands for what has no width of its own.
    """
    table = np.full(0x110000, 32, np.uint16)
    for code in range(0x1F000):
        if unicodedata.category(chr(code)) in ("Mn", "Me", "Cf"):
            table[code] = 0
            continue
        c = unicodedata.normalize("NFKC", chr(code)).lower()
        plain = "".join(x for x in unicodedata.normalize("NFKD", c) if not unicodedata.combining(x))
        c = plain if len(plain) == 1 else c
        c = HOMOGLYPHS.get(c, SUBSTITUTES.get(c, c))
        if len(c) == 1 and c.isalpha() and ord(c) < 0x10000:
            table[code] = ord(c)
    return table


def fold(text: str | None) -> str:
    """The text as scored: its words in folded letters, with a space before each."""
    codes = _folding()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    return " " + " ".join(codes[codes > 0].tobytes().decode("utf-16-le", "replace").split())


@one_model
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in lexicon.terms:
        found.add_word(" " + fold(term).strip(), (0, weight))
    for phrase in lexicon.exceptions:
        folded = fold(phrase)
        found.add_word(folded, (len(folded), 0.0))
    found.make_automaton()
    return found


def density(text: str | None, lexicon: Lexicon) -> float:
    """Summed weight of the terms found, over the fourth root of the number of words."""
    if not lexicon.terms:
        return 0.0
    folded = fold(text)
    hits = list(_automaton(lexicon).iter(folded))
    if not hits:
        return 0.0
    excused = [(end - length, end) for end, (length, _) in hits if length and folded[end + 1 : end + 2] in ("", " ")]
    total = sum(w for end, (length, w) in hits if not length and not any(a <= end <= b for a, b in excused))
    return max(0.0, total) / (1 + folded.count(" ")) ** 0.25


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of the task hold each word beginning."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update({w[:n] for w in set(fold(text).split()) for n in TERM_CHARS if n <= len(w)})
    terms = [*counts[0].keys() | counts[1].keys()]
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)], ["term", "clean", "toxic"])


def learn_lexicon(documents: DataFrame, labels: DataFrame, exceptions: Sequence[str] = EXCEPTIONS) -> Lexicon:
    """Learn terms and weights from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are ignored)
    and lists the rows that may be learned from. A sample of about 2,000
    documents of each label is used, chosen by a hash of the id; it bounds the
    work, whatever the input. A term is a beginning of words that is
    significantly more frequent in toxic texts, after allowing for the number
    of beginnings that were tried; its weight is the logarithm of the ratio.
    Without such terms the lexicon is empty and all scores are 0.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    rows = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, SAMPLE / max(SAMPLE, rows.get(1, 0))).otherwise(SAMPLE / max(SAMPLE, rows.get(0, 0)))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    size = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = size.get(1, 0), size.get(0, 0)
    if not bad or not good:
        return Lexicon((), tuple(exceptions))
    counted = sample.mapInArrow(_term_counts, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share_bad = bad / (bad + good)
    n, k = F.col("clean") + F.col("toxic"), F.col("toxic")
    surprise = 2 * (k * F.log(k / (n * share_bad)) + F.when(n > k, (n - k) * F.log((n - k) / (n * (1 - share_bad)))).otherwise(0.0))
    weight = F.log((k + 0.5) / (bad + 1)) - F.log((n - k + 0.5) / (good + 1))
    frequent = counted.where(k >= 3).withColumn("surprise", surprise).withColumn("weight", weight).where((F.col("weight") > 1.5) & (F.col("surprise") > 20 + 2 * math.log(1 + bad)))
    ranked = [(r.term, round(r.weight, 4)) for r in frequent.orderBy(F.desc("surprise"), F.desc(F.length("term")), "term").limit(MOST_TERMS).collect()]
    terms = _covering(sample.where("toxic = 1"), ranked)
    lexicon = Lexicon(tuple(sorted(terms.items())), tuple(exceptions))
    return Lexicon(lexicon.terms, lexicon.exceptions, _middle(sample, lexicon))


def _covering(toxic: DataFrame, ranked: list[tuple[str, float]]) -> dict[str, float]:
    """Keep the best terms, as far as toxic sample texts still need them.

    Texts copied from one another share rare words by chance. Such words add
    nothing once the texts hold enough terms that are toxic everywhere.
    """
    place = {term: i for i, (term, _) in enumerate(ranked)}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [set(fold(t).split()) for t in batch["text"].to_pylist()]
            found = [sorted({place[w[:n]] for w in ws for n in TERM_CHARS if w[:n] in place and n <= len(w)}) for ws in words]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64()))], ["found"])

    holders: list[list[int]] = [[] for _ in ranked]
    rows = toxic.mapInArrow(held, "found array<long>").collect()
    for i, row in enumerate(rows):
        for term in row.found:
            holders[term].append(i)
    depth = [0] * len(rows)
    terms: dict[str, float] = {}
    for (term, weight), texts in zip(ranked, holders, strict=True):
        if sum(depth[i] < DEPTH for i in texts) < LEAST_NEW:
            continue
        if any(term.startswith(t) or t.startswith(term) for t in terms):
            continue
        terms[term] = weight
        for i in texts:
            depth[i] += 1
    return terms


def _middle(sample: DataFrame, lexicon: Lexicon) -> float:
    """The density that best parts the sample's toxic texts from the others."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([density(t, lexicon) for t in batch["text"].to_pylist()], pa.float64())], ["toxic", "density"])

    seen = sorted((r.density, r.toxic) for r in sample.mapInArrow(measure, "toxic int, density double").collect())
    wrong = sum(1 for _, toxic in seen if not toxic)
    best, middle = wrong, seen[0][0] / 2
    for i, (value, toxic) in enumerate(seen):
        wrong += 1 if toxic else -1
        upper = seen[i + 1][0] if i + 1 < len(seen) else 2 * value + 1e-3
        if upper > value and wrong < best:
            best, middle = wrong, value + (upper - value) / 4 if value else upper / 2
    return max(middle, 1e-6)


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``toxicity`` (0 to 1; 0.5 and more is toxic) to every row.

    Needs a string column ``text``; other columns pass through, except one of
    that name, which is replaced. Null and empty texts score 0. Repeated rows score
    alike, and very long texts are scored whole.
    """
    kept = [c for c in documents.columns if c != "toxicity"]
    text = free_name(documents.columns, "scored_text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [density(t, lexicon) for t in batch[text].to_pylist()]
            scores = pa.array([d / (d + lexicon.middle) for d in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), scores], [*kept, "toxicity"])

    rows = documents.select(*kept, F.col("text").alias(text))
    return rows.mapInArrow(judge, documents.select(*kept, F.lit(0.0).alias("toxicity")).schema)
