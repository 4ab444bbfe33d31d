"""URL rules by host and path: a blocked Bloom filter before an exact join.

A rule is a canonical URL, a host and a path. Each page asks for every host
above its own and every beginning of its path. The Bloom filter lets through
the keys that may be listed, and a hash join with the list removes the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstream.llm.common import U64, joined, saved

#: The filter has a 64-bit block for every four rules, at most 4,194,304 (32 MB).
RULES_A_BLOCK, MOST_BLOCKS = 4, 1 << 22
BITS = 6


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    place = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract(F.coalesce(url, F.lit("")), place, i) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash, and the bits that it sets there."""
    bits = np.zeros(len(hashes), U64)
    for i in range(BITS):
        bits |= U64(1) << ((hashes >> U64(6 * i)) & U64(63))
    return ((hashes >> U64(36)) % U64(blocks)).astype(np.int64), bits


def bloom_filter(rules: DataFrame) -> np.ndarray:
    """The filter's blocks, built in each task and merged; bounded at 32 MB."""
    blocks = int(min(MOST_BLOCKS, max(1, rules.count() // RULES_A_BLOCK)))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = _bits(batch["hash"].to_numpy().view(U64), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    filled = rules.select(F.xxhash64("host", "path").alias("hash")).mapInArrow(fill, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(blocks, U64)
    table[filled["block"].to_numpy()] = filled["bits"].to_numpy().view(U64)
    return table


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add ``host, path, rule`` and ``verdict`` to every page.

    ``pages`` needs ``url``; its other columns pass through, except those named
    like the new ones. ``rules`` has ``host``, ``path`` (it ends with a slash)
    and ``verdict``; rows with a null are ignored and the first verdict by name
    holds if a rule is repeated. A rule fits its host and all hosts below it, if
    the page's path starts with the rule's; the longest one wins, then the first
    by name. Pages without a fitting rule get a null rule and ``otherwise``. URLs
    that are null or have no ``://`` have an empty host and path. Very long URLs are
    looked up no deeper than the rules go.
    """
    listed = saved(rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.min("verdict").alias("verdict")), "rules")
    table = bloom_filter(listed)
    blocks = len(table)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col("url"))
    places = pages.select(*kept, host.alias("host"), path.alias("path"))

    def pass_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, bits = _bits(batch["hash"].to_numpy().view(U64), blocks)
            yield batch.filter(pa.array((table[block] & bits) == bits))

    # No rule is deeper than the deepest one, so longer hosts and paths ask for no more.
    parts, depth = listed.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    names = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.greatest(F.lit(1), F.size(names) - (parts or 1) + 1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    paths = F.expr(f"transform(sequence(1, greatest(1, least({depth or 1}, size(split(path, '/', {(depth or 1) + 1})) - 1))), i -> substring_index(path, '/', i) || '/')")
    asked = (
        places.select("host", "path").distinct().where("path like '/%'")
        .select("host", "path", F.explode(hosts).alias("rule_host"))
        .select("host", "path", "rule_host", F.explode(paths).alias("rule_path"))
        .withColumn("hash", F.xxhash64("rule_host", "rule_path"))
    )
    hits = asked.mapInArrow(pass_hits, asked.schema).drop("hash")
    exact = joined(hits, listed.toDF("rule_host", "rule_path", "verdict"), ["rule_host", "rule_path"])
    name = F.concat("rule_host", "rule_path")
    best = exact.groupBy("host", "path").agg(F.min_by(F.struct(name.alias("rule"), "verdict"), F.struct(-F.length(name), name)).alias("found"))
    found = joined(places, saved(best, "verdicts"), ["host", "path"], "left")
    return found.select(*kept, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
