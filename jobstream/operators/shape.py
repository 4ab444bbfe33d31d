"""Projections that shape postings into messages and documents.

None of these needs a shuffle: they are column expressions over one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstream.functions.json_codec import doc_id, encode_posting, sha256_of_json
from jobstream.schemas import DOC_ID_FIELDS, POSTING_FIELDS, STORE_FIELDS


def encode_postings(postings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus ``value``: the compact JSON text of the posting."""
    return postings.select(*keep, encode_posting().alias("value"))


def assign_keys(postings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """A fresh random version-4 UUID per row as the message key.

    The key is non-deterministic: recomputing the plan draws new keys, so
    anything that must see the same key twice has to read it back from where
    it was written (``assign_stable_keys`` is the repeatable alternative).
    """
    return postings.select(*keep, F.expr("uuid()").alias("key"))


def assign_stable_keys(
    postings: DataFrame, stable_on: Sequence[str] = DOC_ID_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """A repeatable key: SHA-256 of the compact JSON of ``stable_on``."""
    return postings.select(*keep, sha256_of_json(tuple(stable_on)).alias("key"))


def store_documents(postings: DataFrame, keep: Sequence = (), tail: Sequence = ()) -> DataFrame:
    """Document-store shape: ``job`` renamed ``job_title``, store field order,
    between the ``keep`` and ``tail`` columns."""
    cols = [F.col("job").alias("job_title") if f == "job_title" else F.col(f) for f in STORE_FIELDS]
    return postings.select(*keep, *cols, *tail)


def search_documents(postings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Search-index shape: ``doc_id`` plus the six fields under their names."""
    return postings.select(*keep, doc_id().alias("doc_id"), *POSTING_FIELDS)


def project_titles(postings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Only the job title, unchanged."""
    return postings.select(*keep, "job")


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Postings of several feeds, tagged with the feed name, duplicates kept."""
    out = None
    for name, df in feeds.items():
        tagged = df.withColumn("source", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("no feeds given")
    return out
