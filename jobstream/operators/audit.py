"""Monitoring reports over the topic, the feeds and the store.

All are aggregates or ordered scans; aggregates are partially combined before
their shuffle, so a hot employer or a payload repeated millions of times adds
one row per task to the exchange, not one per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstream.operators.ordered import ordered_scan
from jobstream.schemas import MESSAGE_ORDER, STORE_FIELDS


def reject_summary(classified: DataFrame) -> DataFrame:
    """Messages per (partition, reason), ``accepted`` for decoded ones, with
    the first and last message timestamps."""
    return classified.groupBy("partition", F.coalesce("reason", F.lit("accepted")).alias("reason")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def duplicate_publications(messages: DataFrame) -> DataFrame:
    """Payloads, compared byte for byte, that were published in two or more messages."""
    return (
        messages.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("key").alias("keys"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .filter(F.col("copies") >= 2)
    )


def rewritten_feeds(files: DataFrame) -> DataFrame:
    """Feed paths stored with two or more different contents.

    Contents are compared through their SHA-256, which keeps file bodies out
    of the shuffle.
    """
    return (
        files.groupBy("source", "file")
        .agg(
            F.count(F.lit(1)).alias("crawls"),
            F.count_distinct(F.sha2("content", 256)).alias("versions"),
            F.min("crawled_at").alias("first_crawl"),
            F.max("crawled_at").alias("last_crawl"),
        )
        .filter(F.col("versions") >= 2)
    )


def posting_versions(search_docs: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Each message's version number within its document, in message order,
    and whether salary or deadline changed from the previous version."""
    kw = {"block_rows": block_rows} if block_rows else {}
    scanned = ordered_scan(search_docs, ["doc_id"], list(MESSAGE_ORDER), lag_cols=["salary", "deadline"], **kw)
    changed = (F.col("_rank") > 1) & (
        ~F.col("salary").eqNullSafe(F.col("_prev_salary")) | ~F.col("deadline").eqNullSafe(F.col("_prev_deadline"))
    )
    return scanned.select(
        "doc_id",
        F.col("_rank").cast("int").alias("version"),
        "partition",
        "offset",
        "timestamp",
        "salary",
        "deadline",
        changed.alias("changed"),
    )


def late_messages(messages: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Messages stamped earlier than some lower offset of their partition."""
    kw = {"block_rows": block_rows} if block_rows else {}
    scanned = ordered_scan(
        messages.select("partition", "offset", "timestamp"), ["partition"], ["offset"], running_max="timestamp", **kw
    )
    late = scanned.filter(F.col("timestamp") < F.col("_prev_max"))
    return late.select(
        "partition",
        "offset",
        "timestamp",
        F.col("_prev_max").alias("ahead"),
        (F.unix_micros("_prev_max") - F.unix_micros("timestamp")).alias("late_us"),
    )


def store_dedup(store_docs: DataFrame) -> DataFrame:
    """Store documents grouped by their six fields (nulls equal), with copies."""
    return store_docs.groupBy(*STORE_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def approx_distinct_doc_ids(search_docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ``doc_id`` per partition and overall.

    The overall row has partition null. Sketches merge across tasks, so this
    is one small aggregate whatever the skew; copies of a message do not
    change a distinct count, so no de-duplication pass is needed.
    """
    return search_docs.rollup("partition").agg(
        F.approx_count_distinct("doc_id", rsd).cast("double").alias("estimate")
    )
