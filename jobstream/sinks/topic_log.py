"""Appending keyed messages to a topic.

On Kafka the broker assigns offsets. The Parquet topic log used when no broker
is at hand assigns them here: each append gets its own sub-folder of the log,
all messages of one source file go to one partition, and offsets continue
after the partition's current end, rising with the element position. Offsets
are computed from a per-file table (one row per file), never by ranking all
messages, so no task ever has to hold a whole partition.
"""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobstream.functions.json_codec import doc_id
from jobstream.operators.decode import REASON, classify_messages, rows_where
from jobstream.operators.ordered import ordered_scan
from jobstream.schemas import DEFAULT_TOPIC, MESSAGE_SCHEMA
from jobstream.sinks.files import exists

log = logging.getLogger(__name__)

DEFAULT_PARTITIONS = 8
FILE_BLOCKS = 1024
FILE_TABLE_BROADCAST_LIMIT = 5_000_000


def place_messages(
    rows: DataFrame,
    existing: DataFrame | None,
    *,
    group_col: str = "file_id",
    pos_col: str = "pos",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``partition`` and ``offset`` to rows to be appended.

    Every row of one ``group_col`` value goes to one partition; offsets are
    distinct, exceed the partition's existing offsets, and rise with
    ``pos_col`` within a group.
    """
    n_parts = partitions
    if existing is not None and n_parts is None:
        top = existing.agg(F.max("partition")).first()[0]
        n_parts = int(top) + 1 if top is not None else None
    n_parts = n_parts or DEFAULT_PARTITIONS
    part = F.pmod(F.xxhash64(F.col(group_col)), F.lit(n_parts)).cast("int")

    groups = rows.groupBy(group_col).agg((F.max(pos_col) + 1).alias("_span")).withColumn("partition", part)
    # Files are summed up in blocks, so that no task holds all files of a partition.
    groups = groups.withColumn("_block", F.pmod(F.xxhash64(F.col(group_col), F.lit(1)), F.lit(FILE_BLOCKS)))
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = groups.groupBy("partition", "_block").agg(F.sum("_span").alias("_sum"))
    blocks = blocks.select("partition", "_block", F.coalesce(F.sum("_sum").over(before(["partition"], "_block")), F.lit(0)).alias("_first"))
    own = F.coalesce(F.sum("_span").over(before(["partition", "_block"], group_col)), F.lit(0))
    groups = groups.withColumn("_own", own).join(blocks, ["partition", "_block"]).withColumn("_start", F.col("_first") + F.col("_own"))
    if existing is not None:
        ends = existing.groupBy("partition").agg(F.max("offset").alias("_end"))
        groups = groups.join(F.broadcast(ends), "partition", "left")
    else:
        groups = groups.withColumn("_end", F.lit(None).cast("bigint"))
    groups = groups.select(group_col, "partition", (F.coalesce("_end", F.lit(-1)) + 1 + F.col("_start")).alias("_base"))
    n_groups = groups.count()
    if n_groups <= FILE_TABLE_BROADCAST_LIMIT:
        groups = F.broadcast(groups)
    placed = rows.join(groups, group_col)
    return placed.withColumn("offset", (F.col("_base") + F.col(pos_col)).cast("bigint")).drop("_base")


def append_to_topic(
    spark: SparkSession,
    placed: DataFrame,
    topic_path: str,
    topic: str = DEFAULT_TOPIC,
    extra: tuple[str, ...] = (),
    name: str | None = None,
) -> DataFrame:
    """Writes placed rows (``key``, ``value`` strings, ``partition``,
    ``offset``) as one append to the topic log and returns the written rows
    read back: the delivery receipts with ``key, topic, partition, offset,
    timestamp`` and any ``extra`` columns kept beside them.

    Reading back rather than recomputing matters because keys may be random. An
    append with a ``name`` is written once: if it is there in full, it stays.
    """
    append_dir = f"{topic_path.rstrip('/')}/append={name or uuid.uuid4().hex}"
    if name and exists(spark, f"{append_dir}/_SUCCESS"):
        return spark.read.parquet(append_dir)
    out = placed.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *extra,
    )
    out.sortWithinPartitions("partition", "offset").write.mode("overwrite" if name else "errorifexists").parquet(append_dir)
    written = spark.read.parquet(append_dir)
    stats = written.agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    log.info("appended %s messages to %s at %s..%s (%s)", stats["n"], topic, stats["lo"], stats["hi"], append_dir)
    return written


def rekey_topic(messages: DataFrame, topic_path: str, rejects_path: str, partitions: int = DEFAULT_PARTITIONS, topic: str = f"{DEFAULT_TOPIC}-by-document") -> DataFrame:
    """Copy distinct ``messages`` into a new topic whose keys are document ids.

    All versions of a posting share a key and so a partition, where their offsets
    rise with (timestamp, old partition, old offset): the greatest offset of a key is
    its latest posting. Values and timestamps stay as they are. Messages that cannot
    be decoded go to ``rejects_path`` with the reason. A partition is numbered in
    blocks (see ``ordered_scan``), so no task holds a whole one. Returns the new topic
    read back, with the former place of each message beside it.
    """
    judged = classify_messages(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows_where(judged, F.col(REASON).isNotNull()).select(*messages.columns, REASON).write.parquet(rejects_path)
        accepted = rows_where(judged, F.col(REASON).isNull())
        keyed = accepted.select(
            doc_id().cast("binary").alias("key"), "value", "timestamp", "timestampType",
            F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"))
        keyed = keyed.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
        ranked = ordered_scan(keyed, ["partition"], ["timestamp", "old_partition", "old_offset"])
        placed = ranked.withColumns({"offset": F.col("_rank").cast("bigint") - 1, "topic": F.lit(topic)})
        placed.select(*MESSAGE_SCHEMA.names, "old_partition", "old_offset").write.parquet(topic_path)
    finally:
        judged.unpersist()
    return messages.sparkSession.read.parquet(topic_path)
