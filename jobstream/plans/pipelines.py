"""End-to-end jobs: feeds to topic, topic to store / index / raw events.

Each job takes DataFrames (batch or streaming) and target folders, writes its
outputs, and returns what it wrote read back from the target. Targets are
Parquet folders; ``deliver_to_targets`` writes to any format that the caller names.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobstream.functions.json_codec import doc_id, encode_posting, sha256_of_json
from jobstream.operators.decode import REASON, classify_messages, message_classifier, rows_where
from jobstream.operators.preview import batch_preview
from jobstream.operators.raw_events import expand_json_field, message_text
from jobstream.operators.shape import store_documents
from jobstream.schemas import DEFAULT_TOPIC, MESSAGE_ORDER, POSTING_FIELDS, STORE_FIELDS
from jobstream.session import at_once
from jobstream.sinks.batch_store import message_id, read_batches, write_batch
from jobstream.sinks.files import exists
from jobstream.sinks.index_log import CRAWL_ORDER, INDEX_LOG_SCHEMA, index_winners, read_log, write_winners
from jobstream.sinks.targets import Target
from jobstream.sinks.topic_log import append_to_topic, place_messages
from jobstream.sources.feeds import good_postings, judged_elements, rejected_elements
from jobstream.sources.topic import read_topic
from jobstream.streaming.runner import BatchHandler, run_stream

log = logging.getLogger(__name__)

_S = T.StringType()
STORE_SCHEMA = T.StructType(
    [T.StructField("store_id", _S)]
    + [T.StructField(f, _S) for f in STORE_FIELDS]
    + [
        T.StructField("topic", _S),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", _S),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField(REASON, _S),
    ]
)
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", _S),
        T.StructField("message", _S),
        T.StructField("fields", T.MapType(_S, _S)),
        T.StructField("tags", T.ArrayType(_S)),
    ]
)
PREVIEW_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("job", _S),
    ]
)
FEED_ROW_SCHEMA = T.StructType(
    [
        T.StructField("source", _S),
        T.StructField("file_id", T.LongType()),
        T.StructField("file", _S),
        T.StructField("pos", T.IntegerType()),
    ]
    + [T.StructField(f, _S) for f in POSTING_FIELDS]
)
FEED_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("source", _S),
        T.StructField("file_id", T.LongType()),
        T.StructField("file", _S),
        T.StructField("pos", T.IntegerType()),
        T.StructField(REASON, _S),
    ]
)


# ---------------------------------------------------------------- publishing


def publish_feeds(
    spark: SparkSession,
    files: DataFrame,
    topic_path: str,
    rejects_path: str,
    *,
    existing_topic: DataFrame | None = None,
    stable_on: Sequence[str] | None = None,
    topic: str = DEFAULT_TOPIC,
    partitions: int | None = None,
) -> DataFrame:
    """Publishes every good posting of every stored feed file, once.

    Bad files and elements go to ``rejects_path``. Each posting becomes one
    message keyed by a random UUID (or, with ``stable_on``, by the hash of
    those columns) whose value is the posting's JSON; all messages of a file
    share a partition and their offsets rise with the element position.
    Returns the receipts read back from the topic: source, file_id, pos, key,
    value, partition, offset, timestamp.
    """
    elements = judged_elements(files).persist()
    rejected_elements(elements).write.mode("overwrite").parquet(rejects_path)
    rows = good_postings(elements)
    if stable_on:
        key = sha256_of_json(tuple(stable_on))
    else:
        key = F.expr("uuid()")
    keyed = rows.select("source", "file_id", "pos", key.alias("key"), encode_posting().alias("value"))
    placed = place_messages(keyed, existing_topic, partitions=partitions)
    written = append_to_topic(spark, placed, topic_path, topic, extra=("source", "file_id", "pos"))
    elements.unpersist()
    return written.select(
        "source",
        "file_id",
        "pos",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "partition",
        "offset",
        "timestamp",
    )


def feeds_to_store(spark: SparkSession, files: DataFrame, store_path: str, rejects_path: str) -> DataFrame:
    """Batch-loads every feed into store documents through the message encoding.

    Each file is parsed once, whatever source it came from; each posting is
    encoded to its JSON message and decoded back, so the load exercises exactly
    the codec the topic uses. Rows failing to decode after encoding would be a
    codec fault and go to the rejects as well.
    """
    elements = judged_elements(files).persist()
    messages = good_postings(elements).select("source", "file_id", "pos", encode_posting().cast("binary").alias("value"))
    decoded = classify_messages(messages).persist()
    faults = decoded.where(F.col(REASON).isNotNull()).select(
        "source", "file_id", F.lit(None).cast("string").alias("file"), "pos", REASON
    )
    rejected_elements(elements).unionByName(faults).write.mode("overwrite").parquet(rejects_path)
    docs = store_documents(decoded.where(F.col(REASON).isNull()), keep=("source", "file_id", "pos"))
    docs.write.mode("overwrite").parquet(store_path)
    decoded.unpersist()
    elements.unpersist()
    return spark.read.parquet(store_path)


# ------------------------------------------------------------ batch handlers


def store_handler(store_path: str, rejects_path: str | None = None) -> BatchHandler:
    """Writes a classified batch's accepted messages as store documents and
    its rejects to the rejects table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = batch.filter(F.col(REASON).isNull())
        docs = store_documents(
            ok, keep=(message_id().alias("store_id"),), tail=("topic", "partition", "offset", "timestamp")
        )
        writes = [lambda: write_batch(docs, store_path, batch_id)]
        if rejects_path:
            rejected = batch.filter(F.col(REASON).isNotNull()).select(*REJECT_SCHEMA.names)
            writes.append(lambda: write_batch(rejected, rejects_path, batch_id))
        at_once(batch.sparkSession, *writes)

    return handle


def index_handler(index_path: str, rejects_path: str | None = None, order: Sequence[str] = MESSAGE_ORDER) -> BatchHandler:
    """Writes each document's winner within the batch to the index change log.

    The index is resolved on read (``read_index``): the latest winner over
    all batches holds the document, so batch boundaries and retries do not
    change it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = batch.filter(F.col(REASON).isNull()).select(*order, doc_id().alias("doc_id"), *POSTING_FIELDS)
        write_winners(ok, index_path, batch_id, order)
        if rejects_path:
            write_batch(batch.filter(F.col(REASON).isNotNull()).select(*REJECT_SCHEMA.names), rejects_path, batch_id)

    return handle


def events_handler(events_path: str) -> BatchHandler:
    """Appends each message as a raw event with its parsed JSON fields."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = batch.select(message_id().alias("event_id"), message_text().alias("message"))
        write_batch(expand_json_field(events, "message", keep=("event_id", "message")), events_path, batch_id)

    return handle


def preview_handler(preview_path: str | None = None, n: int = 10, show: bool = True) -> BatchHandler:
    """Prints the first ``n`` accepted titles of each batch by partition and
    offset; optionally records them. Nothing is taken out of the batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        top = batch_preview(batch.filter(F.col(REASON).isNull()), n=n)
        if preview_path:
            write_batch(top, preview_path, batch_id)
            top = batch.sparkSession.read.parquet(f"{preview_path.rstrip('/')}/batch_id={batch_id}")
        if show:
            titles = [r["job"] for r in top.orderBy("rank").collect()]
            log.info("batch %s titles: %s", batch_id, titles)
            print(f"-- batch {batch_id}: first {len(titles)} titles")
            for t in titles:
                print(t)

    return handle


def read_index(spark: SparkSession, index_path: str, schema: T.StructType = INDEX_LOG_SCHEMA, order: Sequence[str] = MESSAGE_ORDER) -> DataFrame:
    """The search index as it stands: the latest winner of each document."""
    return index_winners(read_log(spark, index_path, schema), order).select("doc_id", *POSTING_FIELDS)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    return read_batches(spark, store_path, STORE_SCHEMA)


# ------------------------------------------------------------------ streams


def decoded_stream(stream: DataFrame) -> DataFrame:
    """A message stream with the reject reason and decoded fields added."""
    return classify_messages(stream)


def topic_to_store(
    stream: DataFrame,
    store_path: str,
    rejects_path: str,
    checkpoint: str,
    *,
    preview: bool = True,
    preview_path: str | None = None,
    trigger: dict | None = None,
) -> None:
    """Streams the topic into the append-only store, quarantining rejects and
    printing the first ten titles of each batch."""
    handlers = [store_handler(store_path, rejects_path)]
    if preview:
        handlers.append(preview_handler(preview_path))
    run_stream(stream, handlers, checkpoint, prepare=message_classifier(), trigger=trigger)


def topic_to_index(
    stream: DataFrame,
    index_path: str,
    rejects_path: str,
    checkpoint: str,
    *,
    preview: bool = True,
    preview_path: str | None = None,
    trigger: dict | None = None,
) -> None:
    """Streams the topic into the keyed search index (latest posting per
    ``doc_id`` wins), quarantining rejects and previewing titles."""
    handlers = [index_handler(index_path, rejects_path)]
    if preview:
        handlers.append(preview_handler(preview_path))
    run_stream(stream, handlers, checkpoint, prepare=message_classifier(), trigger=trigger)


def topic_to_raw_index(stream: DataFrame, events_path: str, checkpoint: str, *, trigger: dict | None = None) -> None:
    """Streams every message, decodable or not, into the raw event index."""
    run_stream(stream, [events_handler(events_path)], checkpoint, trigger=trigger)


def topic_to_store_and_index(
    stream: DataFrame,
    store_path: str,
    index_path: str,
    rejects_path: str,
    checkpoint: str,
    *,
    extra: Sequence[BatchHandler] = (),
    trigger: dict | None = None,
) -> None:
    """One stream, one checkpoint, both targets: each batch is decoded once,
    then written to the store and to the index at the same time."""
    to_store, to_index = store_handler(store_path, rejects_path), index_handler(index_path)

    def to_both(batch: DataFrame, batch_id: int) -> None:
        at_once(batch.sparkSession, lambda: to_store(batch, batch_id), lambda: to_index(batch, batch_id))

    run_stream(stream, [to_both, *extra], checkpoint, prepare=message_classifier(), trigger=trigger)


def feed_stream_scan(
    files_stream: DataFrame, rows_path: str, rejects_path: str, checkpoint: str, *, trigger: dict | None = None
) -> None:
    """Reads stored feed files as they arrive; each stored file (``file_id``)
    is parsed once across restarts, whatever its path."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        elements = judged_elements(batch).persist()
        write_batch(good_postings(elements), rows_path, batch_id)
        write_batch(rejected_elements(elements), rejects_path, batch_id)
        elements.unpersist()

    run_stream(files_stream, [handle], checkpoint, once_on=("file_id",), partition_rows=1, trigger=trigger)


def batch_membership(stream: DataFrame, out_path: str, checkpoint: str, *, trigger: dict | None = None) -> None:
    """Records, for every message, the micro-batch that processed it."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("partition", "offset"), out_path, batch_id)

    run_stream(stream, [handle], checkpoint, trigger=trigger)


def deliver_to_targets(stream: DataFrame, store: Target, index: Target, rejects_path: str, checkpoint: str, *, trigger: dict | None = None) -> None:
    """Streams the topic into an outside document store and search engine.

    Both are named by format and options. The store gets every accepted message as a
    document with its ``store_id``; the index gets, with its ``doc_id``, each document
    whose latest message is new in the batch, so that replacing by id keeps the latest
    posting however late a message comes. After a stop, a target that already has a
    batch does not get it again.
    """
    notes, log_path = f"{checkpoint}/delivered", f"{checkpoint}/index-log"

    def to_store(batch: DataFrame, batch_id: int) -> None:
        rejected = batch.filter(F.col(REASON).isNotNull()).select(*REJECT_SCHEMA.names)
        write_batch(rejected, rejects_path, batch_id)
        docs = store_documents(batch.filter(F.col(REASON).isNull()), keep=(message_id().alias("store_id"),))
        store.deliver(docs, batch_id, notes)

    def to_index(batch: DataFrame, batch_id: int) -> None:
        index_handler(log_path)(batch, batch_id)
        rows = read_log(batch.sparkSession, log_path).where(F.col("batch_id") <= batch_id)
        touched = rows.where(F.col("batch_id") == batch_id).select("doc_id")
        latest = index_winners(rows.join(touched, "doc_id", "left_semi")).where(F.col("batch_id") == batch_id)
        index.deliver(latest.select("doc_id", *POSTING_FIELDS), batch_id, notes)

    run_stream(stream, [to_store, to_index], checkpoint, prepare=message_classifier(), trigger=trigger)


# ------------------------------------------------------------------ live runs


def publish_landed(files_stream: DataFrame, topic: str | Target, rejects_path: str, checkpoint: str, *, trigger: dict | None = None) -> None:
    """Publishes the postings of feed files as these land, each file once.

    ``topic`` is the folder of a topic log or any target that takes ``key``, ``value``
    and ``headers``. The headers tell crawl time, file and position, by which the
    index orders postings whatever order their files land in.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, elements = batch.sparkSession, judged_elements(batch).persist()
        write_batch(rejected_elements(elements), rejects_path, batch_id)
        rows = good_postings(elements).join(batch.select("file_id", "crawled_at"), "file_id")
        rows = rows.withColumn("_at", F.unix_micros("crawled_at"))
        headers = F.array(*(F.struct(F.lit(n).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for n, c in zip(CRAWL_ORDER, ("_at", "file_id", "pos"), strict=True)))
        key = F.sha2(F.concat_ws("/", "file_id", "pos"), 256)
        messages = rows.select("file_id", "pos", key.alias("key"), encode_posting().alias("value"), headers.alias("headers"))
        if isinstance(topic, Target):
            topic.deliver(messages.select("key", "value", "headers"), batch_id, f"{checkpoint}/delivered")
        else:
            existing = read_topic(spark, topic) if exists(spark, topic) else None
            append_to_topic(spark, place_messages(messages, existing), topic, extra=("headers",), name=str(batch_id))
        elements.unpersist()

    run_stream(files_stream, [handle], checkpoint, once_on=("file_id",), partition_rows=1, trigger=trigger)


def fill_from_topic(stream: DataFrame, store_path: str, index_path: str, rejects_path: str, checkpoint: str, *, trigger: dict | None = None) -> None:
    """Fills store and index from messages that ``publish_landed`` has sent, read with their headers."""

    def prepare(batch: DataFrame) -> DataFrame:
        header = lambda name: F.filter("headers", lambda h: h["key"] == name)[0]["value"].cast("string").cast("long")
        placed = batch.withColumns({"crawled_at": F.timestamp_micros(header("crawled_at")), "file_id": header("file_id"), "pos": header("pos").cast("int")})
        return classify_messages(placed.drop("headers"))

    run_stream(stream, [store_handler(store_path, rejects_path), index_handler(index_path, order=CRAWL_ORDER)], checkpoint, prepare=prepare, trigger=trigger)
