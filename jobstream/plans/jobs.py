"""Jobs over a folder of tables, one function per report or pipeline run.

Each function takes a session and the folder holding the tables
(``topic_messages``, ``feed_files``, ``index_docs``, ``offset_commits``, each
``<name>.parquet``) and returns a DataFrame. Pipelines really write their
targets, under a fresh folder below the session's checkpoint root, and return
what they wrote read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobstream.functions.json_codec import compact_json
from jobstream.operators import audit, index, offsets
from jobstream.operators.decode import REASON, classify_messages, decode_postings, reject_malformed, rows_where
from jobstream.operators.preview import batch_preview, group_preview
from jobstream.operators.raw_events import expand_json_field, message_text
from jobstream.operators.shape import (
    assign_keys,
    assign_stable_keys,
    encode_postings,
    project_titles,
    search_documents,
    store_documents,
    union_feeds,
)
from jobstream.plans import pipelines as P
from jobstream.schemas import COMMIT_SCHEMA, DEFAULT_TOPIC, DOC_ID_FIELDS, FEED_FILE_SCHEMA, MESSAGE_SCHEMA, POSTING_FIELDS, STORE_FIELDS
from jobstream.session import new_work_dir
from jobstream.sinks.batch_store import read_batches, write_batch
from jobstream.sinks.targets import Target, newest_by_id
from jobstream.sources import feeds as feed_source
from jobstream.sources.topic import distinct_messages, read_topic, read_topic_stream, spread, stream_path
from jobstream.streaming.runner import run_stream

FEEDS = ("feed_a", "feed_b", "feed_c")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Distinct messages of the topic table: id columns plus ``columns``."""
    return distinct_messages(read_topic(spark, table_path(tables_dir, "topic_messages")), columns)


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(spark.read.schema(FEED_FILE_SCHEMA).parquet(table_path(tables_dir, "feed_files")))


def accepted_postings(spark: SparkSession, tables_dir: str, keep=("partition", "offset")) -> DataFrame:
    return decode_postings(messages(spark, tables_dir, "value", *keep), keep=keep)


# ------------------------------------------------------------ decode family


def decode_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages as postings, keyed by partition and offset."""
    return accepted_postings(spark, tables_dir)


def reject_malformed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable messages with their bytes and the reason."""
    path = f"{new_work_dir(spark, 'rejects')}/rejects"
    reject_malformed(messages(spark, tables_dir, "key", "value")).write.parquet(path)
    return spark.read.parquet(path)


def store_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages shaped as document-store documents."""
    return store_documents(accepted_postings(spark, tables_dir), keep=("partition", "offset"))


def search_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages shaped as search documents with their hashed id."""
    return search_documents(accepted_postings(spark, tables_dir), keep=("partition", "offset"))


def project_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the title of each accepted message."""
    return project_titles(accepted_postings(spark, tables_dir), keep=("partition", "offset"))


def expand_json_field_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's text parsed as schemaless JSON, failures tagged."""
    msgs = messages(spark, tables_dir, "value").select("partition", "offset", message_text().alias("message"))
    return expand_json_field(msgs, "message", keep=("partition", "offset", "message"))


def batch_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten accepted titles of the whole topic taken as one batch."""
    return batch_preview(accepted_postings(spark, tables_dir), n=10)


def partition_preview_job(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The first ``n`` accepted postings of each topic partition."""
    top = group_preview(accepted_postings(spark, tables_dir), ["partition"], ["offset"], n=n, cols=POSTING_FIELDS)
    return top.select("partition", F.col("rank").cast("int"), "offset", *POSTING_FIELDS)


def reject_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per partition and reason (``accepted`` for decoded ones)."""
    return audit.reject_summary(classify_messages(messages(spark, tables_dir, "value", "timestamp")))


def duplicate_publications_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads published in two or more messages."""
    return audit.duplicate_publications(messages(spark, tables_dir, "key", "value", "timestamp"))


def _search_docs_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_documents(
        accepted_postings(spark, tables_dir, keep=("partition", "offset", "timestamp")),
        keep=("partition", "offset", "timestamp"),
    )


def posting_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successive versions of every search document, with salary/deadline changes."""
    return audit.posting_versions(_search_docs_with_time(spark, tables_dir))


def approx_distinct_doc_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct search documents per partition and overall."""
    raw = spread(read_topic(spark, table_path(tables_dir, "topic_messages")))
    docs = search_documents(decode_postings(raw, keep=("partition",)), keep=("partition",))
    return audit.approx_distinct_doc_ids(docs)


def store_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store documents collapsed to one row per distinct document."""
    docs = store_documents(
        accepted_postings(spark, tables_dir, keep=("timestamp",)), keep=(), tail=("timestamp",)
    )
    return audit.store_dedup(docs)


def late_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped earlier than a lower offset of their partition."""
    return audit.late_messages(messages(spark, tables_dir, "timestamp"))


def replay_time_range_job(
    spark: SparkSession, tables_dir: str, start: str = "2026-03-01 00:00:00", end: str = "2026-04-01 00:00:00"
) -> DataFrame:
    """Messages between the offsets found by timestamp lookup for a range."""
    return offsets.replay_time_range(messages(spark, tables_dir, "key", "value", "timestamp"), start, end)


# ------------------------------------------------------ index and offsets


def index_upsert_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest accepted posting per doc_id over the whole topic."""
    raw = spread(read_topic(spark, table_path(tables_dir, "topic_messages")))
    docs = search_documents(decode_postings(raw, keep=("timestamp", "partition", "offset")),
                            keep=("timestamp", "partition", "offset"))
    return index.latest_per_doc(docs)


def index_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What upserting the topic would do to each document of the index."""
    return index.index_changes(table(spark, tables_dir, "index_docs"), index_upsert_winners(spark, tables_dir))


def index_id_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index documents whose id is not the hash of their own fields."""
    return index.index_id_mismatches(table(spark, tables_dir, "index_docs"))


def index_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts the topic's latest postings into the existing index, writes
    the merged index and its rejects, and returns the merged index."""
    work = new_work_dir(spark, "index-merge")
    msgs = spread(read_topic(spark, table_path(tables_dir, "topic_messages")))
    classified = classify_messages(msgs)
    distinct_messages(rows_where(classified, F.col(REASON).isNotNull())).select(*P.REJECT_SCHEMA.names).write.parquet(
        f"{work}/rejects"
    )
    ok = rows_where(classified, F.col(REASON).isNull()).select("timestamp", "partition", "offset", *POSTING_FIELDS)
    winners = index.latest_per_doc(search_documents(ok, keep=("timestamp", "partition", "offset")))
    merged = index.merge_index(table(spark, tables_dir, "index_docs"), winners)
    merged.write.parquet(f"{work}/index")
    return spark.read.parquet(f"{work}/index")


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "offset_commits")


def resume_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each consumer group restarts in each partition."""
    pos = offsets.resume_positions(_commits(spark, tables_dir), messages(spark, tables_dir))
    return pos.select("group_id", "partition", "start_offset", "from_commit")


def consumer_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unread messages per consumer group and partition."""
    return offsets.consumer_lag(_commits(spark, tables_dir), messages(spark, tables_dir))


def offset_resets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return offsets.offset_resets(_commits(spark, tables_dir))


def resume_topic_to_store(spark: SparkSession, msgs: DataFrame, commits: DataFrame, group: str, store_path: str, rejects_path: str) -> DataFrame:
    """Stores what a consumer group has not read yet; returns the commits to add.

    ``msgs`` are distinct messages. Every partition starts at the group's latest
    commit, or at its earliest offset if the group never committed there. Rejected
    messages go to the quarantine. The new commits follow the others in number, for
    the partitions that had something to read; write them once the store has it all.
    """
    latest = offsets.latest_commits(commits).filter(F.col("group_id") == group)
    bounds = offsets.partition_bounds(msgs).join(latest, "partition", "left")
    starts = bounds.select("partition", F.coalesce("committed_offset", "first_offset").alias("start_offset"), "end_offset")
    todo = msgs.join(F.broadcast(starts), "partition").filter(F.col("offset") >= F.col("start_offset"))
    classified = classify_messages(todo.drop("start_offset", "end_offset"))
    rows_where(classified, F.col(REASON).isNotNull()).select(*P.REJECT_SCHEMA.names).write.mode("append").parquet(rejects_path)
    docs = store_documents(rows_where(classified, F.col(REASON).isNull()), keep=("partition", "offset"))
    docs.write.mode("append").parquet(store_path)
    number = (commits.agg(F.max("commit_id")).first()[0] or 0) + 1
    moved = starts.where("end_offset > start_offset")
    values = {"commit_id": F.col("partition") + F.lit(number), "group_id": F.lit(group), "topic": F.lit(DEFAULT_TOPIC), "partition": F.col("partition"),
              "committed_offset": F.col("end_offset"), "committed_at": F.current_timestamp(), "metadata": F.lit(None)}
    return moved.select(*(values[f.name].cast(f.dataType).alias(f.name) for f in COMMIT_SCHEMA))


def resume_topic_to_store_job(spark: SparkSession, tables_dir: str, group: str = "store-writer") -> DataFrame:
    """Restarts the store job from a group's committed positions, then commits the new ones."""
    work = new_work_dir(spark, "resume-store")
    new = resume_topic_to_store(spark, messages(spark, tables_dir, "key", "value", "timestamp"), _commits(spark, tables_dir), group, f"{work}/store", f"{work}/rejects")
    new.write.parquet(f"{work}/commits")
    return spark.read.parquet(f"{work}/store")


# ------------------------------------------------------------------ feeds


def feed_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings of every readable stored feed file, in element order."""
    return feed_source.feed_scan(feed_files(spark, tables_dir)).select(
        "source", "file_id", "file", "pos", *POSTING_FIELDS
    )


def feed_scan_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable feed files and elements with the reason."""
    path = f"{new_work_dir(spark, 'feed-rejects')}/rejects"
    feed_source.feed_scan_rejects(feed_files(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def feed_file_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored file: status and counts of postings and rejected elements."""
    return feed_source.feed_file_report(feed_files(spark, tables_dir))


def rewritten_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed paths stored with different contents over time."""
    return audit.rewritten_feeds(feed_files(spark, tables_dir))


def _per_feed(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    files = feed_files(spark, tables_dir)
    return {name: files.filter(F.col("source") == name) for name in FEEDS}


def union_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings of the three feeds, each scanned on its own, tagged by name."""
    scanned = {n: feed_source.feed_scan(df).drop("source", "file") for n, df in _per_feed(spark, tables_dir).items()}
    return union_feeds(scanned).select("source", "file_id", "pos", *POSTING_FIELDS)


def assign_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random UUID message key for every feed posting."""
    return assign_keys(feed_scan_job(spark, tables_dir), keep=("file_id", "pos"))


def assign_stable_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable message key for every feed posting."""
    return assign_stable_keys(feed_scan_job(spark, tables_dir), DOC_ID_FIELDS, keep=("file_id", "pos"))


def encode_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON message text of every feed posting."""
    return encode_postings(feed_scan_job(spark, tables_dir), keep=("file_id", "pos"))


def feeds_to_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-loads every feed into store documents through the codec."""
    work = new_work_dir(spark, "feeds-to-store")
    out = P.feeds_to_store(spark, feed_files(spark, tables_dir), f"{work}/store", f"{work}/rejects")
    return out.select("source", "file_id", "pos", *STORE_FIELDS)


def publish_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes every good feed posting to the topic under a random key."""
    work = new_work_dir(spark, "publish")
    existing = read_topic(spark, table_path(tables_dir, "topic_messages"))
    out = P.publish_feeds(spark, feed_files(spark, tables_dir), f"{work}/topic", f"{work}/rejects",
                          existing_topic=existing)
    return out.select("source", "file_id", "pos", "key", "value", "partition", "offset")


def topic_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends every feed posting, keyed by its stable key and encoded, after
    the topic's existing messages."""
    work = new_work_dir(spark, "topic-sink")
    existing = read_topic(spark, table_path(tables_dir, "topic_messages"))
    out = P.publish_feeds(spark, feed_files(spark, tables_dir), f"{work}/topic", f"{work}/rejects",
                          existing_topic=existing, stable_on=DOC_ID_FIELDS)
    return out.select("file_id", "pos", "key", "value", "partition", "offset")


# ---------------------------------------------------------------- streams


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_stream(spark, table_path(tables_dir, "topic_messages"))


def topic_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the topic from its earliest message and returns every message once."""
    work = new_work_dir(spark, "topic-scan")
    run_stream(_topic_stream(spark, tables_dir), [lambda b, i: write_batch(b, f"{work}/out", i)], f"{work}/checkpoint")
    return read_batches(spark, f"{work}/out", MESSAGE_SCHEMA).drop("batch_id")


def topic_to_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the topic into an empty store; returns the store."""
    work = new_work_dir(spark, "topic-to-store")
    P.topic_to_store(_topic_stream(spark, tables_dir), f"{work}/store", f"{work}/rejects", f"{work}/checkpoint",
                     preview_path=f"{work}/preview")
    return P.read_store(spark, f"{work}/store").select("store_id", *STORE_FIELDS)


def store_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends every accepted message of the topic stream to an empty store."""
    work = new_work_dir(spark, "store-append")
    P.topic_to_store(_topic_stream(spark, tables_dir), f"{work}/store", f"{work}/rejects", f"{work}/checkpoint",
                     preview=False)
    return P.read_store(spark, f"{work}/store").select("store_id", *STORE_FIELDS)


def topic_to_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the topic into an empty keyed index; returns the index."""
    work = new_work_dir(spark, "topic-to-index")
    P.topic_to_index(_topic_stream(spark, tables_dir), f"{work}/index", f"{work}/rejects", f"{work}/checkpoint",
                     preview_path=f"{work}/preview")
    return P.read_index(spark, f"{work}/index")


def index_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts the topic stream by doc_id into an empty index."""
    work = new_work_dir(spark, "index-upsert")
    P.topic_to_index(_topic_stream(spark, tables_dir), f"{work}/index", f"{work}/rejects", f"{work}/checkpoint",
                     preview=False)
    return P.read_index(spark, f"{work}/index")


def topic_to_raw_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams every message into an empty raw event index."""
    work = new_work_dir(spark, "raw-index")
    P.topic_to_raw_index(_topic_stream(spark, tables_dir), f"{work}/events", f"{work}/checkpoint")
    return read_batches(spark, f"{work}/events", P.EVENT_SCHEMA).drop("batch_id")


def stream_batch_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints the first ten titles of every micro-batch of the topic stream
    and returns what was printed, with the batch id."""
    work = new_work_dir(spark, "stream-preview")
    run_stream(_topic_stream(spark, tables_dir), [P.preview_handler(f"{work}/preview")], f"{work}/checkpoint",
               prepare=classify_messages)
    return read_batches(spark, f"{work}/preview", P.PREVIEW_SCHEMA).select("batch_id", "rank", "partition", "offset",
                                                                           "job")


def feed_stream_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams stored feed files into postings and rejects; returns the postings."""
    work = new_work_dir(spark, "feed-stream")
    stream = (
        spark.readStream.schema(FEED_FILE_SCHEMA).parquet(stream_path(spark, table_path(tables_dir, "feed_files")))
    )
    P.feed_stream_scan(stream, f"{work}/rows", f"{work}/rejects", f"{work}/checkpoint")
    return read_batches(spark, f"{work}/rows", P.FEED_ROW_SCHEMA).drop("batch_id")


def deliver_to_targets_job(spark: SparkSession, tables_dir: str, store_format: str = "json", index_format: str = "orc") -> DataFrame:
    """Streams the topic into a document store and a search index of the named formats.

    Returns what the two hold at the end, one row for each document.
    """
    work = new_work_dir(spark, "deliver")
    store = Target("store", store_format, {"path": f"{work}/store"})
    found = Target("index", index_format, {"path": f"{work}/index"})
    P.deliver_to_targets(_topic_stream(spark, tables_dir), store, found, f"{work}/rejects", f"{work}/checkpoint")
    return delivered_documents(spark, store, found)


def delivered_documents(spark: SparkSession, store: Target, found: Target) -> DataFrame:
    """The documents of both targets: ``target, doc_id, document``, the last as JSON text."""
    texts = lambda *names: ", ".join(f"{n} string" for n in names)
    stored = store.read(spark, StructType.fromDDL(texts("store_id", *STORE_FIELDS)))
    indexed = newest_by_id(found.read(spark, StructType.fromDDL(texts("doc_id", *POSTING_FIELDS))))
    written = lambda fields: compact_json(*fields, names=fields).alias("document")
    return stored.select(F.lit("store").alias("target"), F.lit(None).cast("string").alias("doc_id"), written(STORE_FIELDS)).unionByName(
        indexed.select(F.lit("index").alias("target"), "doc_id", written(POSTING_FIELDS)))
