"""Reading the message topic, in batch or as a stream.

A topic is either a Kafka topic (``fmt="kafka"``, through Spark's Kafka
connector) or a Parquet topic log: a folder of Parquet files in the Kafka
source schema, appended to by ``jobstream.sinks.topic_log``. Both yield the
same columns, so every downstream operator works on either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobstream.schemas import HEADERS, MESSAGE_ID, MESSAGE_SCHEMA

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def spread(df: DataFrame) -> DataFrame:
    """Spreads a scan that yields fewer splits than the cluster has cores.

    Decoding is CPU-heavy, so a small table stored as one row group would run
    on a single core. Only such under-split inputs are redistributed; a large
    input already has many splits and passes through without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_topic(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """All messages of a topic as a batch DataFrame in the message schema."""
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return spark.read.format("kafka").options(**opts).load().select(*MESSAGE_COLUMNS)
    paths = [paths] if isinstance(paths, str) else list(paths)
    opts.setdefault("recursiveFileLookup", "true")
    return spark.read.schema(MESSAGE_SCHEMA).options(**opts).parquet(*paths).select(*MESSAGE_COLUMNS)


def read_topic_stream(
    spark: SparkSession,
    path: str,
    *,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
    headers: bool = False,
) -> DataFrame:
    """The topic as an unbounded stream, from its earliest message, on demand with its ``headers``.

    Input per micro-batch is capped with ``max_offsets_per_trigger`` on Kafka
    and with ``max_files_per_trigger`` on a Parquet topic log.
    """
    opts = dict(options or {})
    schema = StructType([*MESSAGE_SCHEMA.fields, HEADERS]) if headers else MESSAGE_SCHEMA
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("includeHeaders", str(headers).lower())
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return spark.readStream.format("kafka").options(**opts).load().select(*schema.names)
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    opts.setdefault("recursiveFileLookup", "true")
    return spark.readStream.schema(schema).options(**opts).parquet(stream_path(spark, path)).select(*schema.names)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders; a single file is watched through a one-file
    glob of its own name, so a table stored as one file streams as well.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def distinct_messages(messages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per message, with the id columns plus ``columns`` (default all).

    Rows equal on (topic, partition, offset) are whole-row copies of one
    message left by a replayed write, so ``distinct`` over the id and any
    other columns keeps exactly one row per message. Projecting first keeps
    the scan pruned and the shuffle narrow; the distinct plans as a hash
    aggregate without buffers (partial, then final), where keeping one row
    per id with ``dropDuplicates`` would need a sort-based aggregate because
    the payload is binary.
    """
    if columns is not None:
        wanted = list(MESSAGE_ID) + [c for c in columns if c not in MESSAGE_ID]
        messages = messages.select(*wanted)
    return messages.distinct()
