"""Per-batch Parquet targets: document store, search index, raw events, rejects.

Each micro-batch writes into its own ``batch_id=N`` folder with overwrite, so
a retried batch replaces its own earlier output and never doubles it. The
folder of a batch is tied to one checkpoint: a new checkpoint must use a new
target, or batch numbers would collide.

Real connectors (``mongodb``, ``es``) can be used instead by passing their
format and options; those writes are at-least-once, as the connectors are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", options: dict | None = None) -> None:
    """Writes one batch; replaces that batch's earlier output if any."""
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")
    else:
        df.write.format(fmt).options(**(options or {})).mode("append").save()


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Everything written under ``root``, with the ``batch_id`` column."""
    full = StructType(list(schema.fields)).add("batch_id", "long")
    try:
        return spark.read.schema(full).parquet(root)
    except Exception:
        if _missing(spark, root):
            return spark.createDataFrame([], full)
        raise


def _missing(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return not fs.exists(path)


def message_id(topic: str = "topic", partition: str = "partition", offset: str = "offset"):
    """Deterministic id of a message: equal for copies, distinct otherwise."""
    return F.concat_ws("/", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))
