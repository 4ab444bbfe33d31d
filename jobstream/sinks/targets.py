"""Delivering batches of documents to a target that the caller names by format and options.

Formats that write to a ``path`` get a folder for each batch, which a retry replaces.
Other formats, such as those of database connectors, only append, so each batch that
has arrived is noted below the stream's checkpoint and left out when it is retried.
If a run stops between a write and its note, the batch is sent again: give such a
target the documents' ids, so that it replaces what it has.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobstream.sinks.files import exists, switch_text


@dataclass(frozen=True)
class Target:
    """A Spark format and its options; ``name`` tells targets of one stream apart."""

    name: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def _folder(self) -> tuple[str | None, dict[str, str]]:
        rest = {k: v for k, v in self.options.items() if k.lower() != "path"}
        return next((v.rstrip("/") for k, v in self.options.items() if k.lower() == "path"), None), rest

    def deliver(self, documents: DataFrame, batch_id: int, notes: str) -> None:
        """Write a batch, unless ``notes`` tell that it has arrived before. A write error is raised."""
        spark, (folder, rest) = documents.sparkSession, self._folder()
        note = f"{notes.rstrip('/')}/{self.name}-{batch_id}"
        if exists(spark, note):
            return
        writer = documents.write.format(self.format).options(**rest)
        if folder:
            writer.mode("overwrite").save(f"{folder}/batch_id={batch_id}")
        else:
            writer.mode("append").save()
        switch_text(spark, note, "delivered\n")

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """What has been delivered to a target with a ``path``, with ``batch_id``."""
        folder, rest = self._folder()
        full = StructType(list(schema.fields)).add("batch_id", "long")
        if not exists(spark, folder):
            return spark.createDataFrame([], full)
        return spark.read.format(self.format).options(**rest).schema(full).load(folder)


def newest_by_id(delivered: DataFrame) -> DataFrame:
    """What a target holds that replaces documents by ``doc_id``: the last delivery of each."""
    rest = [c for c in delivered.columns if c not in ("doc_id", "batch_id")]
    return delivered.groupBy("doc_id").agg(F.max_by(F.struct(*rest), "batch_id").alias("_d")).select("doc_id", "_d.*")
