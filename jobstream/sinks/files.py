"""Small files and folders on whatever storage the session's paths name."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The storage of a path, and the path as that storage takes it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    store, where = _located(spark, path)
    return store.exists(where)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished output folders below a path, in order; none if the path is missing."""
    store, where = _located(spark, path)
    if not store.exists(where):
        return []
    found = [s.getPath() for s in store.listStatus(where) if s.isDirectory()]
    done = [p for p in found if exists(spark, f"{p.toString()}/_SUCCESS")]
    return sorted(p.getName() for p in done)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small file, or None if it is missing."""
    store, where = _located(spark, path)
    if not store.exists(where):
        return None
    stream = store.open(where)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def switch_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file in a single step: readers see the old content or the new one.

    The step is a rename, which file systems such as HDFS do at once.
    """
    sc = spark.sparkContext
    store, where = _located(spark, path)
    new = sc._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    stream = store.create(new, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    options = sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = sc._jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(store.makeQualified(where).toUri(), sc._jsc.hadoopConfiguration())
    context.rename(store.makeQualified(new), store.makeQualified(where), options)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run."""
    store, where = _located(spark, path)
    store.delete(where, True)
