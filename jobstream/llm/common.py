"""Shared helpers: tables written to cut lineage, and Arrow text as byte arrays."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import reduce, wraps
from operator import and_
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstream.session import new_work_dir

U64 = np.uint64
BROADCAST_ROWS = 500_000
#: One short of a power of two, to which tables of factors are rounded up.
SLICE_BYTES = (1 << 20) - 1
#: Text sent to a Python worker at once, so that two workers stay small.
BATCH_BYTES, BATCH_SETTING = 4 << 20, "spark.sql.execution.arrow.maxBytesPerBatch"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame below the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, and let Python workers import this package from its folder.

    The latter serves sessions whose workers see the driver's source folder;
    elsewhere the package is installed or shipped with ``--py-files``. Unless the
    session says otherwise, workers get their rows in batches of 4 MB, and
    Arrow and numpy give back memory that they no longer need.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    source = str(Path(__file__).resolve().parents[2])
    settings = spark.sparkContext.environment
    found = settings.get("PYTHONPATH", "")
    if source not in found.split(os.pathsep):
        settings["PYTHONPATH"] = os.pathsep.join(filter(None, [source, found]))
    for setting, value in {"ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_MMAP_THRESHOLD_": str(4 << 20), "MALLOC_TRIM_THRESHOLD_": str(8 << 20)}.items():
        settings.setdefault(setting, value)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def learnable(doc_id, folds: int, held: int):
    """True for rows outside the held-out fold, by the CRC-32 of the id's text."""
    return F.crc32(doc_id.cast("string")) % folds != held


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """n odd 64-bit multipliers that depend only on the seed."""
    return mix(np.arange(1, n + 1, dtype=U64) * U64(0x9E3779B97F4A7C15) + U64(seed)) | U64(1)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices of about ``size`` bytes.

    Yields (first row, UTF-8 bytes, row offsets into them); a longer text is a
    slice of its own, and a null counts as the empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield row, raw[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``keys`` so that no run of equal keys is cut.

    Holds one run and one batch at a time; callers bound the length of a run.
    """
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        cut = int(run_starts(rows, keys)[-1])
        if cut:
            yield rows.slice(0, cut)
        held = rows.slice(cut)
    if held is not None:
        yield held


def run_starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions at which a new combination of the sorted integer keys begins."""
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for k in keys:
        values = rows[k].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def joined(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join a written table, broadcast only if its counted rows are few."""
    return left.join(F.broadcast(right) if right.count() <= BROADCAST_ROWS else right, on, how)


def looked_up(rows: DataFrame, classes: DataFrame, keys: list[str], sizes: DataFrame, item: str) -> DataFrame:
    """Left join of a written table to one row per key, with the rows of hot keys spread.

    ``sizes`` tells the ``copies`` of each key. Keys with more than a partition's
    fair share of all rows are dealt over several partitions by a hash of ``item``;
    there are fewer of them than partitions, so they are broadcast. Rows with a null
    key match nothing and are dealt freely.
    """
    share = rows.count() // int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    hot = F.broadcast(sizes.where(F.col("copies") > share).select(*keys, F.ceil(F.col("copies") / share).alias("_parts")))
    parts, dealt = F.coalesce("_parts", F.lit(1)), F.xxhash64(item)
    matched = reduce(and_, (F.col(k).isNotNull() for k in keys))
    left = rows.join(hot, keys, "left").withColumn("_part", F.when(matched, F.pmod(dealt, parts)).otherwise(dealt)).drop("_parts")
    right = classes.join(hot, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_parts")
    return left.join(right, [*keys, "_part"], "left").drop("_part")


def in_blocks(df: DataFrame, key: str, item: str, most: int, weight=None, counted: DataFrame | None = None) -> DataFrame:
    """Bring the rows of a key together, in cells of bounded size.

    Groups whose rows (or summed ``weight``) exceed ``most`` are cut into
    blocks by a hash of ``item``. A row goes to every cell (lo, hi) of two
    blocks that holds its own: any two rows of a key still meet, and no task
    has to hold more than two blocks. The sizes may come from ``counted``, a sample
    whose ``weight`` makes up for the rows left out; all rows of ``df`` still meet.
    Returns rows sorted by key, lo and hi.
    """
    size = F.sum(weight) if weight is not None else F.count("*")
    large = saved((df if counted is None else counted).groupBy(key).agg(size.alias("_size")).where(F.col("_size") > most).select(key, F.ceil(F.col("_size") / most).cast("int").alias("_blocks")), "blocks")
    return (
        joined(df, large, key, "left")
        .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64(item), "_blocks").cast("int"))
        .withColumn("_other", F.explode(F.expr("if(_blocks = 1, array(0), filter(sequence(0, _blocks - 1), x -> x <> own))")))
        .withColumn("lo", F.least("own", "_other"))
        .withColumn("hi", F.greatest("own", "_other"))
        .drop("_blocks", "_other", "own")
        .repartition(key, "lo", "hi")
        .sortWithinPartitions(key, "lo", "hi")
    )


def free_name(taken: Iterable[str], name: str) -> str:
    """A column name like ``name`` that is not taken; Spark ignores case."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name = f"_{name}"
    return name


_MODELS: dict[tuple, object] = {}


def one_model(build: Callable) -> Callable:
    """Remember what ``build`` makes, until another module of the package makes its own.

    Python workers serve one stage after the other, so each would otherwise end up
    with the tables of all operators.
    """

    @wraps(build)
    def get(*inputs):
        key = (build.__module__, build.__name__, inputs)
        if key not in _MODELS:
            for other in [k for k in _MODELS if k[0] != build.__module__ or k[1] == build.__name__]:
                del _MODELS[other]
            _MODELS[key] = build(*inputs)
        return _MODELS[key]

    return get
