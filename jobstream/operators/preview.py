"""Previews of a batch: the first titles, and the first posting per partition.

Showing a preview never consumes a row: previews are computed beside the
sinks from the same batch, not taken out of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_preview(
    rows: DataFrame, order: Sequence[str] = ("partition", "offset"), n: int = 10, cols: Sequence[str] = ("job",)
) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy(...).limit(n)`` plans as a top-k that keeps ``n`` rows per task,
    so only ``n`` rows per task ever leave the executors.
    """
    top = rows.select(*order, *cols).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *order, *cols)


def group_preview(
    rows: DataFrame, per: Sequence[str], order: Sequence[str], n: int = 1, cols: Sequence[str] = ()
) -> DataFrame:
    """The first ``n`` rows of each group of ``per`` by ``order``, ranked.

    A ``row_number() <= n`` filter is planned with a group limit before the
    shuffle, so each task sends at most ``n`` rows per group however large
    the group is.
    """
    w = Window.partitionBy(*per).orderBy(*order)
    ranked = rows.select(*per, *order, *cols).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n)
