"""Decoding message payloads into postings, with a rejects table.

An undecodable payload is never dropped or turned into a null posting: every
message is classified once and routed either to the accepted postings or to
the rejects table with the first reason that applies (``empty``, ``malformed``, ``unknown_field``,
``nested_value``). The classification is a projection, so it adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstream.functions.json_codec import text_classifier
from jobstream.schemas import POSTING_FIELDS

REASON = "reason"


def message_classifier(value_col: str = "value") -> Callable[[DataFrame], DataFrame]:
    """``classify_messages`` for many batches, with expressions that are built once."""
    text, classify = F.col(value_col).cast("string"), text_classifier("_text", REASON, value_col=value_col)
    return lambda messages: classify(messages.withColumn("_text", text)).drop("_text")


def classify_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``reason`` (null when accepted) and the six posting fields."""
    return message_classifier(value_col)(messages)


def rows_where(df: DataFrame, condition) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, evaluated after ``df``.

    A plain ``filter`` on a computed column is pushed below the projection
    that computes it, which copies the whole computation (here: the JSON
    parse) into the filter and runs it twice. Keeping rows through a
    generator is a barrier to that pushdown, so the payload is parsed once.
    """
    keep = F.explode(F.when(condition, F.array(F.lit(True)))).alias("_keep")
    return df.select("*", keep).drop("_keep")


def split_rejects(messages: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) for a message DataFrame; accepted rows carry the
    six posting fields, rejected rows the input columns plus ``reason``."""
    classified = classify_messages(messages, value_col)
    accepted = rows_where(classified, F.col(REASON).isNull()).drop(REASON)
    rejected = rows_where(classified, F.col(REASON).isNotNull()).select(*messages.columns, REASON)
    return accepted, rejected


def decode_postings(messages: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Accepted messages as postings: ``keep`` envelope columns plus the six fields."""
    accepted, _ = split_rejects(messages)
    return accepted.select(*keep, *POSTING_FIELDS)


def reject_malformed(messages: DataFrame, keep: Sequence[str] = ("partition", "offset", "key", "value")) -> DataFrame:
    """Messages that cannot be decoded, with ``keep`` columns and the reason."""
    _, rejected = split_rejects(messages)
    return rejected.select(*keep, REASON)
