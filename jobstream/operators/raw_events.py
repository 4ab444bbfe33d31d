"""Schemaless raw events: a message's text with its top-level JSON fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstream.functions.json_codec import END_MARK, followed_object, only_value, quoted_numbers

PARSE_FAILURE_TAG = "_jsonparsefailure"


def expand_json_field(df: DataFrame, source: str = "message", keep: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``fields`` (map of the top-level names of ``source``) and ``tags``.

    A null or blank ``source`` gives null fields and no tag; text that is not
    exactly one double-quoted JSON object gives null fields and the tag
    ``_jsonparsefailure``. An absent ``source`` column is a no-op.
    """
    if source not in df.columns:
        return df.select(*keep, F.lit(None).cast("map<string,string>").alias("fields"),
                         F.array().cast("array<string>").alias("tags"))
    text = F.col(source)
    # Staged so the text is parsed once: parse, check the end marker, then
    # keep the last value of each repeated name. Numbers are quoted first to keep
    # their text; nested values, in which that would show, come from a plain parse.
    staged = df.withColumn("_blank", text.isNull() | text.rlike(r"^[ \t\r\n]*$")).withColumn(
        "_w", followed_object(quoted_numbers(text))
    )
    staged = staged.withColumn("_p", F.map_entries(only_value(F.col("_w"), F.col("_w")[1][END_MARK] == "1")))
    bracket = F.exists("_p", lambda e: e["value"].startswith("{") | e["value"].startswith("["))
    staged = staged.withColumn("_plain", F.when(bracket, F.map_entries(followed_object(text)[0])))
    staged = staged.withColumn("_e", F.coalesce(F.expr(
        "transform(_p, (e, i) -> if(e.value like '{%' or e.value like '[%', _plain[i], e))"), F.col("_p")))
    entries = F.col("_e")
    last_only = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda o: o["key"] == e["key"]),
    )
    staged = staged.withColumn("_f", F.when(F.col("_p").isNotNull(), F.map_from_entries(last_only)))
    fields, blank = F.col("_f"), F.col("_blank")
    return staged.select(
        *keep,
        F.when(~blank, fields).alias("fields"),
        F.when(blank | fields.isNotNull(), F.array().cast("array<string>"))
        .otherwise(F.array(F.lit(PARSE_FAILURE_TAG)))
        .alias("tags"),
    )


def message_text(value_col: str = "value"):
    """A binary payload as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(value_col).cast("string"))
