"""Column expressions for the posting JSON codec.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and need no Python worker.

Decoding follows one rule for topic messages and feed elements alike:

* ``empty``: the payload is null, zero bytes, or only JSON white space;
* ``malformed``: not valid UTF-8, or not one complete JSON object at the start
  (single-quoted names and strings are allowed, trailing text is ignored);
* ``unknown_field``: a name other than the six posting fields (case matters);
* ``nested_value``: some value is an object or an array.

Otherwise each field is the string value, or the JSON text of a number or
boolean; a missing name or JSON null gives null; a repeated name keeps its
last value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstream.schemas import DOC_ID_FIELDS, POSTING_FIELDS

# Parser options for payloads: JSON as a strict parser reads it, plus quotes.
LENIENT_QUOTES = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}

# Parser options for feed files and raw events: double-quoted JSON only.
DOUBLE_QUOTES_ONLY = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Options for writing JSON with nulls written out.
KEEP_NULLS = {"ignoreNullFields": "false"}

_BLANK = r"^[ \t\r\n]*$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_json(*cols: str | Column, names: tuple[str, ...] | None = None) -> Column:
    """Compact JSON object of the given columns, in order, nulls written as null.

    Non-ASCII text is written as itself; quote, backslash and control
    characters are escaped.
    """
    cs = [_c(c) for c in cols]
    if names is not None:
        cs = [c.alias(n) for c, n in zip(cs, names)]
    return F.to_json(F.struct(*cs), KEEP_NULLS)


def encode_posting(prefix: str = "") -> Column:
    """The JSON message text of a posting held in the six posting columns."""
    return compact_json(*[F.col(prefix + f) for f in POSTING_FIELDS], names=POSTING_FIELDS)


def sha256_of_json(cols: tuple[str, ...], prefix: str = "") -> Column:
    """Lower-case hex SHA-256 of the compact JSON object of ``cols``."""
    return F.sha2(compact_json(*[F.col(prefix + c) for c in cols], names=cols), 256)


def doc_id(prefix: str = "") -> Column:
    """Search document id: hash of company name, link, title and location."""
    return sha256_of_json(DOC_ID_FIELDS, prefix)


def is_blank(value: Column) -> Column:
    """True for a null, zero-length or white-space-only payload."""
    return value.isNull() | value.cast("string").rlike(_BLANK)


def is_utf8(value: Column) -> Column:
    return F.is_valid_utf8(value.cast("string"))


def _entries_last(entries: Column, name: str) -> Column:
    """Value of the last entry named ``name`` in an array of (key, value)."""
    hits = F.filter(entries, lambda e: e["key"] == F.lit(name))
    return F.try_element_at(hits, F.lit(-1))["value"]


#: Optional text without numbers outside strings, then a number up to its comma or bracket.
_NUMBER = (
    r"""\G((?:[^"'0-9-]++|"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')*+)"""
    r"""(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"""
)


def quoted_numbers(text: Column) -> Column:
    """JSON text with its numbers put in quotes, so that a parser keeps them as written.

    Only text that may hold a number outside a string is rewritten.
    """
    return F.when(text.rlike(r"[:,\[]\s*-?[0-9]"), F.regexp_replace(text, _NUMBER, '$1"$2"')).otherwise(text)


def parse_fields(text: Column) -> Column:
    """The names and values of a payload's JSON object, numbers as written; null if it is none."""
    return F.from_json(quoted_numbers(text), "map<string,string>", LENIENT_QUOTES)


def typed_if_needed(text: Column, parsed: Column) -> Column:
    """A typed parse for objects in which some value starts with a bracket; else null."""
    bracket = F.exists(F.map_values(parsed), lambda v: v.startswith("{") | v.startswith("["))
    return F.when(bracket, F.struct(F.from_json(text, "map<string,variant>", LENIENT_QUOTES).alias("v")))


def object_reason(parsed: Column, typed: Column) -> Column:
    """Why an object is no posting, or null, from the results of the two parses."""
    nested = F.exists(
        F.map_values(typed["v"]),
        lambda v: F.schema_of_variant(v).startswith("OBJECT") | F.schema_of_variant(v).startswith("ARRAY"),
    )
    return (
        F.when(parsed.isNull(), F.lit("malformed"))
        .when(F.exists(F.map_keys(parsed), lambda k: ~k.isin(*POSTING_FIELDS)), F.lit("unknown_field"))
        .when(typed.isNotNull() & (typed["v"].isNull() | nested), F.lit("nested_value"))
    )


def text_classifier(text_col: str, reason_col: str = "reason", value_col: str | None = None) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``reason`` and the six posting fields to a DataFrame
    for JSON text in ``text_col`` (and, when ``value_col`` is given, the blank and
    UTF-8 checks on that binary payload).

    Staged as separate projections, so that each payload is parsed once as a
    string map; a second, typed parse runs only for payloads holding a value
    that starts with a bracket. (One big expression would repeat the parse in
    every branch and lambda that uses it.) The expressions are built once, so that
    a stream of many small batches does not build them for each.
    """
    t, m = F.col(text_col), F.col("_m")
    parsed, typed = parse_fields(t), typed_if_needed(t, m)
    inner = object_reason(m, F.col("_typed"))
    if value_col is not None:
        v = F.col(value_col)
        reason = F.when(is_blank(v), F.lit("empty")).when(~is_utf8(v), F.lit("malformed")).otherwise(inner)
    else:
        reason = inner
    entries = F.map_entries(m)
    fields = [F.when(F.col(reason_col).isNull(), _entries_last(F.col("_e"), f)).alias(f) for f in POSTING_FIELDS]

    def classify(df: DataFrame) -> DataFrame:
        staged = df.withColumn("_m", parsed).withColumn("_typed", typed)
        staged = staged.withColumns({reason_col: reason, "_e": entries})
        out_cols = [c for c in df.columns if c not in POSTING_FIELDS and c != reason_col]
        return staged.select(*out_cols, reason_col, *fields)

    return classify


def classify_text_column(df: DataFrame, text_col: str, reason_col: str = "reason", value_col: str | None = None) -> DataFrame:
    """``df`` with the columns that ``text_classifier`` adds."""
    return text_classifier(text_col, reason_col, value_col)(df)


END_MARK = "_jobstream_end_"


def followed_object(text: Column) -> Column:
    """``text`` parsed as the object before an end marker, in one array.

    ``only_value`` gives the object if nothing else stands in the text.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":"1"}}]'))
    return F.from_json(wrapped, "array<map<string,string>>", DOUBLE_QUOTES_ONLY)


def followed_array(text: Column) -> Column:
    """Like ``followed_object``, for text that is an array; its elements become text."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',["{END_MARK}"]]'))
    return F.from_json(wrapped, "array<array<string>>", DOUBLE_QUOTES_ONLY)


def only_value(parsed: Column, marked: Column) -> Column:
    """The first of exactly two parsed values, if ``marked`` says that the second is the marker."""
    return F.when((F.size(parsed) == 2) & marked, parsed[0])
