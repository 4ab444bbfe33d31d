"""A training corpus from raw documents, in five stages.

Toxic documents and those without a language go, repeated lines are cut out,
one document of each group of near duplicates stays, and what is left is packed
into training sequences. Each stage takes (spark, docs, sf_dir) and works on all
rows that the one before it kept; ``sf_dir`` is the folder of tables that models
are fitted on.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstream.llm.common import free_name, saved, table
from jobstream.llm.language_id import UNKNOWN, identify_language, language_samples
from jobstream.llm.line_dedup import deduplicate_lines
from jobstream.llm.near_duplicates import near_duplicates
from jobstream.llm.packing import pack_documents
from jobstream.llm.queries import vocabulary
from jobstream.llm.toxicity import learn_lexicon, score_toxicity


def filtered(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], added: Sequence[str], keep: str) -> DataFrame:
    """Rows that ``keep`` holds for once ``judge`` has added its columns; own columns of these names stay as they are."""
    aside = {c: free_name([*docs.columns, *added], f"own_{c}") for c in docs.columns if c.lower() in added}
    judged = judge(docs.withColumnsRenamed(aside)).where(keep)
    return judged.select(*(F.col(aside.get(c, c)).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.5."""
    lexicon = learn_lexicon(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "labels"))
    return filtered(docs, lambda d: score_toxicity(d, lexicon), ["toxicity"], "toxicity < 0.5")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language; those without any letter go."""
    samples = language_samples(table(spark, sf_dir, "documents").select("doc_id", "text", "lang"))
    return filtered(docs, lambda d: identify_language(d, samples), ["lang_pred", "score"], f"lang_pred <> '{UNKNOWN}'") if samples else docs


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones.

    ``n_chars`` follows the text. A document of which nothing is left goes.
    """
    kind = docs.schema["n_chars"].dataType

    def cut(rows: DataFrame) -> DataFrame:
        changed = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        return deduplicate_lines(rows).withColumn("n_chars", changed.cast(kind))

    return filtered(docs, cut, ["removed_lines"], "removed_lines = 0 or trim(text) <> ''")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest doc_id."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
