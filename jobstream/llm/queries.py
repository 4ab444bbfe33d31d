"""The operators applied to a folder of tables, one function per job.

The byte-pair vocabulary is read from the folder that the environment variable
TOKENIZER_DIR names, unless a caller gives another file.
"""

from __future__ import annotations

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstream.llm import alignment, byte_bpe
from jobstream.llm.bpe import encoding_digests
from jobstream.llm.common import learnable, saved, table
from jobstream.llm.embeddings import near_vectors
from jobstream.llm.language_id import identify_language, language_samples
from jobstream.llm.line_dedup import deduplicate_lines
from jobstream.llm.merkle import merkle_manifest, record_digest
from jobstream.llm.near_duplicates import near_duplicates
from jobstream.llm.order_minhash import fingerprint_edits
from jobstream.llm.packing import pack_documents
from jobstream.llm.toxicity import learn_lexicon, score_toxicity
from jobstream.llm.url_filter import judge_urls
from jobstream.llm.warc import archive_round_trip

VOCABULARY, BYTE_RANKS, BYTE_VOCABULARY, PIECE_MODEL = "word_bpe_49k.json", "byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Host, path and verdict of the URL rules in force.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def vocabulary(path: str | None = None) -> str:
    """Content of a tokenizer's JSON file, read once and sent to the tasks."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY)).read_text(encoding="utf-8")


def tokenizer_file(name: str) -> bytes:
    """Content of a file in the folder of tokenizers."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    open_rows = learnable(F.col("doc_id"), 5, 0)
    lexicon = learn_lexicon(documents, table(spark, tables_dir, "labels").where(open_rows))
    scored = score_toxicity(documents, lexicon)
    return scored.select("doc_id", (~open_rows).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of every document and an edited copy of it."""
    return fingerprint_edits(table(spark, tables_dir, "documents"))


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return deduplicate_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def warc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives hold for each page, after writing and reading them."""
    records = archive_round_trip(table(spark, tables_dir, "pages"))
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors, one row per vector."""
    return near_vectors(table(spark, tables_dir, "embeddings"))


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encoding_digests(table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary()).drop("text")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, one row per document."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), vocabulary())


def judge_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    open_rows = learnable(F.col("doc_id"), 4, 2)
    found = identify_language(documents.select("doc_id", "text"), language_samples(documents.where(open_rows)))
    return found.select("doc_id", (~open_rows).alias("held_out"), "lang_pred", "score")


def encode_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes decoded from them."""
    return byte_bpe.encoding_digests(table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_file(BYTE_RANKS)).drop("text")


def align_tokenizers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are."""
    files = tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_MODEL)
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = saved(alignment.align_texts(documents, *files, digests=True).drop("text"), "aligned")
    rated = alignment.rate_links(aligned, alignment.count_links(aligned, *files))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' Merkle manifest, and whether it tells which texts have lost their capitals.

    The capitals of every third document, by the CRC-32 of its id, are made small
    to see that the root no longer fits.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    small = F.translate("text", ascii_uppercase, ascii_lowercase)
    digest = lambda text: record_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    records = table(spark, tables_dir, "documents").select("doc_id", "lang", digest(F.col("text")).alias("leaf"), digest(F.when(changed, small).otherwise(F.col("text"))).alias("found"))
    folded = merkle_manifest(records, F.col("lang"), ["doc_id"], "leaf", "found", digests=True)
    return folded.select("doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
