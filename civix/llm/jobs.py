"""Ready-to-run corpus jobs: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civix.functions.session import work_dir
from civix.llm.decontaminate import benchmark_matches
from civix.llm.exact_dedup import exact_duplicates
from civix.llm.language import identify_language, train_language_model
from civix.llm.minhash import minhash_duplicates
from civix.llm.near_duplicates import near_duplicates
from civix.llm.packing import pack_documents
from civix.llm.quality import GOOD, score_quality, train_quality_model
from civix.llm.resampling import resample
from civix.llm.shared import held_out
from civix.llm.token_files import read_token_index, token_checksums, write_token_files
from civix.llm.url_filter import judge_urls
from civix.llm.warc import assemble_captures, write_captures

#: Sites whose verdict is settled, as (host, path, verdict).
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a known one."""
    docs = _table(spark, sf_dir, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = identify_language(docs, model)
    return found.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which page addresses to crawl: by site rules, and by what is learnt from them for all other sites."""
    return judge_urls(_table(spark, sf_dir, "pages").select("page_id", "url"), SITE_RULES).drop("url")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_duplicates(_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items."""
    return benchmark_matches(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), window=10)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, links followed transitively."""
    return near_duplicates(_table(spark, sf_dir, "documents"), width=4, percent=85)


def minhash_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles, and the document of each that is kept."""
    return minhash_duplicates(_table(spark, sf_dir, "documents"), width=4, percent=80)


def byte_lengths(docs: DataFrame) -> DataFrame:
    """(doc_id, length) in tokens of a byte-level model: the UTF-8 bytes of a text and one end token."""
    return docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("length"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences for a byte-level model, filled with all documents."""
    return pack_documents(byte_lengths(_table(spark, sf_dir, "documents")))


def resembling_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twentieth of all documents that resembles the benchmark's texts most, drawn by importance."""
    return resample(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC files and report what the archives hold of each."""
    archive = work_dir(spark, "warc")
    write_captures(_table(spark, sf_dir, "pages"), archive, captured_at="2024-01-01T00:00:00Z")
    captures = assemble_captures(spark, archive, with_payload=False)
    return captures.select("page_id", "response.payload_bytes", "response.payload_digest", "response.record_type",
                           F.col("metadata.fields")["refers-to-page"].cast("long").alias("refers_to"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labelled = docs.where(~held_out(F.col("doc_id"))).join(_table(spark, sf_dir, "labels"), "doc_id")
    scored = score_quality(docs, train_quality_model(labelled))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))


def token_files(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids and report each one's place and checksum from the files.

    ``tokenizer_dir`` holds word_bpe_49k.json and defaults to the environment variable TOKENIZER_DIR.
    """
    target = work_dir(spark, "tokens")
    write_token_files(_table(spark, sf_dir, "documents"), target, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return token_checksums(read_token_index(spark, target))
