"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder of tables) and works on all documents that the one before it kept. All but the
last return the columns of documents. Decisions hold for rows, not for ids: documents without an id, and different
texts under one id, are kept or dropped each by its own text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civix.llm.decontaminate import benchmark_matches, words
from civix.llm.exact_dedup import exact_duplicates
from civix.llm.jobs import byte_lengths
from civix.llm.near_duplicates import near_duplicates
from civix.llm.packing import pack_documents
from civix.llm.quality import GOOD, score_quality, train_quality_model
from civix.llm.shared import broadcast_if_small, held_out, match, scratch_tables, store

#: Ids made for rows without one of their own start here.
MADE_IDS = 1 << 62

#: Fewest words of a benchmark item that the benchmark stage looks for.
ITEM_WORDS = 5


def _rows(docs: DataFrame) -> DataFrame:
    """(doc_id, text, named, row): each document as ``row``, under an id that no row with another text has.

    A doc_id that is null or repeated (``named`` is false) gives way to a number made from it and the text, above all
    usual ids, so that a document with an id of its own is the one that stays of a group.
    """
    ids = docs.select("doc_id").where("doc_id is not null")
    repeated = store(ids.groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "repeated", lasting=True)
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    rows = match(rows, repeated, ["doc_id"], "left", "copies", docs.count())
    named = F.col("doc_id").isNotNull() & F.col("copies").isNull()
    made = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(MADE_IDS)
    return rows.select(F.when(named, F.col("doc_id")).otherwise(made).alias("doc_id"), "text", named.alias("named"), "row")


def _keep(rows: DataFrame, decide: Callable[[DataFrame], DataFrame], keep: Column) -> DataFrame:
    with scratch_tables(rows.sparkSession):
        gone = store(decide(rows.select("doc_id", "text")).where(~keep).select("doc_id").distinct(), "rejected", lasting=True)
    return rows.join(broadcast_if_small(gone), "doc_id", "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly good, as learnt from the labelled documents."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    labelled = docs.select("doc_id", "text").where(~held_out(F.col("doc_id"))).join(labels, "doc_id")
    return score_quality(docs, train_quality_model(labelled)).where(F.col("quality_score") >= GOOD).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts, and one row of a document that is repeated as it is."""
    kept = _keep(_rows(docs), exact_duplicates, F.col("kept"))
    once = kept.where(~F.col("named")).dropDuplicates(["doc_id"])
    return kept.where("named").unionByName(once).select("row.*")


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, Jaccard similarity of at least 0.8."""
    return _keep(_rows(docs), lambda d: near_duplicates(d, width=5, percent=80), F.col("doc_id") == F.col("component_id")).select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item, not even with a few words changed.

    Items of fewer than ``ITEM_WORDS`` words are left out: such phrases stand in ordinary texts too.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(F.size(words(F.col("text"))) >= ITEM_WORDS)
    return _keep(_rows(docs), lambda d: benchmark_matches(d, benchmark, near=True), ~F.col("contaminated")).select("row.*")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents, packed into sequences for a byte-level model."""
    return pack_documents(byte_lengths(docs))


STAGES = [
    ("quality", good_quality),
    ("exact copies", distinct_texts),
    ("near duplicates", distinct_content),
    ("benchmark passages", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the shared checkpoint folder and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
