"""Proving links between shingle sets, and finding the last ones without comparing all pairs of a large group.

A node is one distinct shingle set, however many documents have it. Operators that look for similar texts name their
nodes and candidate pairs; these helpers fetch the full sets, compare them, and search among nodes still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civix.llm.shared import HEAVY_SHARE, match, store
from civix.llm.shingles import shingle_set


def text_key(text: Column) -> Column:
    """Names a text, so that one row holding it can be found again."""
    return F.xxhash64(text)


def shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(node, shingles) with the sorted hashes as bytes, stored. ``nodes`` has node and source, a doc_id and text key.

    A document without an id can be a source as well.
    """
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                found = [shingle_set(t.as_py(), width).tobytes() for t in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array(found, pa.binary())], names=["node", "shingles"])

    wanted = nodes.select("node", F.col("source.doc_id").alias("of"), F.col("source.text_key").alias("text_key"))
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text").join(wanted, "text_key").where(F.col("doc_id").eqNullSafe(F.col("of")))
    return store(rows.select("node", "text").mapInArrow(shingle, "node long, shingles binary").dropDuplicates(["node"]), "shingle-sets")


def with_values(pairs: DataFrame, table: DataFrame, side: str, value: str) -> DataFrame:
    """Add ``of_<side>``, the ``value`` that ``table`` holds for node ``side`` of the stored ``pairs``.

    A node in a large share of the pairs is sent to all tasks; there are at most ``HEAVY_SHARE`` such nodes.
    """
    values = table.select(F.col("node").alias(side), F.col(value).alias(f"of_{side}"))
    total = pairs.count()
    heavy = store(pairs.groupBy(side).count().where((F.col("count") * HEAVY_SHARE >= total) & (F.col("count") > HEAVY_SHARE)).select(side), "hubs")
    if not heavy.limit(1).count():
        return pairs.join(values, side)
    hubs = F.broadcast(values.join(F.broadcast(heavy), side, "left_semi"))
    return pairs.join(hubs, side).unionByName(pairs.join(F.broadcast(heavy), side, "left_anti").join(values, side))


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the stored ``pairs`` (a, b) whose full sets have a Jaccard similarity of at least ``percent`` hundredths."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                overlap = int((y[at] == x).sum())
                keep.append(100 * overlap >= percent * (len(x) + len(y) - overlap))
            yield pa.record_batch(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = with_values(store(with_values(pairs.select("a", "b"), sets, "a", "shingles"), "half-pairs"), sets, "b", "shingles")
    return both.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def pairs_apart(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes in different ``components`` (node, component), with every pair that is similar enough.

    Shingles that only one component has come first in the order of each set, then those that few nodes have. Similar
    sets share one of each other's first few in any such order, and with this one hardly any others do. Within a
    shingle, only nodes outside its largest component are joined with the rest, so a large group costs no squares.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(s.as_buffer(), np.int64) for s in batch.column(2)]
            yield pa.record_batch([*batch.columns[:2], pa.array(found, pa.list_(pa.int64()))], names=["node", "component", "shingles"])

    rows = (components.join(sets, "node").select("node", "component", "shingles").mapInArrow(unpack, "node long, component long, shingles array<long>")
            .select("node", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    rows = store(rows, "open-shingles")
    common = store(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("seen"), F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low < high").select("shingle", "seen"), "common-shingles")
    first = F.slice(F.array_sort(F.collect_list(F.struct("seen", "shingle"))), 1, F.greatest(F.lit(0), F.first("room")))
    # So many places of a set come before the point from which on too few shingles are left for the least overlap.
    prefix = F.col("n") - F.ceil(F.lit(percent) * F.col("n") / 100) + 1
    ordered = (match(rows, common, ["shingle"], "inner", "seen", rows.count())
               .withColumn("room", prefix).groupBy("node", "component", "n")
               .agg(F.count(F.lit(1)).alias("shared"), first.alias("first")))
    at = F.col("n") - F.col("shared") + F.col("i")
    heads = store(ordered.select("node", "component", "n", "shared", F.posexplode("first").alias("i", "s"))
                  .select("node", "component", "n", at.alias("at"), F.col("s.shingle").alias("shingle")).where(F.col("at") < prefix), "heads")
    largest = (heads.groupBy("shingle", "component").count().groupBy("shingle")
               .agg(F.max_by("component", F.struct("count", "component")).alias("major"), F.count(F.lit(1)).alias("parts")).where("parts > 1"))
    minor = (heads.join(largest.select("shingle", "major"), "shingle").where("component != major")
             .select("shingle", "major", F.col("node").alias("other"), F.col("component").alias("theirs"), F.col("n").alias("m"), F.col("at").alias("place")))
    need = F.ceil(percent * (F.col("n") + F.col("m")) / F.lit(100 + percent))
    near = ((F.col("component") != F.col("theirs")) & (100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
            & (F.least(F.col("n") - F.col("at"), F.col("m") - F.col("place")) >= need))
    once = (F.col("component") == F.col("major")) | (F.col("node") < F.col("other"))
    return heads.join(minor, "shingle").where(near & once).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
