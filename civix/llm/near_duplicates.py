"""Near-duplicate groups by the exact Jaccard similarity of word shingles.

Documents by shingles is a sparse 0/1 matrix, and its product with itself holds the overlaps of all pairs. The product
is taken block by block and only where it can matter:

1. Rare columns first. With the shingles of every document in one order, rare ones first, two documents that are similar
   enough share one of each other's first few (the prefix), whose number follows from the set's size. Only prefixes are
   joined, and pairs whose sizes and places leave no room for the overlap they need are discarded.
2. The overlaps of the remaining pairs are counted over all columns.

A large group of copies would still give the square of its size in pairs. So each document is first compared with a few
pivots per shared shingle, and only pairs that are not yet in one component go on; a small sketch of each set tells most
of those apart that differ in too many shingles. No link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civix.llm.set_links import linked, shingle_sets, text_key
from civix.llm.shared import HEAVY_SHARE, broadcast_if_small, match, store
from civix.llm.shingles import shingle_set

#: Counters of the shingle frequency sketch, as a power of two, and counters in one row of it.
SKETCH_BITS, SKETCH_ROW = 20, 1 << 14

#: Longs in the sketch that bounds how many shingles two sets differ in.
SKETCH_LONGS = 8

#: Pivots per shingle and size class that every document is compared with first.
PIVOTS = 12


def _sketch(texts: DataFrame, width: int) -> np.ndarray:
    """Shingle counts over all documents by the leading bits of the hash: a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                sets = [shingle_set(t.as_py(), width) for t in batch.column(0).slice(at, 500)]
                counts += np.bincount((np.concatenate(sets) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(counts))
        rows = counts.reshape(-1, SKETCH_ROW)
        yield pa.record_batch([pa.array(range(len(rows))), pa.array([r.tobytes() for r in rows])], names=["row", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in rows["counts"])
        return pa.table({"row": rows["row"][:1], "counts": [total.tobytes()]})

    schema = "row long, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).groupBy("row").applyInArrow(add, schema).collect()
    sketch = np.zeros((1 << SKETCH_BITS) // SKETCH_ROW * SKETCH_ROW, np.int64).reshape(-1, SKETCH_ROW)
    for r in rows:
        sketch[r.row] = np.frombuffer(r.counts, np.int64)
    return np.minimum(sketch.ravel(), np.iinfo(np.int32).max).astype(np.int32)


def odd_sketch(found: np.ndarray) -> np.ndarray:
    """One bit for each of a few hundred hash classes: whether the set holds an odd number of its shingles.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    bits = np.bincount((found % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, text_key, set_key, n_shingles, prefix, sketch): a digest of each document's set, its rarest shingles and its odd sketch."""
    frequency = docs.sparkSession.sparkContext.broadcast(_sketch(docs, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                keys, sizes, prefixes, sketches = [], [], [], []
                for text in part.column(2):
                    found = shingle_set(text.as_py(), width)
                    least = -(-percent * len(found) // 100)  # a similar set shares at least so many
                    rare_first = np.lexsort((found, frequency.value[(found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]))
                    keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                    sizes.append(len(found))
                    prefixes.append(found[rare_first[:len(found) - least + 1]].view(np.int64))
                    sketches.append(odd_sketch(found))
                lists = [pa.array(x, pa.list_(pa.int64())) for x in (prefixes, sketches)]
                yield pa.record_batch([*part.columns[:2], pa.array(keys), pa.array(sizes), *lists],
                                      names=["doc_id", "text_key", "set_key", "n_shingles", "prefix", "sketch"])

    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text").mapInArrow(sign, "doc_id long, text_key long, set_key binary, n_shingles long, prefix array<long>, sketch array<long>")


def _candidates(rows: DataFrame, percent: int, pivots: bool) -> DataFrame:
    """Pairs (a, b) of nodes in different components that share prefix shingles and may be similar enough.

    ``rows`` is the incidence matrix of prefixes. With ``pivots``, each node meets only a few others per shingle: the one
    that shares its shingles with most nodes, as the original of many copies does, and some at random. Without, at least
    one of each pair lies outside the shingle's largest component.
    """
    other = rows.select("shingle", F.col("node").alias("other"), F.col("n").alias("m"), F.col("at").alias("place"), F.col("component").alias("theirs"),
                        F.col("met") if pivots else F.col("sketch").alias("their_sketch"))
    if pivots:
        size_class = F.floor(F.log("m") / -np.log(percent / 100))
        pivot = F.struct("other", "m", "place", "theirs")
        chosen = [F.max_by(pivot, F.struct("met", "other")), *(F.min_by(pivot, F.xxhash64("other", F.lit(i))) for i in range(PIVOTS - 1))]
        other = (other.groupBy("shingle", size_class.alias("class")).agg(F.array_distinct(F.array(*chosen)).alias("p"))
                 .select("shingle", F.inline("p")))
        apart = F.col("component") != F.col("theirs")
    else:
        largest = (rows.groupBy("shingle", "component").count().groupBy("shingle")
                   .agg(F.max_by("component", F.struct("count", "component")).alias("major")))
        other = other.join(largest, "shingle").where("theirs != major")
        apart = (F.col("component") != F.col("theirs")) & ((F.col("component") == F.col("major")) | (F.col("component") < F.col("theirs")))
    near = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    # The overlap that a similar pair of such sizes needs must fit behind its first common shingle.
    need = F.ceil(percent * (F.col("n") + F.col("m")) / F.lit(100 + percent))
    near &= F.least(F.col("n") - F.col("at"), F.col("m") - F.col("place")) >= need
    if not pivots:
        differing = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("their_sketch")[i])) for i in range(SKETCH_LONGS)), F.lit(0))
        near &= differing <= F.col("n") + F.col("m") - 2 * need
    return rows.join(other, "shingle").where(apart & near).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _similar(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Of the stored ``pairs`` (a, b), those whose full sets overlap enough. ``nodes`` names each set's node and a source."""
    wanted = store(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "wanted")
    return linked(pairs, shingle_sets(docs, nodes.join(broadcast_if_small(wanted), "node", "left_semi"), width), percent)


def components(edges: DataFrame) -> DataFrame:
    """(node, component): each node of the stored ``edges`` (a, b) with its component's smallest node.

    Labels spread to neighbours and then jump to their label's label, so long chains need few rounds.
    """
    both = store(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), "edges")
    labels = store(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        offers = (both.join(broadcast_if_small(labels), F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                  .agg(F.min("component").alias("offer")))
        better = labels.join(offers, "node").select("node", "component", F.least("component", "offer").alias("best"))
        ahead = better.select(F.col("node").alias("best"), F.col("best").alias("jump"))
        moved = store(better.join(ahead, "best").select("node", F.least("best", "jump").alias("next"), "component"), "labels")
        labels = moved.select("node", F.col("next").alias("component"))
        if not moved.where("next != component").limit(1).count():
            return labels


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents link when the Jaccard similarity of their sets of ``width``-word shingles is at least ``percent``
    hundredths; component_id is the smallest doc_id reachable by links, the document's own included. Null and empty
    texts have no shingles and link with nothing. A null doc_id names no component unless it stands alone. Rows
    repeated under one doc_id are grouped by their own texts. Other columns are ignored.
    """
    signed = store(_signatures(docs, width, percent), "signatures")
    # Documents with one and the same set are one node, however many there are.
    nodes = store(signed.where("n_shingles > 0").groupBy("set_key")
                  .agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_key")).alias("source"), F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"), F.first("sketch").alias("sketch"), F.count(F.lit(1)).alias("copies"))
                  .withColumn("node", F.monotonically_increasing_id()), "sets")
    incidence = nodes.select("node", "n", F.posexplode("prefix").alias("at", "shingle"))
    shared = incidence.groupBy("shingle").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    rows = store(incidence.join(shared, "shingle"), "incidence")
    rows = store(rows.join(rows.groupBy("node").agg(F.sum("copies").alias("met")), "node"), "incidence")

    sets = nodes.select("node", "source")
    pairs = store(_candidates(rows.withColumn("component", F.col("node")), percent, pivots=True), "pairs")
    links = _similar(pairs, sets, docs, width, percent)
    labels = components(store(links, "links")).withColumn("rows", F.lit(1))
    rows = match(rows, labels, ["node"], "left", "rows", HEAVY_SHARE + 1).withColumn("component", F.coalesce("component", "node"))
    apart = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rows = store(rows.join(apart.select("shingle"), "shingle", "left_semi").join(broadcast_if_small(nodes.select("node", "sketch")), "node"), "open")
    left = store(_candidates(rows, percent, pivots=False).join(pairs, ["a", "b"], "left_anti"), "pairs")
    if left.limit(1).count():
        more = _similar(left, sets, docs, width, percent)
        known = labels.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        labels = components(store(more.unionByName(known), "links"))
    named = nodes.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = store(named.join(smallest, "component").select("set_key", "component_id", "copies"), "groups")
    total = signed.count()
    return (match(signed.select("doc_id", "n_shingles", "set_key"), groups, ["set_key"], "left", "copies", total)
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
