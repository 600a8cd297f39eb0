"""Near-duplicate groups by MinHash bands and sequential Bayesian verification.

Every distinct shingle set gets two independent series of minimum hashes. The first is cut into bands, and sets that
agree on a whole band are candidates. The second decides about candidates batch by batch: after each batch, a pair is
dropped as soon as its posterior probability of being similar enough falls below a chosen miss probability. The full
sets of the survivors are compared exactly, so no false link is reported.

A band's bucket can hold a large group of copies. Its members are compared with one hub, the set that meets most others,
instead of with each other. Only buckets whose members are then still apart are searched further, by their rarest
shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civix.llm.near_duplicates import components
from civix.llm.set_links import linked, pairs_apart, shingle_sets, text_key, with_values
from civix.llm.shared import match, store
from civix.llm.shingles import shingle_set

#: Bands and hashes in each: a pair at a similarity of 0.8 shares no band once in 20 million times.
BANDS, BAND_ROWS = 32, 4

#: Hashes that verify a candidate, and how many are compared before each decision.
CHECKS, BATCH = 128, 32

#: A candidate is dropped when it is similar enough with less than this probability.
MISS = 1e-6

_SEEDS = np.random.default_rng(20_231).integers(0, 2 ** 32, (2, BANDS * BAND_ROWS + CHECKS), np.uint32)


def minimum_hashes(found: np.ndarray) -> np.ndarray:
    """For each of the hash functions, the smallest hash of a set; two sets agree on each as often as they are similar."""
    low = np.full(_SEEDS.shape[1], 2 ** 32 - 1, np.uint32)
    values = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 2048):
        low = np.minimum(low, ((values[at:at + 2048, None] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint32(1))).min(axis=0))
    return low


def least_matches(percent: int, miss: float = MISS) -> list[int]:
    """After each batch, the fewest matching hashes with which a pair goes on.

    With all similarities equally likely before, the similarity is at least s after m of n matches with the probability
    that n + 1 draws with chance s succeed at most m times.
    """
    out, s = [], percent / 100
    for n in range(BATCH, CHECKS + 1, BATCH):
        total = 0.0
        for m in range(n + 1):
            total += math.comb(n + 1, m) * s ** m * (1 - s) ** (n + 1 - m)
            if total >= miss:
                out.append(m)
                break
    return out


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, text_key, set_key, n_shingles, bands, checks) per document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                keys, sizes, lows = [], [], []
                for text in part.column(2):
                    found = shingle_set(text.as_py(), width)
                    keys.append(xxhash.xxh3_128_digest(found.tobytes()))
                    sizes.append(len(found))
                    lows.append(minimum_hashes(found))
                lows = np.array(lows)
                bands = [xxhash.xxh3_64_intdigest(row[i:i + BAND_ROWS].tobytes(), seed=i) for row in lows for i in range(0, BANDS * BAND_ROWS, BAND_ROWS)]
                bands = pa.ListArray.from_arrays(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32), np.array(bands, np.uint64).view(np.int64))
                checks = [row.tobytes() for row in lows[:, BANDS * BAND_ROWS:].astype(np.uint16)]
                yield pa.record_batch([*part.columns[:2], pa.array(keys), pa.array(sizes), bands, pa.array(checks)],
                                      names=["doc_id", "text_key", "set_key", "n_shingles", "bands", "checks"])

    return docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text").mapInArrow(
        sign, "doc_id long, text_key long, set_key binary, n_shingles long, bands array<long>, checks binary")


def plausible(pairs: DataFrame, nodes: DataFrame, percent: int, miss: float = MISS) -> DataFrame:
    """Those of the stored ``pairs`` (a, b) that stay likely enough to be similar while their hashes are compared batch by batch."""
    least = least_matches(percent, miss)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint16).reshape(-1, CHECKS) for c in batch.columns[2:])
            left, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, int)
            for i, fewest in enumerate(least):
                columns = slice(i * BATCH, (i + 1) * BATCH)
                matches[left] += (x[left, columns] == y[left, columns]).sum(axis=1)
                left = left[matches[left] >= fewest]
            yield pa.record_batch(batch.columns[:2], names=["a", "b"]).take(pa.array(left))

    both = with_values(store(with_values(pairs, nodes, "a", "checks"), "half-signed"), nodes, "b", "checks")
    return both.select("a", "b", "of_a", "of_b").mapInArrow(verify, "a long, b long")


def minhash_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = MISS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents link when the Jaccard similarity of their sets of ``width``-word shingles is at least ``percent``
    hundredths; component_id is the smallest doc_id reachable by links, the document's own included, and that document
    is kept. Each link is confirmed on full sets; one may be missed with a probability of about ``miss`` a batch. Null
    and empty texts have no shingles, link with nothing and are kept. A document without an id can connect others, but
    names no component unless it has none with an id, and is not kept. Rows repeated under one doc_id are grouped by
    their own texts. Other columns are ignored.
    """
    signed = store(_signed(docs, width), "signatures")
    nodes = store(signed.where("n_shingles > 0").groupBy("set_key")
                  .agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_key")).alias("source"), F.first("bands").alias("bands"),
                       F.first("checks").alias("checks"), F.count(F.lit(1)).alias("copies")).withColumn("node", F.monotonically_increasing_id()), "nodes")
    incidence = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = store(incidence.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "buckets")
    rows = store(match(incidence, shared, ["bucket"], "inner", "members", nodes.count() * BANDS), "incidence")

    met = rows.groupBy("node").agg(F.sum("members").alias("met"))
    hubs = rows.join(met, "node").groupBy("bucket").agg(F.max_by("node", F.struct("met", "node")).alias("hub"), F.first("members").alias("members"))
    hubs = store(hubs, "bucket-hubs")
    pairs = store(match(rows.select("node", "bucket"), hubs, ["bucket"], "inner", "members", rows.count()).where("node != hub")
                  .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct(), "pairs")
    sets = shingle_sets(docs, nodes.join(met, "node", "left_semi"), width)
    links = linked(store(plausible(pairs, nodes, percent, miss), "plausible"), sets, percent)
    labels = components(store(links, "links"))

    placed = rows.select("node", "bucket").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members")).where("low < high and members > 2")
    open_nodes = store(match(placed, store(apart.select("bucket", "members"), "open-buckets"), ["bucket"], "left_semi", "members", rows.count())
                       .select("node", "component").distinct(), "open")
    more = store(pairs_apart(sets, open_nodes, percent), "pairs-apart")
    if more.limit(1).count():
        found = linked(store(plausible(more, nodes, percent, miss), "plausible"), sets, percent)
        known = labels.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        labels = components(store(found.unionByName(known), "links"))

    named = nodes.select("node", "set_key", "doc_id", "copies").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = store(named.join(smallest, "component").select("set_key", "component_id", "copies"), "groups")
    found = match(signed.select("doc_id", "n_shingles", "set_key"), groups, ["set_key"], "left", "copies", signed.count())
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
