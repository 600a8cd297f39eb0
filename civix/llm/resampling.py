"""Drawing training documents that resemble a target corpus, by importance weights over hashed n-grams.

Each run of one to three words falls into one of a fixed number of buckets. A bucket's gain is the logarithm of how much
likelier it is in the target than in the whole corpus, and a document's weight is the sum over its runs. Gumbel noise on
top turns the highest scores into a weighted draw without replacement. The k-th highest score is found by a distributed
quickselect, so only the documents drawn are ever sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civix.functions.ordering import with_row_number
from civix.llm.shared import store

BUCKETS = 10_000

#: Random pivot keys of one quickselect pass.
PIVOTS = 31

_LETTERS = bytes(range(ord("a"), ord("z") + 1))
_WORD_BYTES = bytes(b if b > 0x7F or b in b"0123456789" or b in _LETTERS else 32 for b in range(256))
_WORDS = bytes(_LETTERS[b - 65] if 65 <= b <= 90 else _WORD_BYTES[b] for b in range(256))


def buckets(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words of a whole text, and the bucket of each of its runs of one to three words.

    Words hold digits, letters and characters beyond ASCII; A-Z is lower-cased. A run's checksum continues that of the
    run without its last word.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()
    following = [b" " + w for w in words]
    one = list(map(crc32, words))
    two = list(map(crc32, following[1:], one))
    three = list(map(crc32, following[2:], two))
    return len(words), np.array(one + two + three, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket. Each task sends one count per bucket, whatever it reads."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(buckets(text.as_py())[1], minlength=BUCKETS)
        yield pa.record_batch([pa.array(range(BUCKETS)), pa.array(counts)], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its smoothed share in the target over that in the corpus, rounded down."""
    in_corpus, in_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def weighted(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) per document; a document without words has weight 0."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n, found = buckets(text.as_py())
                rows.append((n, len(found), int(gain[found].sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.record_batch([batch.column(0), *(pa.array(columns[:, i]) for i in range(3))], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate that depends on the document's id alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def _key(score: Column, doc_id: Column) -> Column:
    # Ascending keys: higher scores first, then smaller ids, documents without an id last.
    return F.struct((-score).alias("s"), doc_id.isNull().alias("none"), F.coalesce(doc_id, F.lit(0)).alias("id"))


def kth_key(keys: DataFrame, k: int, pivots: int = PIVOTS) -> tuple | None:
    """The ``k``-th smallest ``key`` of a stored table, or None when it holds fewer; k counts from 1.

    Each pass counts the rows below, at and between random pivot keys, keeps the stretch with the k-th key and draws its
    next pivots while counting, so a pass reads the table once and sends a few numbers. Equal keys are counted exactly.
    """
    def literal(key: tuple) -> Column:
        return F.struct(F.lit(key[0]).cast("long").alias("s"), F.lit(key[1]).alias("none"), F.lit(key[2]).cast("long").alias("id"))

    def drawn(salt: int) -> list[Column]:
        return [F.min_by("key", F.xxhash64("key.s", "key.none", "key.id", F.lit(salt * pivots + i))) for i in range(pivots)]

    first = keys.agg(F.count(F.lit(1)).alias("n"), F.array(*drawn(0)).alias("drawn")).first()
    if not 1 <= k <= first.n:
        return None
    left, cuts, turn = keys, sorted({tuple(d) for d in first.drawn}), 0
    while True:
        turn += 1
        # Stretch 2 i lies below the i-th pivot and after the one before it; stretch 2 i + 1 holds the pivot itself.
        stretch = F.lit(2 * len(cuts))
        for i, cut in reversed(list(enumerate(cuts))):
            stretch = F.when(F.col("key") < literal(cut), 2 * i).when(F.col("key") == literal(cut), 2 * i + 1).otherwise(stretch)
        for r in sorted(left.groupBy(stretch.alias("at")).agg(F.count(F.lit(1)).alias("n"), F.array(*drawn(turn)).alias("drawn")).collect()):
            if k <= r.n:
                break
            k -= r.n
        if r.at % 2:
            return cuts[r.at // 2]
        if r.at:
            left = left.where(F.col("key") > literal(cuts[r.at // 2 - 1]))
        if r.at < 2 * len(cuts):
            left = left.where(F.col("key") < literal(cuts[r.at // 2]))
        cuts = sorted({tuple(d) for d in r.drawn})


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, rank.

    Of the documents with at least ``least_words`` words, ``percent`` hundredths are drawn, rounded down: those with the
    highest scores, ties to the smaller doc_id. They are ranked from 1 in that order, and all others have a null rank.
    Null and empty texts have no features and weight 0. Documents without an id all get the same noise and come last
    among equal scores. Rows that share both score and doc_id are ranked in any order. Other columns are ignored.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    rows = weighted(docs, gain).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    rows = store(rows.withColumn("key", _key(F.col("score"), F.col("doc_id"))), "scored")
    out = ["doc_id", "n_features", "weight", "score"]
    eligible = rows.where(F.col("n_words") >= least_words)
    size = percent * eligible.count() // 100
    last = kth_key(eligible.select("key"), size)
    if last is None:
        return rows.select(*out, F.lit(None).cast("long").alias("rank"))
    bound = F.struct(F.lit(last[0]).cast("long").alias("s"), F.lit(last[1]).alias("none"), F.lit(last[2]).cast("long").alias("id"))
    wins = (F.col("n_words") >= least_words) & (F.col("key") <= bound)
    winners = with_row_number(rows.where(wins).select(*out, "key"), ["key"], "place")
    # Rows equal to the last key may be more than are left to draw.
    rank = F.when(F.col("place") <= size, F.col("place")).cast("long")
    return winners.select(*out, rank.alias("rank")).unionByName(rows.where(~wins).select(*out, F.lit(None).cast("long").alias("rank")))
