"""Exact duplicates, found by mergeable counting quotient filters and proven byte by byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civix.llm.shared import match, store

#: Fingerprints a task holds before it ships its filter and starts another.
FILTER_CAPACITY = 4_000_000

#: Distinct fingerprints that one quotient's run holds on average.
RUN_LENGTH = 16_384


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def filter_runs(fingerprints: np.ndarray, counts: np.ndarray | None, quotient_bits: int) -> pa.RecordBatch:
    """A counting quotient filter: a row per occupied quotient with its sorted remainders and their counters.

    The quotient is a fingerprint's leading bits and the remainder is the rest, so the filter loses nothing.
    """
    order = np.argsort(fingerprints, kind="stable")
    fingerprints = fingerprints[order]
    counts = np.ones(len(order), np.int64) if counts is None else counts[order]
    first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]]) if len(order) else np.zeros(0, int)
    fingerprints, counts = fingerprints[first], np.add.reduceat(counts, first) if len(first) else counts
    shift = np.uint64(64 - quotient_bits)
    quotients, remainders = fingerprints >> shift, fingerprints & np.uint64((1 << (64 - quotient_bits)) - 1)
    edges = np.r_[np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]), len(quotients)] if len(quotients) else [0]
    runs = list(zip(edges[:-1], edges[1:], strict=True))
    return pa.record_batch([pa.array([int(quotients[a]) for a, _ in runs], pa.int64()),
                            pa.array([remainders[a:b].tobytes() for a, b in runs], pa.binary()),
                            pa.array([counts[a:b].tobytes() for a, b in runs], pa.binary())],
                           names=["quotient", "remainders", "counters"])


def repeated_fingerprints(fingerprints: DataFrame, total: int) -> DataFrame:
    """(fingerprint, copies) of every fingerprint that occurs more than once.

    Each task builds its own filter. Filters merge by quotient: runs of sorted remainders are merged and equal
    remainders add their counters. A fingerprint held by a third of all rows is one counter per task.
    """
    bits = max(1, (max(total, 1) // RUN_LENGTH).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            n += len(held[-1])
            if n >= FILTER_CAPACITY:
                yield filter_runs(np.concatenate(held), None, bits)
                held, n = [], 0
        if n:
            yield filter_runs(np.concatenate(held), None, bits)

    def merge(runs: pa.Table) -> pa.Table:
        remainders = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in runs["remainders"]])
        counters = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in runs["counters"]])
        merged = filter_runs(remainders, counters, bits)
        # The runs share one quotient, so their remainders fall into the merged filter's first run.
        values = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in merged["remainders"]])
        counts = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in merged["counters"]])
        values = values | (np.uint64(runs["quotient"][0].as_py()) << np.uint64(64 - bits))
        again = counts > 1
        return pa.table({"fingerprint": values[again].view(np.int64), "copies": counts[again]})

    filters = fingerprints.select("fingerprint").mapInArrow(build, "quotient long, remainders binary, counters binary")
    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long, copies long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after runs of white space become one space. Of equal texts the row with
    the smallest doc_id stays. A null text counts as empty. A null doc_id gives way to any other; when all of a group
    are null, keep_id is null and its rows are kept. Rows repeated under one doc_id share that id's decision.
    Columns other than doc_id and text are ignored.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("body")).withColumn("fingerprint", F.xxhash64("body"))
    signed = store(texts.select("doc_id", "fingerprint", F.sha2("body", 256).alias("text_sha256")), "signatures")
    total = signed.count()
    repeated = store(repeated_fingerprints(signed, total), "repeated")
    # Only these texts are compared. Grouping by the text itself is the byte check, and tasks pre-aggregate it.
    groups = (match(texts, repeated, ["fingerprint"], "left_semi", "copies", total)
              .groupBy("fingerprint", "body").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("fingerprint", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    found = match(signed, store(groups, "groups"), ["fingerprint", "text_sha256"], "left", "group_size", total)
    keep = F.coalesce("keep_id", "doc_id")
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
