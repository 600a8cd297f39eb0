"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces that one task packs together; more would hardly fill sequences better.
PIECES_A_SHARD = 50_000


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers plus attention, which grows with the square."""
    return length * (1 + length / 32_768)


def _fillable(free: int, counts: Counter[int], present: int) -> int:
    """How much of ``free`` the remaining pieces fill when the longest that fits always goes first."""
    filled = 0
    while present := present & ((2 << free) - 1):
        length = present.bit_length() - 1
        taken = length * min(counts[length], free // length)
        filled, free, present = filled + taken, free - taken, present ^ (1 << length)
    return filled


def best_fit(lengths: Sequence[int], permitted: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Pack ``lengths``, sorted from long to short. Returns each piece's bin and offset, and each bin's length.

    A piece goes to the open bin that it fills best. When none has room, a new bin opens, of the permitted length
    that costs least for each token that the remaining pieces can really put into it. At the end every bin shrinks to the shortest permitted
    length that holds its contents.
    """
    permitted = sorted(permitted)
    costs = {c: sequence_cost(c) for c in permitted}
    bins_with: dict[int, list[int]] = {}  # free space -> bins
    spaces = 0  # bit s: some bin has s free
    counts = Counter(n for n in lengths if n)
    present = sum(1 << n for n in counts)  # bit n: a piece of length n remains
    size, used, bins, offsets = [], [], [], []
    for length in lengths:
        if length:
            counts[length] -= 1
            if not counts[length]:
                present ^= 1 << length
        fits = spaces >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            at = bins_with[free].pop()
            if not bins_with[free]:
                spaces ^= 1 << free
        else:
            free = min((c for c in permitted if c >= length), key=lambda c: (costs[c] / max(1, length + _fillable(c - length, counts, present)), c))
            at = len(size)
            size.append(free)
            used.append(0)
        bins.append(at)
        offsets.append(used[at])
        used[at] += length
        rest = free - length
        bins_with.setdefault(rest, []).append(at)
        spaces |= 1 << rest
    return bins, offsets, [next(c for c in permitted if c >= u) for u in used]


def pack_documents(lengths: DataFrame, permitted: Sequence[int] = (2_048, 4_096, 8_192)) -> DataFrame:
    """Lay documents, given as (doc_id, length in tokens), into sequences of the permitted lengths.

    One row per piece: doc_id, piece, piece_start, piece_length, sequence_id, position, sequence_length. A document
    longer than the longest permitted length is cut into pieces of that length and a rest. Nothing is dropped or
    truncated: a null or negative length counts as zero and still gets a row. Pieces are dealt round-robin into
    shards of about ``PIECES_A_SHARD``, and each shard is packed by one task, so no task grows with the corpus.
    """
    longest = max(permitted)
    length = F.greatest(F.coalesce(F.col("length"), F.lit(0)), F.lit(0)).cast("long")
    pieces = (lengths.select("doc_id", length.alias("length"))
              .select("doc_id", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("length") / longest) - 1, F.lit(0)))).alias("piece"))
              .select("doc_id", "piece", (F.col("piece") * longest).alias("piece_start"),
                      F.least(F.col("length") - F.col("piece") * longest, F.lit(longest)).alias("piece_length")))
    shards = pieces.count() // PIECES_A_SHARD + 1

    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("piece_length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets, sizes = best_fit(shard["piece_length"].to_pylist(), permitted)
        first = (shard["shard"][0].as_py() << 32) if len(shard) else 0
        at = np.array(bins, np.int64)
        return pa.table({**{c: shard[c] for c in ("doc_id", "piece", "piece_start", "piece_length")},
                         "sequence_id": first + at, "position": np.array(offsets, np.int64),
                         "sequence_length": np.array(sizes, np.int64)[at]})

    return (pieces.withColumn("shard", F.monotonically_increasing_id() % shards).groupBy("shard")
            .applyInArrow(pack, "doc_id long, piece long, piece_start long, piece_length long, "
                                "sequence_id long, position long, sequence_length long"))
