"""The prefix trie of a chat log: which conversations begin with the same turns, and what sharing those turns saves.

Every prefix of every conversation gets a key, the sum of hashes of its turns and their places. The trie is then found by
peeling: from the deepest level upwards, conversations that end at a level join the nodes that survive from below, equal
prefixes become one node, and its last turn is stripped to give the level above.

Subtrees of a bounded number of turns are peeled inside a task, all levels at once. Only the few nodes above them, with
more turns than that below, take a step of Spark for each level, so neither a popular opening nor a long conversation
has to fit into one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civix.functions.ordering import with_row_number, with_running_sums
from civix.llm.shared import broadcast_if_small, match, store

#: Turns below a node up to which its subtree is peeled inside one task.
SUBTREE_TURNS = 100_000

#: Ids joined into one piece before a digest continues with them.
IDS_A_PIECE = 50_000

#: Rows a task returns at once.
ROWS_A_BATCH = 1_000

_KEY = ["kx", "ky"]
_PRIME = 2 ** 63 - 25
_NODE = "conv_id long, depth long, kx long, ky long, px long, py long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, length, kx, ky, px, py, words) for every prefix of every conversation, stored.

    (kx, ky) is the prefix's key, (px, py) that of the prefix one turn shorter, and words counts those of the last turn.
    Places and sums run over all turns in one order, so a conversation may lie in many partitions.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(role, text, F.lit(1)).alias("a"), F.xxhash64(text, role, F.lit(2)).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    placed = with_row_number(rows, ["conv_id", F.col("turn").asc_nulls_first(), "a", "b"], "place")
    spans = store(placed.groupBy("conv_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("length")), "conversations")
    total = spans.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    placed = match(placed, spans, ["conv_id"], "inner", "length", total).withColumn("depth", F.col("place") - F.col("first") + 1)
    for k, seed in (("x", 3), ("y", 4)):
        placed = placed.withColumn(k, F.xxhash64("a", "b", "depth", F.lit(seed)).cast("decimal(38,0)"))
    summed = store(with_running_sums(placed, ["place"], {"sx": "x", "sy": "y"}), "running")
    before = summed.where("depth = 1").select("conv_id", (F.col("sx") - F.col("x")).alias("bx"), (F.col("sy") - F.col("y")).alias("by"), F.col("length").alias("turns"))
    summed = match(summed, store(before, "starts"), ["conv_id"], "inner", "turns", total)

    def key(total: Column) -> Column:
        return F.pmod(total, F.lit(_PRIME).cast("decimal(38,0)")).cast("long")

    return store(summed.select("conv_id", "depth", "length", key(F.col("sx") - F.col("bx")).alias("kx"), key(F.col("sy") - F.col("by")).alias("ky"),
                               key(F.col("sx") - F.col("x") - F.col("bx")).alias("px"), key(F.col("sy") - F.col("y") - F.col("by")).alias("py"), "words"), "prefixes")


def _by_row(work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run ``work`` on the rows of a task as one stream, and return what it yields under ``schema`` in short batches."""
    names, types = zip(*(f.split() for f in schema.split(", ")), strict=True)
    fields = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in zip(names, types, strict=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = work(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        while rows := list(islice(found, ROWS_A_BATCH)):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), fields, strict=True)], schema=fields)

    return run


def _peeled(rows: Iterator[tuple]) -> Iterator[list]:
    """Nodes of whole subtrees, from prefixes in the order of subtree and falling depth."""
    for _, subtree in groupby(rows, key=lambda r: r[:2]):
        out, below = [], {}  # children, leaves, saved words and child nodes by the key of the node above
        for depth, ends_or_survives in groupby(subtree, key=lambda r: r[2]):
            nodes = {}
            for _, _, _, conv, kx, ky, px, py, words in ends_or_survives:
                node = nodes.setdefault((kx, ky), [conv, px, py, words, 0])
                node[0], node[4] = min(node[0], conv), node[4] + 1
            above = {}
            for key, (conv, px, py, words, n) in nodes.items():
                children, leaves, saved, rows_below = below.get(key, (0, 1, 0, ()))
                for row in rows_below:
                    row[6] = conv
                row = [conv, depth, *key, px, py, None, n, children, leaves, saved + (n - 1) * words]
                out.append(row)
                entry = above.setdefault((px, py), [0, 0, 0, []])
                entry[0], entry[1], entry[2] = entry[0] + 1, entry[1] + leaves, entry[2] + row[-1]
                entry[3].append(row)
            below = above
        yield from out


def _upper_levels(large: DataFrame, roots: DataFrame, top: int) -> list[DataFrame]:
    """The nodes of ``large``, peeled level by level from depth ``top`` to the root; ``roots`` are the subtrees below them."""
    levels, survivors, needed = [], None, ["depth", "px", "py", "n_leaves", "saved_tokens"]
    for depth in range(top, -1, -1):
        below = roots.where(F.col("depth") == depth + 1).select(*needed)
        if survivors is not None:
            below = below.unionByName(survivors)
        stripped = (below.groupBy(F.col("px").alias("kx"), F.col("py").alias("ky"))
                    .agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below")))
        merged = large.where(F.col("depth") == depth).join(stripped, _KEY, "left")
        nodes = store(merged.select("conv_id", "depth", "kx", "ky", "px", "py", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                                    F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
                                    (F.coalesce("below", F.lit(0)) + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "level")
        survivors = nodes.select(*needed)
        levels.append(nodes)
    return levels


def _ends(ended: DataFrame) -> DataFrame:
    """(kx, ky, ends_sha256): a digest of the ascending ids of all conversations that end at a node.

    Ids are joined piece by piece where they lie in order, so a task holds one piece of a node's ids at a time.
    """
    def joined(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, key=lambda r: r[:2]):
            ids = [r[2] for r in group]
            for at in range(0, len(ids), IDS_A_PIECE):
                piece = ids[at:at + IDS_A_PIECE]
                yield *key, piece[0], ",".join(map(str, piece))

    def digested(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, pieces in groupby(rows, key=lambda r: r[:2]):
            whole, comma = hashlib.sha256(), b""
            for piece in pieces:
                whole.update(comma + piece[3].encode())
                comma = b","
            yield *key, whole.hexdigest()

    order = [*_KEY, "conv_id"]
    pieces = ended.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_by_row(joined, "kx long, ky long, first long, ids string"), "kx long, ky long, first long, ids string")
    return pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "first").mapInArrow(_by_row(digested, "kx long, ky long, ends_sha256 string"), "kx long, ky long, ends_sha256 string")


def prefix_trie(turns: DataFrame, turnless: DataFrame | None = None, subtree_turns: int = SUBTREE_TURNS) -> DataFrame:
    """One row per node of the trie: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    A node is a distinct sequence of (role, text) turns with which conversations begin; conv_id is its smallest member.
    The root has depth 0 and no parent. n_leaves counts childless nodes in the subtree, the node's own included.
    saved_tokens is what storing each node's last turn once saves, in words, over the subtree. ends_sha256 digests the
    comma-joined ids of the members that end there.

    Turns are ordered by ``turn``, null first, and repeated ones by their content; a null role or text counts as empty.
    Turns without a conv_id belong to no conversation. ``turnless`` names conversations (conv_id) without any turn, which
    end at the root. Without conversations there are no nodes. Other columns are ignored.
    """
    rows = prefixes(turns)
    empty = [] if turnless is None else [turnless.where(F.col("conv_id").isNotNull()).select("conv_id").distinct()]
    below = F.sum(F.col("length") - F.col("depth") + 1)
    large = (rows.groupBy(*_KEY).agg(below.alias("turns"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("px").alias("px"),
                                     F.min("py").alias("py"), F.min("words").alias("words"), F.count(F.lit(1)).alias("n_convs"))
             .where(F.col("turns") > subtree_turns).drop("turns"))
    members = rows.where("depth = 1").select("conv_id")
    for more in empty:
        members = members.unionByName(more)
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        zero.alias("kx"), zero.alias("ky"), "conv_id", zero.alias("depth"), none.alias("px"), none.alias("py"), zero.alias("words"), "n_convs")
    large = store(large.unionByName(root), "large-nodes")

    lower = rows.join(broadcast_if_small(large.select(*_KEY)), _KEY, "left_anti")
    # All of a conversation's prefixes below its last large node lie in one subtree.
    subtree = store(lower.groupBy("conv_id").agg(F.min_by(F.struct(*_KEY), "depth").alias("top"), F.count(F.lit(1)).alias("turns")), "subtrees")
    lower = match(lower, subtree, ["conv_id"], "inner", "turns", rows.count()).select(
        F.col("top.kx").alias("tx"), F.col("top.ky").alias("ty"), "depth", "conv_id", "kx", "ky", "px", "py", "words")
    peeled = store(lower.repartition("tx", "ty").sortWithinPartitions("tx", "ty", F.desc("depth")).mapInArrow(_by_row(_peeled, _NODE), _NODE), "peeled")

    roots = peeled.where("parent_conv_id is null")
    top = large.agg(F.max("depth")).first()[0]
    upper = _upper_levels(large, roots, -1 if top is None else top)
    parents = broadcast_if_small(large.select(F.col("kx").alias("px"), F.col("ky").alias("py"), F.col("conv_id").alias("parent_conv_id")))
    columns = ["conv_id", "depth", "kx", "ky", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = peeled.where("parent_conv_id is not null").select(*columns).unionByName(roots.drop("parent_conv_id").join(parents, ["px", "py"]).select(*columns))
    for level in upper:
        nodes = nodes.unionByName(level.join(parents, ["px", "py"], "left").select(*columns))
    ended = rows.where("depth = length").select(*_KEY, "conv_id")
    for more in empty:
        ended = ended.unionByName(more.select(zero.alias("kx"), zero.alias("ky"), "conv_id"))
    nothing = hashlib.sha256().hexdigest()
    return (nodes.join(_ends(ended), _KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
