"""MinHash groups, importance resampling and the conversation trie against brute force, on small tables with odd rows."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest

from civix.llm import minhash, prefix_trie, resampling, set_links
from civix.llm.near_duplicates import near_duplicates

WORDS = [f"word{i}" for i in range(60)]
BASE = " ".join(WORDS)
# Made up for these tests: exact and near copies, repeated rows, nulls, empty and long texts, and ties.
ROWS = [(1, BASE), (2, BASE.replace(" ", "\n\t")), (3, BASE + " more"), (4, BASE.replace("word30", "other")), (5, None), (6, ""), (7, " \n"), (8, "short text"),
        (9, "Short text"), (9, "Short text"), (None, "no id"), (None, None), (10, "é ñ ß " * 30_000), (11, "12 -- !!"), (12, "x " * 5 + BASE[:200])]
DOCS = "doc_id long, text string, shingle string, component string, node string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in rows], DOCS)


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def groups(rows, width, percent):
    """(doc_id, set size, smallest linked doc_id) per row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and 100 * len(x & sets[b]) >= percent * len(x | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return [(i, len(sets[a]), min((rows[b][0] for b in range(len(rows)) if group[b] == group[a] and rows[b][0] is not None), default=None))
            for a, (i, _) in enumerate(rows)]


def edited(seed, n, edits):
    """Made up: ``n`` copies of one text, each with up to ``edits`` words of its own, so many lie just below the threshold."""
    draw = random.Random(seed)
    out = []
    for i in range(n):
        words = [f"w{j}" for j in range(120)]
        for place in draw.sample(range(120), draw.randrange(edits + 1)):
            words[place] = f"new{draw.randrange(10 ** 9)}"
        out.append((100 + i, " ".join(words)))
    return out


@pytest.mark.parametrize("find", [minhash.minhash_duplicates, near_duplicates])
def test_near_duplicate_groups_equal_brute_force(spark, find):
    # A chain whose middle document has no id.
    chain = [(50, " ".join(f"c{i}" for i in range(50))), (None, " ".join(f"c{i}" for i in range(5, 55))), (51, " ".join(f"c{i}" for i in range(10, 60)))]
    rows = ROWS + chain + edited(1, 150, 12)
    found = collected(find(table(spark, rows), width=5, percent=80).select("doc_id", "n_shingles", "component_id"))
    want = sorted(groups(rows, 5, 80), key=repr)
    assert found == want
    assert {r[2] for r in want if r[0] in (50, 51)} == {50}


def test_documents_kept_by_minhash(spark):
    kept = {r.doc_id for r in minhash.minhash_duplicates(table(spark, ROWS)).where("kept").collect()}
    assert kept == {1, 5, 6, 7, 8, 10, 11, 12}
    assert minhash.minhash_duplicates(table(spark, [])).collect() == []


def test_hashes_drop_dissimilar_pairs_and_keep_similar_ones():
    least = minhash.least_matches(80, 1e-6)
    assert least == sorted(least) and least[-1] < 0.8 * minhash.CHECKS
    s, n = 0.8, minhash.CHECKS
    assert sum(math.comb(n, m) * s ** m * (1 - s) ** (n - m) for m in range(least[-1])) < 1e-5


def test_groups_still_apart_are_found_without_all_pairs(spark):
    rows = edited(2, 120, 12)
    docs = table(spark, rows)
    nodes = docs.selectExpr("doc_id node", "named_struct('doc_id', doc_id, 'text_key', xxhash64(text)) source")
    sets = set_links.shingle_sets(docs, nodes, 5)
    pairs = {tuple(r) for r in set_links.pairs_apart(sets, nodes.selectExpr("node", "node component"), 80).collect()}
    shingles = {i: {tuple(t.split()[j:j + 5]) for j in range(116)} for i, t in rows}
    links = {(a, b) for a in shingles for b in shingles if a < b and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])}
    assert links <= pairs


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_equals_brute_force(spark):
    draw = random.Random(3)
    rows = ROWS + [(100 + i, " ".join(draw.choices(["Ä", "b", "C3", "d-d", "e"], k=draw.randrange(40)))) for i in range(200)]
    items = [(1, "b b b c3 c3"), (2, None), (3, "")]
    corpus = collections.Counter(f for _, t in rows for f in features(t)[1])
    target = collections.Counter(f for _, t in items for f in features(t)[1])
    s_all, t_all = sum(corpus.values()) + 10_000, sum(target.values()) + 10_000
    want = []
    for i, text in rows:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((target[f] + 1) * s_all / ((corpus[f] + 1) * t_all))) for f in found)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None, n])
    eligible = sorted((r for r in want if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for place, row in enumerate(eligible[:30 * len(eligible) // 100]):
        row[4] = place + 1
    found = resampling.resample(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"), percent=30)
    assert collected(found) == sorted((tuple(r[:5]) for r in want), key=repr)
    nothing = resampling.resample(table(spark, []), table(spark, []))
    assert nothing.columns == ["doc_id", "n_features", "weight", "score", "rank"] and nothing.collect() == []


def test_quickselect_finds_every_key_among_ties(spark):
    values = [(-(i % 7), False, i % 5) for i in range(60)] + [(-3, True, 0)] * 9
    keys = spark.createDataFrame([(v,) for v in values], "key struct<s:long,none:boolean,id:long>").cache()
    for k in (1, 2, 30, 41, len(values)):
        assert resampling.kth_key(keys, k, pivots=3) == sorted(values)[k - 1]
    assert resampling.kth_key(keys, 0) is None and resampling.kth_key(keys, len(values) + 1) is None


@pytest.mark.parametrize("subtree_turns", [1, 12, 100_000])
def test_trie_equals_brute_force(spark, subtree_turns):
    # Made up: a log that is saved again after each turn, copies, shared openings, nulls, a repeated turn and one without a conversation.
    turns = [(c, t, "user" if t % 2 else "assistant", f"turn {t}  of the log") for c in range(6) for t in range(c + 1)]
    turns += [(c, t, "user", f"hello {c % 3 if t else ''}") for c in range(10, 19) for t in range(3)]
    turns += [(20, None, None, None), (20, 0, "user", "a b"), (20, 0, "user", "a b"), (21, None, "", ""), (None, 0, "user", "lost")]
    chats = collections.defaultdict(list)
    for c, t, role, text in turns:
        if c is not None:
            chats[c].append((t is not None, t or 0, role or "", text or ""))
    chats = {c: [r[2:] for r in sorted(rows)] for c, rows in chats.items()} | {30: [], 9: []}
    members = collections.defaultdict(list)
    for c in sorted(chats):
        for depth in range(len(chats[c]) + 1):
            members[tuple(chats[c][:depth])].append(c)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    want = [(convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in convs if len(chats[c]) == len(node)).encode()).hexdigest()) for node, convs in members.items()]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, depth string")
    found = prefix_trie.prefix_trie(table, spark.createDataFrame([(30,), (9,), (9,), (None,)], "conv_id long"), subtree_turns)
    assert collected(found) == sorted(want, key=repr)


def test_trie_of_no_conversations_is_empty(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
