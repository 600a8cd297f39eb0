"""The corpus operators against brute force, round trips and held-out labels, on small tables with odd rows."""

import base64
import gzip
import hashlib
import os
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from civix.llm import decontaminate, exact_dedup, jobs, language, near_duplicates, packing, quality, token_files, tool_calls, url_filter, warc
from civix.llm.shared import bounded_sample, held_out

WORDS = [f"word{i}" for i in range(60)]
BASE = " ".join(WORDS)
# Made up for these tests: copies, near copies, repeated rows, nulls, empty and long texts, and column names that operators use.
ROWS = [(1, BASE), (2, BASE.replace(" ", "\n\t")), (3, BASE + " more"), (4, BASE.replace("word30", "other")), (5, None), (6, ""), (7, " \n"),
        (8, "short text"), (9, "Short text"), (9, "Short text"), (None, "no id"), (10, "é ñ ß " * 30_000), (11, "12 -- !!"), (12, "x " * 5 + BASE[:200])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "src", 0, "clash", "clash") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies string, fingerprint string")


@pytest.fixture(scope="module")
def table(spark, data_root):
    return lambda name, folder="sf0.01": spark.read.parquet(os.path.join(data_root, folder, f"{name}.parquet"))


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_exact_copies_equal_brute_force(docs):
    groups = {}
    for i, text in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert collected(exact_dedup.exact_duplicates(docs)) == sorted(want, key=repr)


def test_filters_merge_without_loss(spark):
    values = [i % 700 - 350 for i in range(1000)]
    found = exact_dedup.repeated_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long").repartition(5), 10 ** 6)
    assert collected(found) == sorted(((v, 2) for v in range(-350, -50)), key=repr)


def test_near_duplicates_equal_brute_force(docs):
    sets = []
    for _, text in ROWS:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(ROWS)))
    for _ in ROWS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    want = [(i, len(sets[a]), min((ROWS[b][0] for b in range(len(ROWS)) if group[b] == group[a] and ROWS[b][0] is not None), default=None))
            for a, (i, _) in enumerate(ROWS)]
    assert collected(near_duplicates.near_duplicates(docs)) == sorted(want, key=repr)


def test_benchmark_passages_are_hit_wherever_they_stand(spark, docs):
    items = spark.createDataFrame([(1, "WORD3, word4; word5 word6 word7 word8 word9 word10 word11 word12 word13"), (2, "short-text"), (3, None), (None, "12")],
                                  "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.benchmark_matches(docs, items).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].n_items) == (60, 11, 1)
    assert found[1].items_sha256 == hashlib.sha256(b"1").hexdigest()
    assert (found[9].n_hit, found[9].n_items) == (2, 1) and (found[11].n_hit, found[11].n_items) == (1, 0)
    assert not found[5].contaminated and found[5].n_words == 0 and found[10].n_words == 90_000


def test_benchmark_passages_with_changed_words_are_near_matches(spark):
    item = [f"term{i}" for i in range(30)]
    changed = " ".join("new" if i % 9 == 4 else w for i, w in enumerate(item))
    longer = " ".join(w + " new" * (i % 9 == 4) for i, w in enumerate(item))
    # Made up for this test: a word changed or inserted in every nine, a plain copy, and the item's words far apart.
    docs = spark.createDataFrame([(1, "x " * 40 + changed), (2, longer), (3, "y " + " ".join(item)), (4, " z z z ".join(item)), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    exact = decontaminate.benchmark_passages(docs, items)
    assert collected(exact) == [(3, "7", start, 10) for start in sorted(range(1, 22), key=str)]
    near = decontaminate.benchmark_passages(docs, items, near=True).collect()
    assert {(r.doc_id, r.item_id) for r in near} == {(1, "7"), (2, "7"), (3, "7")}
    assert all(40 <= r.start and r.start + r.n_words <= 70 for r in near if r.doc_id == 1)
    assert {r.doc_id for r in decontaminate.benchmark_matches(docs, items, near=True).where("contaminated").collect()} == {1, 2, 3}
    assert {r.doc_id for r in decontaminate.benchmark_matches(docs, items).where("contaminated").collect()} == {3}


def test_packing_keeps_every_token_and_fits(docs):
    rows = packing.pack_documents(jobs.byte_lengths(docs), (64, 256)).collect()
    assert sum(r.piece_length for r in rows) == sum(len((t or "").encode()) + 1 for _, t in ROWS)
    at = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.position)):
        assert r.position == at.get(r.sequence_id, 0) and r.position + r.piece_length <= r.sequence_length in (64, 256)
        at[r.sequence_id] = r.position + r.piece_length


def _least_cost(lengths, permitted):
    """The least total cost over every way to divide the pieces among sequences."""
    best = {0: 0.0}
    for chosen in range(1, 1 << len(lengths)):
        first, part, costs = chosen & -chosen, chosen, []
        while part:
            size = sum(n for i, n in enumerate(lengths) if part >> i & 1)
            if part & first and size <= max(permitted):
                costs.append(best[chosen ^ part] + packing.sequence_cost(min(c for c in permitted if c >= size)))
            part = (part - 1) & chosen
        best[chosen] = min(costs)
    return best[(1 << len(lengths)) - 1]


def test_packing_opens_longer_sequences_where_they_are_cheaper():
    permitted = (2_048, 4_096, 8_192)
    # Two sequences of 4,096 cost less than six of 2,048 or one of 8,192.
    assert packing.best_fit([1_200] * 6, permitted)[2] == [4_096, 4_096] and packing.best_fit([2_730] * 3, permitted)[2] == [8_192]
    assert packing.best_fit([1_200], permitted)[2] == [2_048] and packing.best_fit([0, 0], permitted)[0] == [0, 0]
    random, ratios = np.random.default_rng(5), []
    for _ in range(60):
        lengths = sorted(random.integers(1, 5_000, int(random.integers(1, 9))).tolist(), reverse=True)
        ratios.append(sum(map(packing.sequence_cost, packing.best_fit(lengths, permitted)[2])) / _least_cost(lengths, permitted))
    assert min(ratios) >= 1 - 1e-9 and np.mean(ratios) < 1.1, (np.mean(ratios), max(ratios))


def test_token_files_hold_what_the_tokenizer_gives(spark, docs):
    path, target = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), os.path.join(tempfile.mkdtemp(prefix="civix-tokens-"), "files")
    token_files.write_token_files(docs, target, path, end_id=1)
    encode, start, want = token_files.whole_text_encoder(path), 0, []
    for i, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = encode(text or "") + np.array([1], "<u4").tobytes()
        want.append((i, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert collected(token_files.token_checksums(token_files.read_token_index(spark, target))) == sorted(want, key=repr)


def test_archives_round_trip(spark):
    html = [(1, "http://a.org/x?y", "same"), (2, "http://a.org/z", "same"), (3, None, None), (4, "no address\r\n", ""), (5, "http://b.org", "a\r\n\r\nWARC/1.1\r\n\r\né")]
    target = os.path.join(tempfile.mkdtemp(prefix="civix-warc-"), "files")
    warc.write_captures(spark.createDataFrame(html, "page_id long, url string, html string"), target, "2024-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.assemble_captures(spark, target).collect()}
    assert len(found) == 5 and bytes(found[5].response.payload).decode() == html[4][2]
    assert [found[i].response.record_type for i in range(1, 6)] == ["revisit", "response", "revisit", "response", "response"]
    assert found[1].metadata.fields["refers-to-page"] == "2" and found[1].response.payload_bytes == 4
    assert found[1].response.payload_digest == base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    assert found[1].request.target_uri == "http://a.org/x?y"


def test_archives_are_bounded_by_bytes(spark):
    # Made up for this test: large pages, small ones, a repeated row, and columns named like the writer's own.
    pages = [(i, f"http://a.org/{i}", f"{i} " * 50_000) for i in range(10, 22)] + [(i, "http://b.org", f"small {i}") for i in (1, 2, 2)]
    target = os.path.join(tempfile.mkdtemp(prefix="civix-warc-"), "files")
    df = spark.createDataFrame([(*p, "clash", "clash") for p in pages], "page_id long, url string, html string, digest string, size_class string")
    warc.write_captures(df.coalesce(1), target, "2024-01-01T00:00:00Z", archive_bytes=1 << 20)
    sizes = [len(gzip.open(os.path.join(target, f)).read()) for f in os.listdir(target) if f.endswith(".gz")]
    assert len(sizes) >= 4 and max(sizes) <= 1 << 20
    found = warc.assemble_captures(spark, target).select("page_id", F.col("response.payload").cast("string")).collect()
    assert sorted(map(tuple, found)) == sorted((i, html) for i, _, html in pages)


def test_archives_of_no_pages_are_empty(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="civix-warc-"), "files")
    warc.write_captures(spark.createDataFrame([], "page_id long, url string, html string"), target, "2024-01-01T00:00:00Z")
    assert warc.assemble_captures(spark, target).count() == 0


def _archived(kind, own, block, *links):
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: {own}", *(f"WARC-Concurrent-To: {i}" for i in links), f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *head, "", block, "", ""]).encode()


def test_archives_are_read_past_a_member_that_ends_with_a_chunk():
    def member(n):
        return gzip.compress(_archived("metadata", "a", "x" * n), compresslevel=0)

    chunk = n = 1 << 18
    while len(member(n)) != chunk:
        n += chunk - len(member(n))
    data = member(n) + gzip.compress(_archived("metadata", "b", "page-id: 2"))
    assert [r["record_id"] for r in warc.parse_records(data, ("metadata",), False)] == ["a", "b"]


def test_captures_are_joined_over_links_in_either_direction(spark):
    # Made up for this test: a response that names both others, a request that names two records, and both naming each other.
    records = [("response", "r1", "\r\n\r\none", "q1", "m1"), ("request", "q1", ""), ("metadata", "m1", "page-id: 1"),
               ("response", "r2", "\r\n\r\ntwo"), ("request", "q2", "", "r2", "m2"), ("metadata", "m2", "page-id: 2", "r2", "q2"),
               ("response", "r3", "\r\n\r\nthree", "q3", "m3"), ("request", "q3", "", "r3"), ("metadata", "m3", "page-id: 3", "r3")]
    folder = tempfile.mkdtemp(prefix="civix-warc-")
    with open(os.path.join(folder, "a.warc.gz"), "wb") as f:
        f.writelines(gzip.compress(_archived(*r)) for r in records)
    for with_payload in (True, False):
        found = warc.assemble_captures(spark, folder, with_payload).select("page_id", "response.record_id", "request.record_id", "metadata.record_id")
        assert collected(found) == [(i, f"r{i}", f"q{i}", f"m{i}") for i in (1, 2, 3)]


def test_longest_rule_wins_and_all_urls_get_a_verdict(spark):
    urls = [(1, "http://X.net/a"), (2, "http://m.example.net/en/1"), (3, "http://xexample.net"), (4, None), (5, "nothing"), (6, "https://q.org/fr/?a=1&b=2")]
    df = spark.createDataFrame([(i, u, "clash") for i, u in urls], "page_id long, url string, suffix string")
    rows = {r.page_id: r for r in url_filter.judge_urls(df, jobs.SITE_RULES).collect()}
    assert [(rows[i].rule, rows[i].verdict) for i in (1, 2, 6)] == [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    assert rows[3].rule is None and rows[4].host == rows[5].path == "" and all(r.verdict in ("block", "allow") for r in rows.values())


def test_addresses_of_unseen_sites_are_judged_by_their_form(spark):
    # Made up for this test: unwanted sites have digits and parameters in their addresses; half of all sites have a rule.
    suffixes = ("com", "info", "dev")
    sites = [(f"win{i * 7919}-cash.{suffixes[i % 3]}" if i % 2 else f"garden{chr(97 + i // 2)}.{suffixes[i % 3]}", i % 2) for i in range(48)]
    urls = [(100 * i + k, f"http://{host}/{k * 7717}?a={k}&b={i}&c=3" if bad else f"http://{host}/notes/{'spring' * (k % 3)}/page")
            for i, (host, bad) in enumerate(sites) for k in range(5)]
    rules = [(host, "/", "block" if bad else "allow") for i, (host, bad) in enumerate(sites) if i % 4 < 2]
    found = url_filter.judge_urls(spark.createDataFrame(urls * 2, "page_id long, url string"), rules).where("rule is null").collect()
    right = sum((r.verdict == "block") == bool(r.page_id // 100 % 2) for r in found)
    assert len(found) == 240 and right >= 0.95 * len(found)


def test_samples_are_bounded_and_never_empty(spark):
    assert 0 < bounded_sample(spark.range(5_000_000), ["id"], 4).count() < 20
    # Made up for this test: one text a thousand times, and five others.
    texts = spark.createDataFrame([("same",)] * 1000 + [(f"text {i}",) for i in range(5)], "text string")
    assert bounded_sample(texts, ["text"], 10).count() == 6


def test_language_of_held_out_documents(table):
    docs = table("documents")
    out = held_out(F.col("doc_id"))
    found = language.identify_language(docs.where(out), language.train_language_model(docs.where(~out))).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_language_of_texts_without_letters(spark, docs):
    signs = spark.createDataFrame([(20, "\u00bd \u2461 \u2167 \u00b2")], "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify_language(docs.unionByName(signs, True), language.train_language_model(docs)).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (5, 6, 7, 20)) and found[1].lang_pred == "en"


def test_quality_of_held_out_documents(table):
    rows = table("documents").join(table("labels"), "doc_id")
    out = held_out(F.col("doc_id"))
    scored = quality.score_quality(rows.where(out), quality.train_quality_model(rows.where(~out))).select("quality", "quality_score").collect()
    right = sum((r.quality_score >= quality.GOOD) == (r.quality == 1) for r in scored)
    assert right >= 0.93 * len(scored)


def test_line_marginals_equal_enumeration():
    random = np.random.default_rng(1)
    features, model = random.normal(size=(4, 3)), quality.LineModel(random.normal(size=3), random.normal(size=(2, 2)))
    weight = np.zeros((4, 2))
    for code in range(16):
        y = [code >> i & 1 for i in range(4)]
        score = sum(features[i] @ model.weights * y[i] for i in range(4)) + sum(model.links[a, b] for a, b in zip(y, y[1:], strict=False))
        for i in range(4):
            weight[i, y[i]] += np.exp(score)
    chance, pairs = model.marginals(features, np.array([4]))
    assert np.allclose(chance, weight[:, 1] / weight.sum(axis=1)) and np.isclose(pairs.sum(), 3)


def test_tool_calls_are_linked_ordered_and_validated(spark):
    # A made-up chat: the second call feeds the first, one result has no call, and one call has bad arguments.
    calls = [("b", "add", '{"x": {"$result": "a"}}'), ("a", "add", '{ "x" : 1.0 }'), ("c", "add", '{"x": "one"}'), ("d", "gone", "{"), (None, "gone", None)]
    rows = [(1, 0, "tool", "2", None, "b"), (1, 1, "assistant", None, calls, None), (1, 2, "tool", "1", None, "a"), (1, 3, "tool", "?", None, "z"), (None, None, None, None, None, None)]
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, tool_calls.MESSAGES),
                                       {"add": {"type": "object", "properties": {"x": {"type": "number"}}, "required": ["x"]}})
    got = [(r.kind, r.call_id, r.status) for r in found.where("conv_id = 1").orderBy("turn", "step").collect()]
    assert got.index(("call", "a", "ok")) + 1 == got.index(("result", "a", "ok")) < got.index(("call", "b", "ok"))
    assert {("call", "c", "bad_arguments"), ("call", "d", "bad_json"), ("call", None, "unknown_tool"), ("result", "z", "orphan")} <= set(got)
    assert found.where("call_id = 'a' and kind = 'call'").first().json == '{"arguments":{"x":1},"id":"a","name":"add"}'


def test_tool_calls_with_half_a_character_and_optional_arguments(spark):
    # Made up for this test: half an emoji, and an argument that may be null.
    calls = [("a", "say", '{"x": "\\ud83d"}'), ("b", "say", '{"x": null}'), ("c", "say", '{"x": 1}'), ("d", "say", '{"x": "\\ud83d\\ude00"}')]
    rows = [(1, 0, "assistant", None, calls, None)] * 2
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, tool_calls.MESSAGES).withColumn("name", F.lit("clash")),
                                       {"say": {"properties": {"x": {"type": ["string", "null"]}}}}).where("kind = 'call'").collect()
    assert len(found) == 8 and {(r.call_id, r.status) for r in found} == {("a", "bad_json"), ("b", "ok"), ("c", "bad_arguments"), ("d", "ok")}
    assert {r.json for r in found if r.call_id == "a"} == {r'{"arguments":"{\"x\": \"\\ud83d\"}","id":"a","name":"say"}'}


def test_calls_beside_cycles_keep_their_order():
    # 0 needs 1; 2 and 3 need each other, as do 4 and 5; 6 needs itself; 7 needs 2 and is needed by 8.
    order, on_cycles = tool_calls.dependency_order([{1}, set(), {3}, {2}, {5}, {4}, {6}, {2}, {7}])
    assert on_cycles == {2, 3, 4, 5, 6} and sorted(order) == list(range(9))
    assert order.index(1) < order.index(0) and order.index(2) + 1 == order.index(3) < order.index(7) < order.index(8)


def test_dependency_order_equals_brute_force():
    random = np.random.default_rng(3)
    for _ in range(300):
        n = int(random.integers(1, 8))
        direct = random.random((n, n)) < 0.2
        reach = direct.copy()
        for k in range(n):
            reach |= reach[:, [k]] & reach[[k], :]
        order, on_cycles = tool_calls.dependency_order([set(np.flatnonzero(row).tolist()) for row in direct])
        assert sorted(order) == list(range(n)) and on_cycles == set(np.flatnonzero(reach.diagonal()).tolist())
        assert all(order.index(b) < order.index(a) for a in range(n) for b in range(n) if reach[a, b] and not reach[b, a])


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.exact_duplicates(none).count() == near_duplicates.near_duplicates(none).count() == 0
    assert packing.pack_documents(jobs.byte_lengths(none)).count() == decontaminate.benchmark_matches(none, items).count() == 0
    assert decontaminate.benchmark_matches(docs, items).where("contaminated").count() == 0
    assert language.identify_language(none, language.train_language_model(none)).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), jobs.SITE_RULES).count() == 0
    model = quality.train_quality_model(none.withColumn("quality", F.lit(1)))
    assert {r.quality_score for r in quality.score_quality(docs, model).collect()} == {0.5}


def test_pipeline_stages_keep_columns_and_take_effect(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert corpus_pipeline.distinct_texts(spark, docs.where("doc_id = 9").unionByName(docs.where("doc_id = 9")), folder).count() == 1


def test_pipeline_decides_by_row_where_ids_are_missing_or_repeated(spark, tmp_path):
    passage, near = " ".join(f"item{i}" for i in range(12)), BASE.replace("word59", "end")
    spark.createDataFrame([(1, passage), (2, "text")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, BASE), (None, BASE), (3, BASE), (4, "clean text"), (4, f"see {passage}"), (None, f"and then there was {passage}"), (None, near), (5, "other text"), (5, "other text")]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id long, text string, copies string, row string")

    def after(stage, docs):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        return kept, {(r.doc_id, r.text) for r in kept.collect()}

    kept, found = after(corpus_pipeline.distinct_texts, docs)
    assert found == set(rows) - {(None, BASE)} and kept.count() == len(found)
    kept, found = after(corpus_pipeline.distinct_content, kept)
    assert found == set(rows) - {(None, BASE), (None, near)}
    assert after(corpus_pipeline.without_benchmarks, kept)[1] == {(3, BASE), (4, "clean text"), (5, "other text")}
    assert all(stage(spark, docs.limit(0), str(tmp_path)).count() == 0 for _, stage in corpus_pipeline.STAGES[1:])
