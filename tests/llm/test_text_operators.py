import base64
import hashlib
import os
import random
import re

from retailmart.llm import chat, decontaminate, quality, queries, tokens, warc

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_hits(text, items):
    ws, hit, found = WORD.findall(lower(text)), set(), set()
    for item_id, item in items:
        iw = WORD.findall(lower(item))
        size = min(10, len(iw))
        grams = {tuple(iw[i:i + size]) for i in range(len(iw) - size + 1)} if iw else set()
        for i in range(len(ws) - size + 1) if grams else ():
            if tuple(ws[i:i + size]) in grams:
                hit |= set(range(i, i + size))
                if item_id is not None:
                    found.add(item_id)
    return len(ws), len(hit), found


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choice("abcdeé") + rng.choice(["", ",", "X"]) for _ in range(rng.choice([3, 10, 25]))))
             for i in range(12)] + [(3, "another text under the same id"), (20, None), (21, " .,"), (None, "nameless words")]
    texts = [None, "", "..", "Nameless WORDS here"]
    for _ in range(60):
        item = rng.choice(items)[1] or ""
        texts.append(" ".join(rng.choice("abcdeé") for _ in range(rng.choice([0, 5, 40]))) + ". " + item.upper().replace("É", "é")[rng.choice([0, 0, 3]):] + " end")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (4 << 20, 200):
        got = {r.doc_id: r for r in decontaminate.find_benchmark_passages(docs, benchmark, block_words=block_words).collect()}
        for i, t in enumerate(texts):
            assert (got[i].n_words, got[i].n_hit, set(got[i].item_ids)) == brute_hits(t, items), (t, block_words)
            marked = sum(len(WORD.findall(lower(t[s.start:s.end]))) for s in got[i].hit_spans)
            assert marked == got[i].n_hit
    clean = decontaminate.without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns and 0 < clean.count() < len(texts)
    assert decontaminate.find_benchmark_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.find_benchmark_passages(docs.limit(0), benchmark).count() == 0


def test_fitting_holds_each_word_once(spark, monkeypatch):
    texts = ["shared words, here", "here are shared words", "...", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(texts))], "doc_id long, wanted int")
    monkeypatch.setattr(quality, "fit_described", lambda found, wanted: [words for words, _ in found])
    found = quality.fit_on_sample(docs, labels)
    assert sorted(map(sorted, found)) == [[], [], [""], ["are", "here", "shared", "words"], ["here", "shared", "words"]]
    assert len({id(w) for words in found for w in words if w}) == 4


def test_benchmark_scan_keeps_one_python_process_per_task(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Two, three")], "item_id long, text string")
    clean = decontaminate.without_benchmark_passages(docs, benchmark)
    for found in (decontaminate.find_benchmark_passages(docs, benchmark), clean):
        assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [r.doc_id for r in clean.collect()] == [2]


def test_large_benchmark_takes_one_automaton(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(30_000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=36))) for i in range(15_000)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    blocks = list(decontaminate._blocks(benchmark, "item_id", "text", 10, 4 << 20))
    assert len(blocks) == 1 and len(blocks[0][1]) == 15_000 * 27
    docs = spark.createDataFrame([(i, f"before {items[i][1]} after") for i in (0, 7_000, 14_999)], "doc_id long, text string")
    found = decontaminate.find_benchmark_passages(docs, benchmark).collect()
    assert [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found] == [(i, 38, 36, [i]) for i in (0, 7_000, 14_999)]


def test_chats_read_back_as_written(spark):
    definition = tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up turns, some with the markers' own strings.
    odd = ["</turn>", "\\</turn>", "<text>\\", "\\\\", "<|endoftext|>", " é🙂\n", "", None, "plain words"]
    rows = [(c, t, role, odd[((c or 3) + t) % len(odd)], "x") for c in (1, 2, None)
            for t, role in enumerate(["system", "user", "assistant", None, "<turn>", "assistant"])]
    rows += [(5, 1, "assistant", "twice", "x")] * 2 + [(6, 0, "user", "long " * 40_000, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, start string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(turns, definition), definition).collect()}
    assert len(got) == 5
    for conv, r in got.items():
        mine = [x for x in rows if x[0] == conv]
        loss = "".join(x[3] or "" for x in mine if x[2] == "assistant")
        assert r.n_turns == len(mine)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in mine).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.conversation_digests(chat.format_turns(turns.limit(0), definition), definition).count() == 0


def test_archives_read_back_with_records_inside_payloads(spark, tmp_path):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    same = "<p>copied</p>"
    rows = [(1, "http://a.example/x y", same), (2, None, same), (3, "u", None), (4, "u", ""), (5, "u", fake),
            (6, "u", f"text {fake}{fake} WARC/1. more é"), (7, "u", "WARC/1.0\r\n\r\n"), (8, "u", "x\r\n\r\n" * 30_000)]
    rows += [(i, "u", f"page {i} {fake if i % 3 else ''}") for i in range(20, 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for split in ("1000", size):
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
            got = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
            assert len(got) == len(rows)
            for i, _, html in rows:
                r, payload = got[f"<urn:page:{i}>"], (html or "").encode()
                revisits = {1: 2, 3: 4}.get(i)
                assert r.record_type == ("revisit" if revisits else "response")
                assert r.refers_to == (f"<urn:page:{revisits}>" if revisits else None)
                assert r.payload_bytes == (0 if revisits else len(payload))
                if not revisits:
                    assert r.declared_digest == f"sha1:{r.payload_digest}"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_records_are_whole_when_files_are_split_otherwise_meanwhile(spark, tmp_path, monkeypatch):
    """Payloads that hold a record's beginning are read again, here by other splits than the first time."""
    rows = [(i, "u", f"page {i} " + "WARC/1.1\r\n text " * (i % 3) * 20) for i in range(200)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2), str(tmp_path / "a"))
    size, join = spark.conf.get("spark.sql.files.maxPartitionBytes"), warc._joined_payloads

    def join_with_other_splits(*args):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        return join(*args)

    monkeypatch.setattr(warc, "_joined_payloads", join_with_other_splits)
    try:
        got = {r.record_id: r.payload_digest for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == {f"<urn:page:{i}>": base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for i, _, t in rows}


def test_only_pages_that_may_have_copies_are_shuffled(spark, tmp_path, monkeypatch):
    """Pages without copies are written in the order in which they are read, the others after a join."""
    rows = [(i, "u", f"page {i}") for i in range(300)] + [(i, "u", f"copied {i % 4}") for i in range(300, 320)]
    rows += [(None, "u", "copied 0"), (None, "u", "nameless"), (None, "u", "nameless")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for words in (warc.COPY_WORDS, 1):  # in a single word, many pages share a bit with a copied one
            monkeypatch.setattr(warc, "COPY_WORDS", words)
            folder = tmp_path / str(words)
            warc.write_archives(pages, str(folder))
            files = [re.findall(rb"Record-ID: <urn:page:(\d+)>", f.read_bytes()) for f in sorted(folder.glob("part-*"))]
            in_order = [[int(i) for i in ids] for ids in files if ids == sorted(ids, key=int)]
            assert (list(range(300)) in in_order) == (words > 1)
            got = sorted((r.record_id, r.refers_to or "") for r in warc.read_archives(spark, str(folder)).collect())
            latest = {f"copied {i % 4}": i for i in range(316, 320)}
            assert got == sorted((f"<urn:page:{'' if i is None else i}>",
                                  f"<urn:page:{latest[html]}>" if latest.get(html, i) != i else "") for i, _, html in rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_damaged_payloads_show_in_their_digests(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "copied"), (2, "u", "copied"), (3, "u", "whole")],
                                  "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "archives"))
    (tmp_path / "damaged").mkdir()
    for file in (tmp_path / "archives").glob("part-*"):
        # Damaged on purpose for this test: one letter of a payload is another.
        (tmp_path / "damaged" / file.name).write_bytes(file.read_bytes().replace(b"copied", b"copies"))
    for folder, copied in (("archives", b"copied"), ("damaged", b"copies")):
        found = queries.indexed_pages(warc.read_archives(spark, str(tmp_path / folder))).collect()
        digests = {i: base64.b32encode(hashlib.sha1(p).digest()).decode() for i, p in ((1, copied), (2, copied), (3, b"whole"))}
        assert {r.page_id: r.payload_digest for r in found} == digests
        assert {r.page_id: (r.payload_bytes, r.refers_to) for r in found} == {1: (6, 2), 2: (6, None), 3: (5, None)}


def test_classifier_on_held_out_documents(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1/"
    docs = spark.read.parquet(folder + "documents.parquet")
    labels = spark.read.parquet(folder + "labels.parquet").selectExpr("doc_id", "int(quality = 1 and toxic = 0) wanted")
    model = quality.fit_on_sample(docs, labels.where("doc_id % 4 != 0"))
    judged = quality.score(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id")
    seen = {(r.wanted, r.kept): r["count"] for r in judged.groupBy("wanted", "kept").count().collect()}
    assert seen[1, True] / (seen[1, True] + seen.get((1, False), 0)) > 0.98
    assert seen[0, False] / (seen[0, False] + seen[0, True]) > 0.9


def test_site_rates_shrink_sparse_sites(spark):
    model = quality.fit(["good words here"] * 20 + ["junk junk"] * 20, [1] * 20 + [0] * 20, min_documents=1)
    rows = [(i, "good", "a", "good words here") for i in range(80)] + [(100 + i, "bad", "a", "junk junk") for i in range(80)]
    rows += [(300, "new", "a", "good words here"), (301, None, None, None), (301, None, None, None), (None, "good", "b", "")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, source string, lang string, text string, quality double")
    got = {r.doc_id: r for r in quality.score(docs, model).collect()}
    assert len(got) == 163 and quality.score(docs, model).count() == len(rows)
    assert got[0].path_rate > 0.9 > got[300].path_rate > 0.1 > got[100].path_rate
    assert got[0].kept and not got[100].kept
    assert quality.keep_wanted(docs, model).columns == docs.columns
    assert quality.score(docs.limit(0), model).count() == 0
    no_labels = spark.createDataFrame([], "doc_id long, wanted int")
    assert quality.fit_on_sample(docs, no_labels).log_odds("any text") == 0


def test_site_rates_match_brute_force_beside_clashing_columns(spark):
    """Posterior rates of hosts and paths, recomputed from the documents' own probabilities."""
    rng = random.Random(8)
    rows = [(i, rng.choice(["a.org", "a.org", "b.org", None]), rng.choice(["/x", "/y", None]),
             "good plain words " * rng.randint(0, 3) + "junk! " * rng.randint(0, 3), i, "n", 0.5) for i in range(150)]
    rows[7] = (*rows[7][:3], None, *rows[7][4:])
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, n long, good string, above double")
    labels = spark.createDataFrame([(r[0], int("good" in (r[3] or ""))) for r in rows[:80]], "doc_id long, wanted int")
    judged = quality.score(docs, quality.fit_on_sample(docs, labels)).collect()
    assert {r.doc_id: (r.n, r.good, r.above) for r in judged} == {r[0]: r[4:] for r in rows}
    p = {r.doc_id: r.document_probability for r in judged}
    overall = sum(p.values()) / len(p)

    def strength(groups):
        """``groups``: documents, their summed probabilities, and the rate above."""
        spread = sum((g / n - m) ** 2 for n, g, m in groups) / len(groups)
        single = sum(m * (1 - m) for _, _, m in groups) / len(groups)
        chance = sum(m * (1 - m) / n for n, _, m in groups) / len(groups)
        return min(max(single / max(spread - chance, 1e-4) - 1, 1.0), 1e4)

    def summed(key):
        groups = {}
        for r in judged:
            n, good = groups.get(key(r), (0, 0.0))
            groups[key(r)] = n + 1, good + p[r.doc_id]
        return groups

    hosts, paths = summed(lambda r: r.source), summed(lambda r: (r.source, r.lang))
    k = strength([(n, g, overall) for n, g in hosts.values()])
    shrunk = {h: (g + k * overall) / (n + k) for h, (n, g) in hosts.items()}
    j = strength([(n, g, shrunk[h]) for (h, _), (n, g) in paths.items()])
    for r in judged:
        (n, g), (m, f) = hosts[r.source], paths[r.source, r.lang]
        host = min(max((g - p[r.doc_id] + k * overall) / (n - 1 + k), 1e-3), 1 - 1e-3)
        path = min(max((f - p[r.doc_id] + j * host) / (m - 1 + j), 1e-3), 1 - 1e-3)
        assert abs(r.host_rate - host) < 1e-9 and abs(r.path_rate - path) < 1e-9
