import random

import pytest

from retailmart.llm import lines, rules


def words_of(text):
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def brute_delete(docs, min_words):
    """Compare every pair of line runs; docs is a list of (id, text) in order of id."""
    split = [[(n, line.strip(" \t\r\x0b\x0c")) for n, line in enumerate(t.split("\n")) if words_of(line)] for _, t in docs]
    runs = {}
    for d, ls in enumerate(split):
        for a in range(len(ls)):
            for b in range(a + 1, len(ls) + 1):
                if sum(len(words_of(x)) for _, x in ls[a:b]) >= min_words:
                    runs.setdefault(tuple(x for _, x in ls[a:b]), []).append((d, a, b))
    gone = set()
    for places in runs.values():
        first = min(places)
        for d, a, b in places:
            if (d, a, b) != first:
                gone |= {(d, i) for i in range(max(a, first[2]) if d == first[0] else a, b)}
    out = []
    for d, (_, t) in enumerate(docs):
        dropped = {split[d][i][0] for x, i in gone if x == d}
        out.append("\n".join(line for n, line in enumerate(t.split("\n")) if n not in dropped))
    return out


@pytest.mark.parametrize("min_words", [6, 17])
def test_repeated_runs_match_brute_force(spark, min_words):
    rng = random.Random(min_words)
    pool = [" ".join(rng.choice("abcdef") for _ in range(rng.choice([1, 2, 3, 5]))) for _ in range(14)] + ["", "  "]
    docs = []
    for i in range(60):
        text = "\n".join(rng.choice(pool) for _ in range(rng.choice([0, 1, 4, 9])))
        if docs and rng.random() < 0.5:
            text += "\n" + "\n".join(rng.choice(docs)[1].split("\n")[1:6])
        docs.append((i, text))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.delete_repeated_runs(df, min_words=min_words).collect()}
    expected = brute_delete(docs, min_words)
    assert [got[i] for i in range(60)] == expected
    assert expected != [t for _, t in docs]


def test_odd_rows_of_line_runs(spark):
    long = "a line of a few words that repeats\nand a second one"
    rows = [(2, long, "x"), (1, long, "y"), (1, long, "y"), (None, long, "n"), (5, None, "z"), (6, "", "z"),
            (7, "same line again here\n" * 3, "z"), (8, "é\n" * 100_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = lines.delete_repeated_runs(docs, min_words=4)
    assert got.columns == [*docs.columns, "n_deleted_lines"]
    found = [(r.doc_id, r.kept, r.text, r.n_deleted_lines) for r in got.collect() if r.doc_id != 8]
    assert sorted(map(str, found)) == sorted(map(str, [
        (2, "x", "", 2), (1, "y", long, 0), (1, "y", long, 0), (None, "n", "", 2), (5, "z", None, 0), (6, "z", "", 0),
        (7, "z", "same line again here\n", 2)]))
    assert lines.delete_repeated_runs(docs.limit(0)).count() == 0


def brute_measures(text):
    text = text or ""
    ws, seen, dup = words_of(text), set(), 0
    for line in text.split("\n"):
        if words_of(line):
            dup += line in seen
            seen.add(line)
    grams = [tuple(ws[i:i + 8]) for i in range(len(ws) - 7)]
    inside = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(8)}
    return [len(ws), sum(map(len, ws)), sum(text.count(c) for c in "#*$%&|<>"), dup, len(inside)]


def test_measures_match_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "one", "ab " * 8, "ab " * 9, "é|<b>\n\u00a0\n\u00a0\n#\n#", "x\x1cy \x85", "a\rb\x0bc\x0cd"]
    for _ in range(40):
        part = [rng.choice("abcd") for _ in range(rng.choice([8, 10, 30]))]
        texts.append(rng.choice([" ", "\n", "  "]).join(part + [rng.choice("xyz")] * rng.choice([0, 1, 12]) + part[:rng.choice([0, 7, 8, 9])]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [r[m] for m in rules.MEASURES] for r in rules.with_measures(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [brute_measures(t) for t in texts]


def test_bad_hosts_lose_their_documents(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, "good.example", good) for i in range(60)] + [(100 + i, "bad.example", "short") for i in range(58)]
    rows += [(200, "bad.example", good), (300, "tiny.example", "short"), (301, None, good), (None, "good.example", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("kept", rules.F.lit("old"))
    kept = {r.doc_id: (r.base_failed, r.kept) for r in rules.apply_rules(docs).collect()}
    assert kept[0] == (False, True) and kept[100] == (True, False)
    assert kept[200] == (False, False), "a passing page of a host that fails nearly always goes with it"
    assert kept[301] == (False, True) and kept[None] == (True, False)
    assert rules.apply_rules(docs.limit(0)).count() == 0


def test_hosts_of_symbols_lose_their_documents(spark):
    good = " ".join(f"word{i}" for i in range(30))
    stuffed = " ".join(f"w{i}#$%" for i in range(30))
    rows = [(i, "good.example", good) for i in range(60)] + [(100 + i, "symbols.example", stuffed) for i in range(60)]
    rows += [(200, "good.example", stuffed)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: (r.base_failed, r.kept) for r in rules.apply_rules(docs).collect()}
    assert got[0] == (False, True) and got[100] == (False, False) and got[200] == (False, True)


def test_rules_stay_in_the_jvm(spark):
    docs = spark.createDataFrame([(1, "h", "text")], "doc_id long, source string, text string")
    plan = rules.with_measures(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
