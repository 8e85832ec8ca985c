import random

import numpy as np

from retailmart.llm import substrings


def words_made_up(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def brute_chunks(text):
    """Chunks by the definition: one word after the other, one byte after the other."""
    words, at = [], 0
    raw = text.encode().translate(substrings.TO_SPACES)
    for word in raw.split():
        at = raw.index(word, at)
        words.append((at, at + len(word)))
        at += len(word)
    hashes = []
    for _, end in words:
        h = 0
        for byte in raw[max(end - substrings.HASHED_BYTES, 0):end]:
            h = (h * 4 + int(substrings._gears()[byte])) % 2**32
        hashes.append(h)
    out, begun = [], 0
    for i, h in enumerate(hashes):
        before, after = hashes[max(i - substrings.REACH, 0):i], hashes[i + 1:i + 1 + substrings.REACH]
        if i == len(words) - 1 or (all(h <= x for x in before) and all(h <= x for x in after)):
            out.append((i + 1 - begun, words[begun][0], words[i + 1][0] if i + 1 < len(words) else len(raw)))
            begun = i + 1
    return out


def test_chunks_match_the_definition(monkeypatch):
    monkeypatch.setattr(substrings, "BYTES_AT_ONCE", 64)
    rng = random.Random(4)
    texts = ["", " \n ", "one", " é  ü\n", "a " * 50, "x y z w v u " * 9]
    texts += [rng.choice(["", " "]) + rng.choice([" ", "\n", "  "]).join(words_made_up(rng, rng.choice([3, 40, 200])))
              for _ in range(20)]
    for text in texts:
        words, first, stop, names = substrings.chunks(text)
        assert list(zip(words, first, stop)) == brute_chunks(text)
        assert names.shape == (len(words), 2)


def test_shifted_passages_go_and_other_words_stay(spark):
    rng = random.Random(8)
    docs, passages, own = [], [words_made_up(rng, 51) for _ in range(500)], {}
    for i in range(1100):
        before, after = ([f"{w}{i}" for w in words_made_up(rng, rng.randint(0, 60))] for _ in range(2))
        own[i] = (before, after)
        docs.append((i, rng.choice([" ", "\n"]).join(before + (passages[i % 500] if i < 1000 else []) + after)))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r for r in substrings.delete_repeated_passages(df).collect()}
    for i, text in docs:
        left = got[i].text.split()
        assert len(left) + got[i].n_deleted_words == len(text.split())
        if i < 500 or i >= 1000:
            assert got[i].text == text, "first copies and clean documents stay"
        else:
            assert left[:len(own[i][0])] == own[i][0] and (not own[i][1] or left[-len(own[i][1]):] == own[i][1])
    cut = [got[i].n_deleted_words for i in range(500, 1000)]
    assert min(cut) >= 15 and np.mean(cut) > 35


def test_passages_of_repeated_phrases_go(spark):
    rng = random.Random(13)
    phrases = [words_made_up(rng, 1 + i % 4) for i in range(40)]
    own = [[f"{w}{i}" for w in words_made_up(rng, 60)] for i in range(80)]
    docs = [(i, " ".join(own[i][:30] + (phrases[i % 40] * 51)[:51] + own[i][30:])) for i in range(80)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r for r in substrings.delete_repeated_passages(df).collect()}
    for i, text in docs:
        left = got[i].text.split()
        assert left[:30] == own[i][:30] and left[-30:] == own[i][30:]
        assert got[i].n_deleted_words >= 30 and len(left) + got[i].n_deleted_words == len(text.split())


def test_joined_repeats_keep_all_words():
    names = np.array([[1, 1], [1, 1], [1, 1], [1, 1], [2, 1], [2, 1], [1, 1], [1, 1], [1, 1]])
    row = np.array([0, 0, 0, 0, 0, 0, 0, 1, 1])
    first = np.array([0, 5, 10, 15, 20, 25, 30, 0, 5])
    got = substrings.joined_repeats(row, np.arange(1, 10), first, first + 5, names)
    assert list(zip(*(x.tolist() for x in got[:4]))) == [
        (0, 1, 0, 5), (0, 9, 5, 20), (0, 5, 20, 25), (0, 6, 25, 30), (0, 7, 30, 35), (1, 8, 0, 5), (1, 9, 5, 10)]


def test_new_text_of_common_chunks_stays():
    rng = random.Random(12)
    names_before, windows_before, n_clean = set(), set(), 0
    for _ in range(150):
        rows = [" | ".join(rng.choices(["yes", "no", "-", str(rng.randint(0, 999))], k=5)) for _ in range(20)]
        text = "\n".join(f"| {row} |" for row in rows)
        cells = text.split()
        windows = {tuple(cells[i:i + 15]) for i in range(len(cells) - 14)}
        words, first, stop, names = substrings.chunks(text)
        found = [{"words": n, "first": a, "stop": b, "name": tuple(name)}
                 for n, a, b, name in zip(words, first, stop, names.tolist())]
        if not windows & windows_before:
            n_clean += 1
            assert substrings.long_runs([c for c in found if c["name"] in names_before], 15) == []
        names_before |= {c["name"] for c in found}
        windows_before |= windows
    assert n_clean > 20


def test_odd_rows_of_passages(spark):
    rng = random.Random(9)
    long = " ".join(words_made_up(rng, 80))
    rows = [(2, long, 1), (1, long, 2), (1, long, 2), (None, long, 3), (5, None, 4), (6, "", 5), (7, "too short", 6),
            (8, "too short", 7), (9, "é " * 200_000, 8), (10, f"{long}\n{long}", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_deleted_words int")
    result = substrings.delete_repeated_passages(docs)
    assert result.columns == docs.columns and result.count() == len(rows)
    got = {(r.doc_id, r.text if r.doc_id != 9 else "") for r in result.collect()}
    assert {(2, ""), (1, long), (None, ""), (5, None), (6, ""), (7, "too short"), (8, "too short"), (9, "")} <= got
    assert len(dict(got)[10].split()) < 25
    assert substrings.delete_repeated_passages(docs.limit(0)).count() == 0
