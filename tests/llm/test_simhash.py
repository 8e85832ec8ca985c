import random

import numpy as np
import pytest
import xxhash

from retailmart.llm import simhash

SCHEMA = "doc_id long, text string, fp long"


def brute_fingerprint(text, shingle=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    grams = [" ".join(words[i:i + shingle]) for i in range(max(len(words) - shingle + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids, fps, distance):
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if bin(fps[i] ^ fps[j]).count("1") <= distance:
                root[find(i)] = find(j)
    low = {}
    for i, x in enumerate(ids):
        if x is not None:
            low[find(i)] = min(low.get(find(i), x), x)
    return [low.get(find(i)) for i in range(len(ids))]


def test_every_close_pair_meets_at_the_home_of_either():
    rng = random.Random(1)
    for distance in (1, 2, 3):
        for _ in range(60):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), distance):
                b ^= 1 << bit
            pair = np.array([a, b], dtype=np.uint64).view(np.int64)
            rows, anchors = simhash.anchors(pair, distance)
            assert anchors[0] in anchors[rows == 1] and anchors[1] in anchors[rows == 0]


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One", "one", "two words", "ÉtÉ x y", "a b c d e"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([5, 60, 400]))]
        for _ in range(rng.choice([1, 3, 9])):
            copy = list(base)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts.append("long " * 70_000)
    ids = [100 + 7 * i % 97 for i in range(len(texts))]
    ids[3] = None
    ids[-2] = ids[-3]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    fps = [brute_fingerprint(t) for t in texts]
    expected = sorted(zip(map(str, ids), (f"{f:016x}" for f in fps), map(str, brute_components(ids, fps, 2))))
    got = simhash.near_duplicate_groups(docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == expected


def test_chain_of_links_is_one_group(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (5, 5)]
    random.Random(3).shuffle(links)
    from retailmart.llm.components import connected_components

    got = {r.vertex: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_links_are_found_at_every_distance(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(30)]
    fps = set(base)
    for b in base:
        for k in (1, 2, 3, 4):
            fps.add(b ^ sum(1 << i for i in rng.sample(range(64), k)))
    signed = np.array(sorted(fps), dtype=np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(x,) for x in signed], "fp long")
    expected = {frozenset((a, b)) for a in signed for b in signed
                if a != b and bin((a ^ b) & (2**64 - 1)).count("1") <= 2}
    got = [frozenset((r.a, r.b)) for r in simhash.linked_fingerprints(df, 2).collect()]
    assert set(got) == expected and len(got) == len(expected)
    with pytest.raises(ValueError, match="max_distance"):
        simhash.linked_fingerprints(df, 9)


def test_different_texts_under_one_id_stay(spark):
    rng = random.Random(6)
    a, b, c = (" ".join(str(rng.random()) for _ in range(50)) for _ in range(3))
    rows = [(1, a), (1, b), (1, b), (2, a), (3, b), (4, c), (4, ""), (4, None), (5, " ")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == sorted([(1, a), (1, b), (4, c), (4, "")])


def test_one_document_of_each_group_stays(spark):
    text = "some words that are the same in every copy of this text"
    rows = [(3, text, "x"), (2, text, "y"), (2, text, "y"), (9, "another text altogether is kept", "z"), (None, "no id but own words here", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.fp) for r in kept.collect()) == [("2", "y"), ("9", "z"), ("None", "n")]
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0
