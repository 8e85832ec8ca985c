import random
import re
from itertools import permutations

from retailmart.llm import filter_orders


def expected_rows(docs, filters):
    """Every order applied to every document, one filter after another."""
    rows = []
    for part in {d[0] for d in docs}:
        own = [(fails, weight) for p, fails, weight in docs if p == part]
        removed_by = dict.fromkeys(filters, 0)
        found = []
        for order in permutations(filters):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removed_by[f] += len(gone)
                failing = [d for d in own if f in d[0]]
                found.append((part, "".join(order), step, len(left), len(gone), len(failing) - len(gone),
                              sum(d[0] == {f} for d in failing), sum(d[1] for d in gone), f))
        rows += [(*row[:-1], removed_by[row[-1]]) for row in found]
    return sorted(rows)


def test_removals_equal_applying_every_order(spark):
    made_up = random.Random(3)
    for filters in ("A", "XYZ", "ABCDE"):
        docs = [(made_up.choice(["web", "web", "news", ""]), {f for f in filters if made_up.random() < 0.4},
                 made_up.randint(0, 3)) for _ in range(120)]
        masks = [(p or None, sum(1 << i for i, f in enumerate(filters) if f in fails), w or None, 7)
                 for p, fails, w in docs]
        table = spark.createDataFrame(masks, "part string, mask int, good int, step int")
        got = filter_orders.count_removals(table, filters, weights=("good",))
        assert sorted(tuple(r) for r in got.collect()) == expected_rows(docs, filters)
    assert filter_orders.count_removals(table.limit(0)).count() == 0


def test_masks_of_documents(spark):
    long = " ".join(f"w{i}" for i in range(200))
    # Repeated rows, copies under other ids, null ids and texts, and texts on the border of each rule.
    rows = [(5, long), (5, long), (2, long), (None, long), (9, None), (8, ""), (1, "a a a"), (3, "A" + "b" * 49),
            (4, "A" + "b" * 48), (6, "x" * 300_000 + "#"), (7, long.replace("w1", "w2"))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, mask int")
    first = {}
    for i, t in rows:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))

    def mask(i, t):
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * len(re.findall("[A-Z]", t)) > 2 * len(t), bool(re.search(r"[#$%&*|]", t)),
                 i is not None and i > first[t])
        return sum(1 << n for n, failed in enumerate(fails) if failed)

    got = filter_orders.document_masks(docs)
    assert got.columns == ["doc_id", "mask"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(str((i, mask(i, t))) for i, t in rows)
    assert filter_orders.document_masks(docs.limit(0)).count() == 0
