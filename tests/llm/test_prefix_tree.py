import hashlib
import random
from collections import defaultdict

import pytest

from retailmart.llm import prefix_tree, queries


def expected_nodes(conversations):
    """Every beginning with its members, by looking at all beginnings of all conversations."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                     sum(1 for m in members if m and m[:-1] == node), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("bounds", [(2048, 50_000), (3, 4)])
def test_tree_equals_brute_force(spark, monkeypatch, bounds):
    """With bounds that small, conversations are dealt into many shards and cut within."""
    monkeypatch.setattr(prefix_tree, "SHARD_CONVERSATIONS", bounds[0])
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", bounds[1])
    # Made-up chats over few different turns, so that many begin alike.
    made_up = random.Random(5)
    said = [("user", "hello there"), ("user", "hello"), ("assistant", "hi  you\n all"), ("", ""), ("userh", "ello")]
    chats = {c: [made_up.choice(said[:2 + c % 4]) for _ in range(made_up.choice([0, 1, 2, 3, 5, 11]))]
             for c in range(-3, 60)}
    chats[60] = chats[61] = [said[0]] * 30
    rows = [(c, None if t == 0 else t, role or None, text or None, 1) for c, turns in chats.items()
            for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    everyone = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = queries.conversation_tree(turns, everyone).collect()
    assert sorted(map(tuple, got), key=str) == expected_nodes(chats)


def test_empty_tables_and_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a b"), (1, 0, "user", "a b"), (2, 0, "user", "a b")],
                                  "conv_id int, turn int, role string, text string")
    tree, ends = prefix_tree.prefix_tree(turns)
    assert sorted((r.depth, r.n_convs, r.n_leaves, r.saved_words) for r in tree.collect()) == [
        (0, 2, 1, 2), (1, 2, 1, 2), (2, 1, 1, 0)]
    assert sorted(r.conv_id for r in ends.collect()) == [1, 2]
    tree, ends = prefix_tree.prefix_tree(turns.limit(0))
    assert tree.count() == 0 and ends.count() == 0
