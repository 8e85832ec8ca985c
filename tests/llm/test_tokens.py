import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from retailmart.llm import packing, tokens

FOLDER = os.environ["TOKENIZER_DIR"]
KINDS = {"byte_bpe_50k.json": "attached", "word_bpe_49k.json": "dropped"}
PARTS = st.sampled_from([" ", "  ", "\n", " \n", "\u00a0", "\x1c", "a", "Abc", "abc,", "ÉAU!!", "ab***", "a-b", "it's", "1 2", "12", "...", "É", "e\u0301",
                         "\u0301", "Σ", "ΟΔΟΣ.", "İ", "中文", "<|endoftext|>", "<|startoftext|>", "<|", "🙂", "\x00",
                         "\u09b9\u09df,", "\u0958.", "\u0929\u0931!"])


@pytest.mark.parametrize("name", KINDS)
def test_ids_equal_the_library(name):
    definition = tokens.read_definition(os.path.join(FOLDER, name))
    library, own = Tokenizer.from_str(definition), tokens.PieceTokenizer(definition, KINDS[name])

    @settings(max_examples=400, deadline=None)
    @given(st.one_of(st.lists(PARTS, max_size=12).map("".join), st.text(max_size=30)))
    def check(text):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    check()


def test_counts_come_from_the_cache_once_stored(spark, tmp_path):
    definition = tokens.read_definition(os.path.join(FOLDER, "byte_bpe_50k.json"))
    library = Tokenizer.from_str(definition)
    rows = [(1, "one two"), (2, "one two"), (2, "one two"), (3, None), (None, "  x\n"), (4, "word " * 50_000)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_tokens int")
    cache = str(tmp_path / "counts")
    got = tokens.count_tokens(docs, definition, cache).select("doc_id", "text", "n_tokens").collect()
    assert sorted(map(repr, got)) == sorted(
        f"Row(doc_id={i}, text={t!r}, n_tokens={len(library.encode(t or '').ids)})" for i, t in rows)
    stored = spark.read.parquet(cache)
    assert stored.count() == 4
    # A changed count shows that the second run looks it up instead of encoding again.
    stored.withColumn("n_tokens", stored.n_tokens + 1000).write.parquet(str(tmp_path / "changed"))
    more = docs.union(spark.createDataFrame([(9, "new text", 0)], docs.schema))
    again = {r.doc_id: r.n_tokens for r in tokens.count_tokens(more, definition, str(tmp_path / "changed")).collect()}
    assert again[1] == 1002 and again[9] == 2
    assert spark.read.parquet(str(tmp_path / "changed")).count() == 5
    assert tokens.count_tokens(docs.limit(0), definition, str(tmp_path / "none")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=25))
def test_plan_holds_every_piece_once(histogram):
    plan = packing.plan_sequences(histogram, 64)
    held = {}
    for pattern, n in plan:
        assert sum(pattern) <= 64 and n > 0
        for length in pattern:
            held[length] = held.get(length, 0) + n
    assert held == histogram
    first_fit = packing.best_fit(histogram, 64)
    assert sum(n for _, n in plan) <= sum(first_fit.values()) * 1.1 + 1


def test_packed_pieces_round_trip(spark):
    definition = tokens.read_definition(os.path.join(FOLDER, "word_bpe_49k.json"))
    library = Tokenizer.from_str(definition)
    texts = ["", None, "a b c", "a b c", "Some words, here!", "long text " * 300, *("w " * k for k in range(40))]
    rows = [(i % 44, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (5, "long text " * 300, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    got = packing.pack(docs, definition, capacity=64).collect()
    expected = sorted(str((i, (library.encode(t or "", add_special_tokens=False).ids + [0]))) for i, t, _ in rows)
    whole, sequences = {}, {}
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and (r.piece * 64 == r.start)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        whole.setdefault((r.doc_id, r.piece), []).append(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    pieces = sorted(str((i, ids[a:a + 64])) for i, t, _ in rows
                    for ids in [library.encode(t or "", add_special_tokens=False).ids + [0]]
                    for a in range(0, len(ids), 64))
    assert pieces == sorted(str((k[0], ids)) for k, many in whole.items() for ids in many)
    assert len(expected) == len(rows)
    assert packing.pack(docs.limit(0), definition).count() == 0
