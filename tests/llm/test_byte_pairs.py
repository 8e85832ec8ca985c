import os
from hashlib import sha256

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from retailmart.llm import byte_pairs, queries, tokens

RANKS = tokens.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
# The last three are letters of Unicode versions that the library's tables may not have.
PARTS = st.sampled_from([" ", "  ", "\n", " \n", " ", "a", "Abc", "'s", "'LL", "12", " 3", "...", "É", "é", "中文字",
                         "<|endoftext|>", "🙂", "\x00", "ab" * 30, "՘", "\U000323b0", "\U0001246f"])


def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids_of(encoder, texts):
    return [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]


def test_ids_equal_the_library_and_decode_to_the_text():
    encoder = byte_pairs.encoder(RANKS)
    expected = library(encoder.ranks)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.one_of(st.lists(PARTS, max_size=12).map("".join), st.text(max_size=30)), max_size=4))
    def check(texts):
        ids = list(encoder.encode(texts))
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [expected.encode_ordinary(t) for t in texts]
        assert [encoder.decode(i).decode() for i in ids] == texts

    check()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=12), st.text("ab", max_size=40))
def test_any_order_of_ranks_gives_the_library_s_ids(words, text):
    """Also vocabularies in which a token ranks below the parts it is made of."""
    ranks = {bytes([b]): b + len(words) for b in range(256)} | {w.encode(): i for i, w in enumerate(words)}
    assert ids_of(byte_pairs.BytePairEncoder(ranks), [text]) == [library(ranks).encode_ordinary(text)]


def test_very_long_pieces():
    encoder = byte_pairs.encoder(RANKS)
    texts = ["a" * 200_001, " " * 100_000, "abc" * 50_000 + "!" * 999, "漢字" * 20_000]
    assert ids_of(encoder, texts) == [library(encoder.ranks).encode_ordinary(t) for t in texts]


def test_memory_is_emptied_without_changing_ids(monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_BYTES", 2000)
    monkeypatch.setattr(byte_pairs, "NEW_AT_ONCE", 5)
    encoder = byte_pairs.BytePairEncoder(byte_pairs.parse_ranks(RANKS))
    texts = [f"word{i} other{i % 7} same, and more" for i in range(60)]
    assert ids_of(encoder, texts) == [library(encoder.ranks).encode_ordinary(t) for t in texts]
    assert len(encoder.numbers) < 60


def test_columns_round_trip(spark):
    rows = [(1, "one two"), (1, "one two"), (2, None), (None, ""), (3, "x " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = docs.select("doc_id", "text", byte_pairs.encode_texts("text", RANKS).alias("ids"))
    got = got.select("*", byte_pairs.decode_ids("ids", RANKS).alias("back")).collect()
    assert sorted((repr(r.doc_id), r.back.decode()) for r in got) == sorted((repr(i), t or "") for i, t in rows)
    assert all(r.ids is not None for r in got)
    assert docs.limit(0).select(byte_pairs.encode_texts("text", RANKS)).count() == 0

def test_documents_are_encoded_once_for_all_digests(spark, tmp_path, capsys):
    texts = ["one two", "", None, "漢字 and \\x00 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.encoded_documents(spark, str(tmp_path))
    expected = library(byte_pairs.parse_ranks(RANKS))
    ids = [expected.encode_ordinary(text or "") for text in texts]
    assert sorted(map(tuple, found.collect())) == [
        (i, len(own), sha256(",".join(map(str, own)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest())
        for i, (text, own) in enumerate(zip(texts, ids))]
    found.explain()
    python_step = next(line for line in capsys.readouterr().out.splitlines() if "ArrowEvalPython" in line)
    assert python_step.count("encode(text") == 1
