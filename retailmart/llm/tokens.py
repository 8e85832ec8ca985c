"""Tokenizers inside Spark tasks, and token counts kept in a table by content digest.

A tokenizer's file is read once by the caller and sent to the tasks as text (a few MB at most), so executors
need no copy of it.
"""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

REMEMBERED_PIECES = 300_000
LONGEST_REMEMBERED = 48
SPACE_BESIDE_SPACE = re.compile(r" \s|\s ")
# Byte-level vocabularies print bytes as characters: visible Latin-1 as itself, the others from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
PRINTED_BYTE = {b: 256 + i for i, b in enumerate(_HIDDEN)}
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
CACHE_SCHEMA = "digest string, tokenizer string, n_tokens long"


class PieceTokenizer(dict):
    """Encodes texts with a ``tokenizers`` file, remembering the ids of short pieces between spaces.

    A word between two spaces gets the same ids in any text, so it is encoded once and then looked up.  The
    ids of a text equal the library's own ``encode(text, add_special_tokens=False)`` for pre-tokenizers
    that never join what stands before a space to what follows it:

    * ``spaces="attached"``: a space goes with the word after it (GPT-2 style byte-level BPE).  Texts where a
      space touches other white space are encoded whole, as runs of white space form tokens of their own.
    * ``spaces="dropped"``: white space only separates words, and case is ignored (CLIP style).

    Punctuation never shares a token with the letters before it in either, so words are remembered without, unless
    normalising them gives marks that are no letters.
    Words of letters alone pass normalising and splitting unchanged and go straight to the model.
    The memory is bounded: it is emptied when it holds ``REMEMBERED_PIECES`` pieces, and long ones are not kept.
    """

    def __init__(self, definition: str, spaces: str):
        super().__init__()
        if spaces not in ("attached", "dropped"):
            raise ValueError("spaces must be 'attached' or 'dropped'")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.attached = spaces == "attached"
        self._mark = lru_cache(maxsize=1000)(self._encode)

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_word(self, word: str) -> bytes:
        printed = word if word.isascii() else word.encode().decode("latin-1").translate(PRINTED_BYTE)
        if self.attached:
            printed = chr(PRINTED_BYTE[ord(" ")]) + printed
        return array("I", [token.id for token in self.model.tokenize(printed)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(MARKS)
        if word != piece and word.isalpha() and (self.attached or _lowers_alike(word)):
            ids = self[word] + self._mark(piece[len(word):])
        elif piece.isalpha() and (self.attached or _lowers_alike(piece)):
            lower = piece if self.attached else piece.lower()
            ids = self[lower] if lower != piece else self._encode_word(piece)
        else:
            ids = self._encode(" " + piece if self.attached else piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as packed unsigned 32-bit numbers, little-endian."""
        if not self.attached:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if SPACE_BESIDE_SPACE.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, rest))


def _lowers_alike(word: str) -> bool:
    """Whether a word of letters is one in lower case too, whoever lowers it, and needs no composing."""
    return "Σ" not in word and word.lower().isalpha() and unicodedata.is_normalized("NFC", word)


@lru_cache(maxsize=2)
def piece_tokenizer(definition: str, spaces: str) -> PieceTokenizer:
    """One tokenizer for each worker process, with what it remembers from earlier tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceTokenizer(definition, spaces)


def read_definition(path: str) -> str:
    """The text of a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def tokenizer_version(definition: str) -> str:
    """Digest of a tokenizer's whole definition: counts stored under another version are never reused."""
    return hashlib.sha256(definition.encode()).hexdigest()


def count_tokens(docs: DataFrame, definition: str, cache: str, text_col: str = "text",
                 spaces: str = "attached") -> DataFrame:
    """``docs`` with the column ``n_tokens``: the number of tokens of each whole text.

    ``cache`` is the folder of a Parquet table of counts by content digest and tokenizer version; it need not
    exist yet.  Texts whose digest is stored are not encoded.  Of the others each distinct text is encoded
    once, and its count is appended to the table for later runs.  A null text counts as empty, with no
    tokens; repeated rows stay repeated; a column ``n_tokens`` that is already there is replaced.  If an
    append is repeated after a failure, the table may hold a count twice; reading takes one.
    """
    spark = docs.sparkSession
    version = tokenizer_version(definition)
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(text, 256)

    def encode(batches):
        tokenizer = piece_tokenizer(definition, spaces)
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "tokenizer": version,
                                "n_tokens": [len(tokenizer.encode(t)) // 4 for t in batch["text"]]})

    texts = docs.select(digest.alias("digest"), text.alias("text"))
    known = _known(spark, cache, version)
    if known is not None:
        texts = texts.join(known, "digest", "left_anti")
    texts.dropDuplicates(["digest"]).mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    counted = docs.drop("n_tokens").withColumn("_text_digest", digest)
    counts = _known(spark, cache, version).withColumnRenamed("digest", "_text_digest")
    return counted.join(counts, "_text_digest", "left").drop("_text_digest")


def _known(spark: SparkSession, cache: str, version: str) -> DataFrame | None:
    """Stored counts of one tokenizer version, one row per digest; None before the first append."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(cache)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return None
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return rows.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
