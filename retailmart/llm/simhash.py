"""Near-duplicate documents by SimHash fingerprints, found through the anchors of a covering code.

A fingerprint's 64 bits are cut into three blocks (22, 21 and 21 bits), each read as a word of the perfect
binary Golay code of length 23: every word lies within three bits of exactly one codeword.  The three
codewords together are a fingerprint's home anchor.  Two fingerprints that differ in d bits may have different
homes, but each lies within the covering radius plus d bits of the other's home, so a copy of every
fingerprint at each anchor in that range meets all partners there.  Only fingerprints that share an anchor
are compared.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, product, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.components import connected_components
from retailmart.llm.storage import stored

COVERING_RADIUS = 3
CODE_LENGTH = 23
CHECK_BITS = 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
BLOCKS = ((0, 22), (22, 21), (43, 21))  # first bit and width in the fingerprint
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A bit is set when more than half of
    the shingles' XXH64 values (seed 42) have it.  A text of fewer words than a shingle is one shingle; one
    without words, or a null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        part = words[start:min(start + HASHES_AT_ONCE, n) + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(min(shingle, len(words))))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle: int = 3,
                     name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of its text as a long column."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprint(F.col(text_col)))


@lru_cache(maxsize=1)
def _high_bit_checks() -> np.ndarray:
    """Check bits of every value of a code word's upper 12 bits."""
    checks = np.zeros(1 << (CODE_LENGTH - CHECK_BITS), dtype=np.int64)
    for bit in range(CODE_LENGTH - CHECK_BITS):
        value = 1 << (bit + CHECK_BITS)
        for top in range(CODE_LENGTH - 1, CHECK_BITS - 1, -1):
            if value >> top & 1:
                value ^= GENERATOR << (top - CHECK_BITS)
        having = np.arange(len(checks)) >> bit & 1 == 1
        checks[having] ^= value
    return checks


def _syndrome(words: np.ndarray) -> np.ndarray:
    return (words & ((1 << CHECK_BITS) - 1)) ^ _high_bit_checks()[words >> CHECK_BITS]


@lru_cache(maxsize=8)
def _steps_to_codewords(excess: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit patterns that lead a word to codewords ``excess`` bits beyond the covering radius.

    Patterns are sorted by syndrome; the second array holds where each syndrome's patterns begin.  Excess 0
    has the one pattern, of at most three bits, to the nearest codeword.
    """
    weights = range(COVERING_RADIUS + 1) if excess == 0 else (COVERING_RADIUS + excess,)
    patterns = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(CODE_LENGTH), w)],
                        dtype=np.int64)
    syndromes = _syndrome(patterns)
    order = np.argsort(syndromes, kind="stable")
    starts = np.searchsorted(syndromes[order], np.arange((1 << CHECK_BITS) + 1))
    return patterns[order], starts


def anchors(fingerprints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors: each fingerprint's home first, then every other anchor in range."""
    bits = fingerprints.astype(np.int64).view(np.uint64)
    blocks = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in BLOCKS]
    syndromes = [_syndrome(b) for b in blocks]
    rows_out, anchors_out = [], []
    for excesses in sorted(product(range(max_distance + 1), repeat=len(BLOCKS)), key=sum):
        if sum(excesses) > max_distance:
            break
        rows, anchor = np.arange(len(bits)), np.zeros(len(bits), dtype=np.int64)
        for block, syndrome, excess in zip(blocks, syndromes, excesses):
            patterns, starts = _steps_to_codewords(excess)
            s = syndrome[rows]
            counts = starts[s + 1] - starts[s]
            ends = np.cumsum(counts)
            pick = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts - starts[s], counts)
            rows, anchor = np.repeat(rows, counts), np.repeat(anchor, counts)
            # A codeword is told by its upper 12 bits.
            anchor = anchor << (CODE_LENGTH - CHECK_BITS) | (block[rows] ^ patterns[pick]) >> CHECK_BITS
        rows_out.append(rows)
        anchors_out.append(anchor)
    return np.concatenate(rows_out), np.concatenate(anchors_out)


def linked_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different fingerprints at most ``max_distance`` bits apart, each pair once.

    ``fingerprints`` holds distinct values in the long column ``fp``.  Of two homes that a pair can meet at,
    the smaller anchor is used, so a fingerprint visits only anchors up to its own home.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4 bits: the number of anchors in range explodes beyond")

    def visit(batches):
        for batch in batches:
            fps = batch["fp"].to_numpy()
            for start in range(0, len(fps), 4096):
                part = fps[start:start + 4096]
                rows, anchor = anchors(part, max_distance)
                home = anchor[:len(part)][rows]
                near = anchor <= home
                yield pd.DataFrame({"anchor": anchor[near], "fp": part[rows[near]], "at_home": (anchor == home)[near]})

    visits = fingerprints.select("fp").mapInPandas(visit, "anchor long, fp long, at_home boolean")
    homes = fingerprints.select("fp").mapInPandas(visit_home, "anchor long, home_fp long")
    close = F.bit_count(F.col("fp").bitwiseXOR(F.col("home_fp"))) <= max_distance
    return (visits.join(homes, "anchor")
            .where(close & (~F.col("at_home") | (F.col("fp") > F.col("home_fp"))))
            .select(F.col("fp").alias("a"), F.col("home_fp").alias("b")))


def visit_home(batches):
    """Each fingerprint at its own home anchor."""
    for batch in batches:
        fps = batch["fp"].to_numpy()
        yield pd.DataFrame({"anchor": anchors(fps, 0)[1], "home_fp": fps})


def _groups(rows: DataFrame, max_distance: int) -> DataFrame:
    """Every fingerprint ``fp`` of ``rows`` with its ``first_id``, its group's ``root`` and its ``component_id``."""
    distinct = stored(rows.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct, max_distance))
    rooted = (distinct.join(roots, distinct["fp"] == roots["vertex"], "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(names, "root")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                          max_distance: int = 2) -> DataFrame:
    """Each document's fingerprint and group: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits; a group is what
    links connect, named by its smallest id.  One row is returned per input row, repeated rows included.
    Documents without words share fingerprint zero.  A null id never names a group unless the whole group
    has none.  Equal fingerprints count once in the search, so thousands of copies cost as much as one.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(with_fingerprint(texts, "text", shingle, "fp").select("id", "fp"), "fingerprints")
    groups = _groups(rows, max_distance).select("fp", "component_id")
    return (rows.join(groups, "fp")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                       max_distance: int = 2) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group, all columns as they came.

    Of rows in a group that repeat this id one is kept; different texts under one id are decided on each in its
    own group.  Rows whose whole group has no id are all kept: nothing tells which of them a decision is about.
    """
    text_hash = F.xxhash64(text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text_hash.alias("text_hash"))
    rows = stored(with_fingerprint(texts, "text", shingle, "fp").select("id", "text_hash", "fp"), "fingerprints")
    groups = stored(_groups(rows, max_distance), "near-duplicates")
    nameless = not groups.where(F.col("component_id").isNull()).isEmpty()
    first = (groups.where(F.col("first_id") == F.col("component_id"))
             .groupBy("root", F.col("component_id").alias("id")).agg(F.min("fp").alias("fp")))
    texts_kept = (rows.join(first, ["id", "fp"]).groupBy("id", "fp").agg(F.min("text_hash").alias("_text_hash"))
                  .select(F.col("id").alias(id_col), "_text_hash"))
    keys = [id_col, "_text_hash"]
    kept = (docs.withColumn("_text_hash", text_hash).join(texts_kept, keys, "left_semi").dropDuplicates(keys)
            .select(docs.columns))
    return kept.unionByName(docs.where(F.col(id_col).isNull())) if nameless else kept
