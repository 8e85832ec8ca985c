"""Deleting passages that repeat earlier ones, wherever they begin, by content-defined chunks.

A gear rolling hash runs over every text; a chunk ends after each word whose hash none of the words around it
undercuts.  Where chunks end thus depends only on the text nearby: words inserted before a passage shift
it, but its chunks stay the same and get the same digests.  The first chunk of each digest stays, and later
ones go wherever enough of them follow each other.  A digest also covers the few words before its chunk, so
new text put together from common short chunks is not taken for a copy.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.storage import stored

REACH = 4  # words on either side that the last word of a chunk is compared with, and before a chunk in its digest
HASHED_BYTES = 16
BYTES_AT_ONCE = 1 << 20
WHITE = b"\t\n\x0b\x0c\r"
TO_SPACES = bytes.maketrans(WHITE, b" " * len(WHITE))
# Every chunk of the corpus is shuffled twice, so rows are small: 96 bits of digest tell 10^13 chunks apart.
CHUNKS = "doc long, text_hash int, words int, first int, stop int, name_a long, name_b int"


@lru_cache(maxsize=1)
def _gears() -> np.ndarray:
    """A fixed random number for every byte."""
    return np.array([xxhash.xxh32_intdigest(bytes([b]), 7) for b in range(256)], dtype=np.uint32)


def gear_hashes(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The rolling hash of the ``HASHED_BYTES`` bytes up to each place in ``at`` (rising)."""
    out = np.empty(len(at), dtype=np.uint32)
    for begin in range(0, len(text), BYTES_AT_ONCE):
        before = max(begin - HASHED_BYTES + 1, 0)
        rolled = _gears()[text[before:begin + BYTES_AT_ONCE]]
        width = 1
        while width < HASHED_BYTES:
            # Each byte moves the hash by two bits, so sums over twice the bytes come from two shorter ones.
            longer = rolled.copy()
            longer[width:] += rolled[:-width] << np.uint32(2 * width)
            rolled, width = longer, 2 * width
        low, high = np.searchsorted(at, [begin, begin + BYTES_AT_ONCE])
        out[low:high] = rolled[at[low:high] - before]
    return out


def chunks(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A text's chunks: words in each, first byte, byte where the next begins, and digest as two numbers.

    Words are runs of anything but ASCII white space.  A digest covers the chunk and up to ``REACH`` words before
    it, and does not tell one white-space character from another.
    """
    raw = (text or "").encode("utf-8", "surrogatepass").translate(TO_SPACES)
    codes = np.frombuffer(raw, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(codes != 32, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty, np.zeros((0, 2), dtype=np.int64)
    hashes = gear_hashes(codes, ends - 1).astype(np.int64)
    around = np.pad(hashes, REACH, constant_values=1 << 32)
    near = np.lib.stride_tricks.sliding_window_view(around, REACH).min(axis=1)
    last = (hashes <= near[:len(hashes)]) & (hashes <= near[REACH + 1:])
    last[-1] = True
    stop = np.flatnonzero(last) + 1
    first = np.concatenate([[0], stop[:-1]])
    spans = zip(starts[np.maximum(first - REACH, 0)].tolist(), ends[stop - 1].tolist())
    digests = b"".join([xxhash.xxh3_128_digest(raw[a:b]) for a, b in spans])
    begins = np.append(starts, len(raw))
    return stop - first, begins[first], begins[stop], np.frombuffer(digests, dtype="<i8").reshape(-1, 2)


def joined_repeats(row: np.ndarray, words: np.ndarray, first: np.ndarray, stop: np.ndarray,
                   names: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same columns with the third and later of equal chunks in a row joined to the second.

    All but the first of them are copies in any case, so a phrase repeated a thousand times needs no thousand rows.
    ``row`` tells the texts apart.
    """
    equal = np.append(False, (row[1:] == row[:-1]) & (names[1:] == names[:-1]).all(axis=1))
    at = np.flatnonzero(~(equal & np.append(False, equal[:-1])))
    return row[at], np.add.reduceat(words, at), first[at], stop[np.append(at[1:], len(row)) - 1], names[at]


def long_runs(copied, min_words: int) -> list[dict[str, int]]:
    """Byte ranges of consecutive copied chunks that hold ``min_words`` words or more together."""
    runs: list[list[int]] = []
    for c in sorted(copied, key=lambda c: c["first"]):
        if runs and runs[-1][1] == c["first"]:
            runs[-1][1] = c["stop"]
            runs[-1][2] += c["words"]
        else:
            runs.append([c["first"], c["stop"], c["words"]])
    return [{"first": first, "stop": stop, "words": n} for first, stop, n in runs if n >= min_words]


def _without(text: str, ranges) -> str:
    raw, at, kept = text.encode("utf-8", "surrogatepass"), 0, []
    for r in ranges:
        kept.append(raw[at:r["first"]])
        at = r["stop"]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def delete_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = 15) -> DataFrame:
    """``docs`` without the later copies of repeated passages, and with ``n_deleted_words``.

    A passage goes where consecutive chunks of ``min_words`` words or more in all have stood earlier in the
    corpus: in a document of a smaller id, or before in the same text.  Chunks hold about nine words, and those
    at a passage's edges also hold words from around it, so some words at either edge stay.  With the default,
    about one in a thousand passages of 51 words is missed, and fewer of longer ones.  Of a phrase repeated many
    times in a row only the beginning stays.  The white space after deleted words goes with them.

    Documents are never dropped: a text that only repeats others becomes empty, and one of fewer than
    ``min_words`` words stays as it is.  A null text stays null.  Rows that repeat both id and text are one document
    and are all treated alike.  Documents without an id come after all others.
    """

    def cut(batches):
        for batch in batches:
            found = [chunks(text) for text in batch["text"]]
            sizes = [len(c[0]) for c in found]
            if not sum(sizes):
                continue
            row = np.repeat(np.arange(len(found)), sizes)
            row, words, first, stop, names = joined_repeats(row, *(np.concatenate(parts) for parts in zip(*found)))
            yield pd.DataFrame({"doc": batch["doc"].astype("Int64").take(row).array,
                                "text_hash": batch["text_hash"].take(row).array, "words": words, "first": first,
                                "stop": stop, "name_a": names[:, 0], "name_b": names[:, 1].astype(np.int32)})

    @F.pandas_udf("array<struct<first:int,stop:int,words:int>>")
    def runs(copied: pd.Series) -> pd.Series:
        return pd.Series([long_runs(c, min_words) for c in copied], dtype=object)

    @F.pandas_udf("string")
    def without(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _without(t, r) for t, r in zip(texts, ranges)], dtype=object)

    keyed = docs.drop("n_deleted_words").withColumn("_text_hash", F.hash(text_col))
    texts = keyed.select(F.col(id_col).cast("long").alias("doc"), F.col("_text_hash").alias("text_hash"),
                         F.col(text_col).alias("text"))
    found = stored(texts.mapInPandas(cut, CHUNKS), "chunks")
    place = F.struct(F.col("doc").isNull().alias("nameless"), "doc", "text_hash", "first")
    repeated = (found.groupBy("name_a", "name_b").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
                .where("kept != last").select("name_a", "name_b", "kept"))
    copies = (found.join(repeated, ["name_a", "name_b"]).where(place != F.col("kept"))
              .groupBy(F.col("doc").alias("_doc"), F.col("text_hash").alias("_hash"))
              .agg(F.collect_set(F.struct("words", "first", "stop")).alias("copied"))
              .select("_doc", "_hash", runs("copied").alias("_runs")).where(F.size("_runs") > 0))
    joined = keyed.join(copies, F.col(id_col).cast("long").eqNullSafe(F.col("_doc"))
                        & (F.col("_text_hash") == F.col("_hash")), "left")
    cut_text = without(F.when(F.col("_runs").isNotNull(), F.col(text_col)), F.col("_runs"))
    shortened = joined.withColumn("_cut", cut_text)
    new_text = F.when(F.col("_runs").isNotNull(), F.col("_cut")).otherwise(F.col(text_col))
    n_deleted = F.aggregate("_runs", F.lit(0).cast("long"), lambda n, r: n + r["words"])
    columns = [new_text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "n_deleted_words"]
    return shortened.select(*columns, F.coalesce(n_deleted, F.lit(0).cast("long")).alias("n_deleted_words"))
