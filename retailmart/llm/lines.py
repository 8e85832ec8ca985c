"""Deleting runs of lines that repeat earlier ones, by a suffix array over line ids.

Each document is a sequence of line ids, and every line begins a suffix of it.  Prefix doubling sorts the
suffixes of the whole corpus: ranks by the first 1, 2, 4, ... lines, each from a pair of the ranks before.  A suffix
that shares its rank with no other is settled and leaves, so only repeated lines are carried on.

Suffixes with a common prefix of n lines are neighbours in that order and form an interval.  The earliest suffix
of an interval keeps these lines, the others lose them.  Intervals are taken at the shortest prefixes that hold
``min_words`` words, from every line forwards and backwards; together these cover every longer repeated run, so
runs go at their full, maximal length.  A line has a word at least, so ranks by ``min_words`` lines suffice.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.llm.storage import stored

DOC = ["nameless", "doc", "text_hash"]
SUFFIXES = ("nameless boolean, doc long, text_hash long, line int, a long, b long, shortest int, longest int, "
            "doublings int")


def worded_lines(text: str | None) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All lines; the numbers of those that have a word; and how many words each of these has."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    counts = np.fromiter((len(line.split()) for line in lines), dtype=np.int64, count=len(lines))
    numbers = np.flatnonzero(counts)
    return lines, numbers, counts[numbers]


def suffixes(text: str | None, min_words: int) -> dict[str, np.ndarray]:
    """One row per line with words: its id in two halves, and which prefixes of its suffix are of interest.

    These have ``shortest`` to ``longest`` lines (0: none): they hold ``min_words`` words, and would not without
    their last line or without their first.  ``doublings`` tells how often the suffix's rank must be doubled for them.
    Lines are counted among those with words; blank ones neither end nor break a run.
    """
    lines, numbers, counts = worded_lines(text)
    n, sums = len(numbers), np.concatenate([[0], np.cumsum(counts)])
    if sums[-1] < min_words:
        n, numbers = 0, numbers[:0]
    at = np.arange(n)
    stop = np.searchsorted(sums, sums[:n + 1] + min_words)  # the first line after the shortest prefix, or n + 1
    starts = stop[:-1] <= n
    longest = np.maximum(stop[:-1], stop[1:] - 1) - at
    doublings = np.zeros(n, dtype=np.int64)
    width = 2
    while width <= min(n, min_words):  # a prefix of interest has under min_words words between its outer lines
        first = at[:n - width + 1]
        doublings[first[sums[first + width - 1] - sums[first + 1] < min_words]] += 1
        width *= 2
    digests = b"".join(xxhash.xxh3_128_digest(lines[i].strip()) for i in numbers)
    halves = np.frombuffer(digests, dtype="<i8").reshape(-1, 2)
    return {"line": at, "a": halves[:, 0], "b": halves[:, 1], "shortest": np.where(starts, stop[:-1] - at, 0),
            "longest": np.where(starts, longest, 0), "doublings": doublings}


def _ranked(pairs: DataFrame) -> DataFrame:
    """Replace the pair ``a``, ``b`` by its ``rank`` in the order of all pairs; rows with a pair of their own go."""
    order = (pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").orderBy("a", "b")
             .select("a", "b", F.monotonically_increasing_id().alias("rank")))
    return pairs.join(order, ["a", "b"]).drop("a", "b")


def suffix_ranks(lines: DataFrame, min_words: int) -> list[DataFrame]:
    """The ranks of unsettled suffixes by their first 1, 2, 4, ... lines, one stored table each."""
    ranks = [stored(_ranked(lines).distinct(), "ranks-of-lines")]
    while 2 ** len(ranks) <= min_words and not ranks[-1].isEmpty():
        width = 2 ** (len(ranks) - 1)
        ahead = Window.partitionBy(*DOC).orderBy("line").rangeBetween(width, width)
        pairs = (ranks[-1].withColumn("b", F.first("rank").over(ahead)).withColumnRenamed("rank", "a")
                 .where((F.col("doublings") >= len(ranks)) & F.col("b").isNotNull()))
        ranks.append(stored(_ranked(pairs), f"ranks-of-{2 * width}-lines"))
    return ranks


def common_prefixes(ranks: list[DataFrame]) -> DataFrame:
    """Every prefix of interest that may be shared: where it stands, and the names of its interval.

    A prefix of n lines is covered by two stretches of the largest power of two up to n, one from its first line
    and one up to its last; suffixes share it exactly if they agree in the ranks of both.
    """
    heads, tails = [], []
    for level, table in enumerate(ranks):
        width = 2 ** level
        low, high = F.greatest("shortest", F.lit(width)), F.least("longest", F.lit(2 * width - 1))
        sizes = table.where((F.col("shortest") > 0) & (low <= high)).withColumn("size", F.explode(F.sequence(low, high)))
        heads.append(sizes.select(*DOC, F.lit(level).alias("level"), (F.col("line") + F.col("size") - width).alias("at"),
                                  F.col("line").alias("first"), (F.col("line") + F.col("size")).alias("stop"),
                                  F.col("rank").alias("head")))
        tails.append(table.select(*DOC, F.lit(level).alias("level"), F.col("line").alias("at"),
                                  F.col("rank").alias("tail")))
    joined = reduce(DataFrame.unionAll, heads).join(reduce(DataFrame.unionAll, tails), [*DOC, "level", "at"])
    return joined.select(*DOC, "first", "stop", (F.col("stop") - F.col("first")).alias("size"), "head", "tail")


def _delete(text: str, ranges: list[tuple[int, int]]) -> tuple[str, int]:
    """A text without the given ranges of worded lines, and how many lines went."""
    lines, numbers, _ = worded_lines(text)
    gone = {int(numbers[i]) for first, stop in ranges for i in range(first, stop)}
    kept = [line for i, line in enumerate(lines) if i not in gone]
    return b"\n".join(kept).decode("utf-8", "surrogatepass"), len(gone)


def delete_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_words: int = 50) -> DataFrame:
    """``docs`` without the later copies of repeated line runs, and with ``n_deleted_lines``.

    A run is one or more consecutive lines, together of ``min_words`` words or more, that also stand elsewhere
    in the corpus.  The copy in the document of the smallest id (then the first in the text) stays; lines
    are compared without surrounding white space.  Where copies overlap in one text, the first stays whole.
    Documents are never dropped: a text that only repeats others becomes empty, or keeps its blank lines.
    A null text stays null.  Rows that repeat both id and text are one document and are all treated alike.
    """

    def find(batches):
        for batch in batches:
            parts = [suffixes(text, min_words) for text in batch["text"]]
            row = np.repeat(np.arange(len(parts)), [len(part["line"]) for part in parts])
            keys = {name: batch[name].take(row).array for name in DOC}
            yield pd.DataFrame(keys | {name: np.concatenate([part[name] for part in parts]) for name in parts[0]})

    keyed = docs.drop("n_deleted_lines").withColumn("_text_hash", F.xxhash64(text_col))
    doc = F.col(id_col).cast("long")
    texts = keyed.select(doc.isNull().alias("nameless"), F.coalesce(doc, F.lit(0)).alias("doc"),
                         F.col("_text_hash").alias("text_hash"), F.col(text_col).alias("text"))
    lines = stored(texts.mapInPandas(find, SUFFIXES), "lines")
    found = stored(common_prefixes(suffix_ranks(lines, min_words)), "common-prefixes")
    place = F.struct(*DOC, "first", "stop")
    intervals = (found.groupBy("size", "head", "tail").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
                 .where("kept != last").select("size", "head", "tail", "kept"))
    same_text = F.struct(*DOC) == F.struct(*[F.col(f"kept.{name}") for name in DOC])
    from_line = F.when(same_text, F.greatest("first", "kept.stop")).otherwise(F.col("first"))
    copies = (found.join(intervals, ["size", "head", "tail"]).withColumn("from", from_line).where("from < stop")
              .groupBy(*DOC).agg(F.collect_set(F.struct("from", "stop")).alias("_copies")))

    @F.pandas_udf("text string, n_deleted_lines int")
    def delete(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = [(t, 0) if r is None else _delete(t, [(x["from"], x["stop"]) for x in r]) for t, r in zip(texts, ranges)]
        return pd.DataFrame(out, columns=["text", "n_deleted_lines"])

    copies = copies.select(F.when(~F.col("nameless"), F.col("doc")).alias("_doc"), F.col("text_hash").alias("_hash"), "_copies")
    joined = keyed.join(copies, doc.eqNullSafe(F.col("_doc"))
                        & (F.col("_text_hash") == F.col("_hash")), "left")
    cut = joined.withColumn("_cut", delete(F.when(F.col("_copies").isNotNull(), F.col(text_col)), "_copies"))
    new_text = F.when(F.col("_copies").isNotNull(), F.col("_cut.text")).otherwise(F.col(text_col))
    columns = [new_text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "n_deleted_lines"]
    return cut.select(*columns, F.coalesce("_cut.n_deleted_lines", F.lit(0)).alias("n_deleted_lines"))
