"""Packing tokenised documents into training sequences of fixed capacity.

Only the histogram of piece lengths reaches the driver: at most ``capacity`` times ``RANK_SALTS`` counts,
however many documents there are.  The driver decides how often each pattern of lengths repeats; tasks then
place every piece by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.llm.storage import stored
from retailmart.llm.tokens import piece_tokenizer

RANK_SALTS = 128
SWEEPS = 40
DOCS_AT_ONCE = 1000
PIECES = "doc long, piece int, start long, length long, ids binary, ids_crc32 long"


def length_patterns(lengths: list[int], capacity: int, partners: int = 24) -> list[tuple[int, ...]]:
    """Patterns of one to four lengths that nearly fill a sequence, longest length first.

    For every longest length, second lengths are taken evenly over those present, and the rest is filled with
    the largest lengths that fit, so the number of patterns grows with ``capacity`` only.
    """
    present = np.array(sorted(lengths))

    def largest(room: int) -> int | None:
        at = np.searchsorted(present, room, side="right")
        return int(present[at - 1]) if at else None

    found = set()
    for first in present.tolist():
        found.add((first,))
        room = capacity - first
        fitting = present[:np.searchsorted(present, min(room, first), side="right")]
        if not len(fitting):
            continue
        picks = {int(fitting[i]) for i in np.linspace(0, len(fitting) - 1, partners).astype(int)}
        for second in picks:
            pattern = [first, second]
            while len(pattern) < 4 and (more := largest(capacity - sum(pattern))):
                pattern.append(more)
            found.add(tuple(sorted(pattern, reverse=True)))
    return sorted(found, key=lambda p: (capacity - sum(p), -p[0], p))


def fit_repeats(patterns: list[tuple[int, ...]], histogram: dict[int, int]) -> list[float]:
    """How often each pattern should repeat so that together they use up the histogram.

    Non-negative least squares by coordinate descent: each step sets one pattern's count to the value, zero or
    more, that leaves the smallest sum of squared unused pieces.
    """
    unused = {length: float(n) for length, n in histogram.items()}
    uses = [tuple(Counter(p).items()) for p in patterns]
    norms = [sum(k * k for _, k in use) for use in uses]
    repeats = [0.0] * len(patterns)
    for _ in range(SWEEPS):
        moved = 0.0
        for j, use in enumerate(uses):
            step = max(sum(k * unused[length] for length, k in use) / norms[j], -repeats[j])
            if step:
                repeats[j] += step
                moved += abs(step)
                for length, k in use:
                    unused[length] -= k * step
        if moved < 0.5:
            break
    return repeats


def best_fit(histogram: dict[int, int], capacity: int) -> Counter:
    """Pack what is left, longest first, always into the fullest open sequences that still have room."""
    open_by_room: dict[int, Counter] = defaultdict(Counter)
    rooms = np.zeros(capacity + 1, dtype=np.int64)
    for length in sorted((x for x, n in histogram.items() if n > 0), reverse=True):
        left = histogram[length]
        while left:
            fitting = np.flatnonzero(rooms[length:])
            if not len(fitting):
                each = capacity // length
                full, rest = divmod(left, each)
                for copies, n in ((each, full), (rest, 1)):
                    if copies and n:
                        room = capacity - copies * length
                        open_by_room[room][(length,) * copies] += n
                        rooms[room] += n
                break
            room = int(fitting[0]) + length
            pattern, n = next(iter(open_by_room[room].items()))
            n = min(n, left)
            open_by_room[room][pattern] -= n
            if not open_by_room[room][pattern]:
                del open_by_room[room][pattern]
            open_by_room[room - length][(*pattern, length)] += n
            rooms[room] -= n
            rooms[room - length] += n
            left -= n
    return sum(open_by_room.values(), Counter())


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths with the number of sequences of each; together they hold every piece once.

    Patterns that leave little room are fitted first, which needs the fewest sequences when lengths are many.  With few
    lengths, using them up can leave others without partners; then looser patterns are tried too, or none.
    """
    histogram = {length: n for length, n in histogram.items() if n > 0}
    fewest = -(-sum(length * n for length, n in histogram.items()) // capacity)
    patterns = length_patterns(list(histogram), capacity)
    best: Counter | None = None
    for least in (capacity - capacity // 64, capacity - capacity // 8, capacity + 1):
        plan = _fitted([p for p in patterns if sum(p) >= least], histogram, capacity)
        if best is None or sum(plan.values()) < sum(best.values()):
            best = plan
        if sum(best.values()) <= fewest * 1.001:
            break
    return sorted(best.items(), reverse=True)


def _fitted(patterns: list[tuple[int, ...]], histogram: dict[int, int], capacity: int) -> Counter:
    """Sequences of the given patterns as often as they fit the histogram, and of what is left over."""
    left = dict(histogram)
    planned: Counter = Counter()
    for pattern, repeats in zip(patterns, fit_repeats(patterns, left) if patterns else []):
        use = Counter(pattern)
        n = min(int(repeats), *(left[length] // k for length, k in use.items()))
        if n > 0:
            planned[pattern] += n
            for length, k in use.items():
                left[length] -= n * k
    return planned + best_fit(left, capacity)


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows of length, first rank, first sequence, offset: where the pieces of each length go, by rank."""
    rows, used, sequence = [], Counter(), 0
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def pieces(docs: DataFrame, definition: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """The token ids of every document with ``end_id`` last, cut only where they exceed ``capacity``."""

    end = end_id.to_bytes(4, "little")

    def cut(batches):
        tokenizer = piece_tokenizer(definition, "dropped")
        for batch in batches:
            for first in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.iloc[first:first + DOCS_AT_ONCE]
                rows = []
                for doc, text in zip(part["doc"], part["text"]):
                    ids = tokenizer.encode(text or "") + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        rows.append((None if pd.isna(doc) else int(doc), piece, at // 4, len(own) // 4, own,
                                     zlib.crc32(own)))
                frame = pd.DataFrame(rows, columns=["doc", "piece", "start", "length", "ids", "ids_crc32"])
                yield frame.astype({"doc": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).mapInPandas(cut, PIECES)


def pack(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Every document's pieces with their place in a packed sequence.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``,
    ``sequence_id``, ``offset`` (tokens before it in the sequence, without gaps), ``ids`` (packed little-endian
    32-bit numbers) and ``ids_crc32``.  A null or empty text is the end token alone.  Repeated rows are packed
    as often as they come.  ``definition`` is a ``tokenizers`` file's text whose tokens ignore white space.
    """
    cut = stored(pieces(docs, definition, capacity, end_id, id_col, text_col), "pieces")
    # A piece that fills a sequence needs no partners and stays where it is.
    alone = cut.where(F.col("length") == capacity).select(
        F.col("doc").alias(id_col), "piece", "start", "length", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"), "ids", "ids_crc32")
    salted = cut.where(F.col("length") < capacity).withColumn("salt", F.pmod(F.xxhash64("doc", "piece", "ids_crc32"), F.lit(RANK_SALTS)).cast("int"))
    counts = sorted((r["length"], r["salt"], r["count"]) for r in salted.groupBy("length", "salt").count().collect())
    histogram: Counter = Counter()
    first_rank = np.zeros((capacity + 1, RANK_SALTS), dtype=np.int64)
    for length, salt, n in counts:
        first_rank[length, salt] = histogram[length]
        histogram[length] += n
    places = _places(plan_sequences(histogram, capacity))
    keys = places[:, 0] << 44 | places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, salt: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size = length.to_numpy()
        nth = first_rank[size, salt.to_numpy()] + rank.to_numpy() - 1
        at = places[np.searchsorted(keys, size << 44 | nth, side="right") - 1]
        return pd.DataFrame({"sequence_id": at[:, 2] + nth - at[:, 1], "offset": at[:, 3]})

    # Rows that tie in this order are equal in every column, so a repeated task places them alike.
    order = Window.partitionBy("length", "salt").orderBy("doc", "piece", "start", "ids_crc32")
    return (salted.withColumn("rank", F.row_number().over(order))
            .withColumn("at", place("length", "salt", "rank"))
            .select(F.col("doc").alias(id_col), "piece", "start", "length", "at.sequence_id", "at.offset", "ids",
                    "ids_crc32").unionByName(alone))
