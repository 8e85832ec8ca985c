"""Finding benchmark passages in documents with one Aho-Corasick automaton.

Documents and items are compared as words of ASCII letters (in lower case), digits and all characters beyond
ASCII.  The automaton reads numbers instead of the benchmark's words, so it stays small: it holds every window of ten
consecutive words of the items, and one pass over a document's words finds all of them.  Hits are mapped back to
character spans of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.storage import stored

WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
NORMAL_BYTE = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))
RANGES = "array<struct<first:long,last:long>>"
FOUND = f"n_words long, n_hit long, ranges {RANGES}, items array<long>, hit_spans array<struct<start:long,end:long>>"


def words(text: str | None) -> list[bytes]:
    """The words of a text in order."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL_BYTE).split()


def windows(text: str | None, size: int) -> Iterator[list[bytes]]:
    """Every run of ``size`` words of an item; all its words if it has fewer, nothing if it has none."""
    ws = words(text)
    return (ws[i:i + size] for i in range(max(len(ws) - size + 1, 1) if ws else 0))


UNKNOWN = "  "  # stands for all words that the benchmark lacks


def number(n: int) -> str:
    """A word's number as two letters: the automaton's states then have few successors to search through."""
    return chr(0x100 + n % 128) + chr(0x1000 + n // 128)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, size: int, block_words: int):
    """Numbered words, and the items' windows with the ids of the items that hold them, in bounded blocks."""
    numbers, found = {}, {}
    for item, text in benchmark.select(F.col(id_col).cast("long"), text_col).toLocalIterator():
        for window in windows(text, size):
            if len(found) * size >= block_words:
                yield numbers, found
                numbers, found = {}, {}
            key = "".join([numbers.setdefault(w, number(len(numbers))) for w in window])
            items = found.setdefault(key, [])
            if not items or items[-1] != item:
                items.append(item)
    yield numbers, found


@lru_cache(maxsize=1)
def _automaton(broadcast_block) -> tuple[dict[bytes, str], ahocorasick.Automaton]:
    numbers, found = broadcast_block.value
    automaton = ahocorasick.Automaton()
    for window, items in found.items():
        automaton.add_word(window, (len(window) // 2, items))
    if len(automaton):
        automaton.make_automaton()
    return numbers, automaton


def scan(text: str | None, numbers: dict[bytes, str],
         automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], list]:
    """Number of words, merged ranges of hit words (first and last, from 0), and ids of the items found."""
    ws = words(text)
    if not ws or not len(automaton):
        return len(ws), [], []
    ranges, found = [], set()
    known = numbers.get
    for end, (size, items) in automaton.iter("".join([known(w, UNKNOWN) for w in ws])):
        ranges.append((end // 2 - size + 1, end // 2))
        found.update(items)
    return len(ws), merged(ranges), sorted(found, key=str)


def _scanner(block):
    """A column function that scans texts for one broadcast block of windows and adds the ranges found before.

    It also maps the hits back to the text: a second function for that would keep another Python process per task.
    """

    @F.pandas_udf(FOUND)
    def scan_block(texts: pd.Series, before: pd.Series) -> pd.DataFrame:
        numbers, automaton = _automaton(block)
        rows = []
        for text, earlier in zip(texts, before):
            n_words, ranges, items = scan(text, numbers, automaton)
            hits = merged([*ranges, *((r["first"], r["last"]) for r in earlier)])
            rows.append((n_words, sum(last - first + 1 for first, last in hits),
                         [{"first": first, "last": last} for first, last in hits], items,
                         [{"start": start, "end": end} for start, end in spans(text, hits)] if hits else []))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "ranges", "items", "hit_spans"])

    return scan_block


def merged(ranges) -> list[tuple[int, int]]:
    """Ranges joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def spans(text: str, ranges) -> list[tuple[int, int]]:
    """Character spans (start, end) in the original text of ranges of words."""
    at = [m.span() for m in WORD.finditer(text)]
    return [(at[first][0], at[last][1]) for first, last in ranges]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                            block_words: int = 4 << 20) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a benchmark passage), ``item_ids`` and ``hit_spans``.

    ``hit_spans`` are start and end characters in the original text.  A null text has no words.  Items that
    repeat an id count once; an item without an id marks words but is not listed.  Columns of these names that
    are already there are replaced.

    The benchmark's windows are sent to the tasks in blocks of about ``block_words`` words, counting each window's
    own, so memory stays bounded for any benchmark.  One block holds some 400,000 windows, more than benchmarks of
    15,000 questions have; each further block scans the texts again.
    """
    found = docs.drop("n_words", "n_hit", "item_ids", "hit_spans", "_found", "_items")
    columns = found.columns
    ranges, items = F.array().cast(RANGES), F.array().cast("array<long>")
    for n, block in enumerate(_blocks(benchmark, item_id_col, item_text_col, window, block_words)):
        if n:
            found = stored(found, "scanned")  # so that no task holds two blocks
        scan_block = _scanner(docs.sparkSession.sparkContext.broadcast(block))
        found = (found.withColumn("_new", scan_block(F.col(text_col), ranges))
                 .withColumn("_items", F.concat(items, "_new.items")).drop("_found").withColumnRenamed("_new", "_found"))
        ranges, items = F.col("_found.ranges"), F.col("_items")
    item_ids = F.filter(F.array_distinct("_items"), lambda x: x.isNotNull())
    return found.select(*columns, "_found.n_words", "_found.n_hit", item_ids.alias("item_ids"), "_found.hit_spans")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; columns as they came."""
    return find_benchmark_passages(docs, benchmark, text_col).where("n_hit = 0").select(*docs.columns)
