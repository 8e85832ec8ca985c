"""How document filters overlap, and what each removes in every order they could run in.

Documents are counted by the set of filters they fail, their mask.  The orders are ranked lexicographically (their
Lehmer rank).  A document leaves at the first filter it fails, so all orders that begin with the same passed
filters and then that one remove it at the same step, and these orders are one interval of ranks.  Counts are added
where an interval begins and taken off where it ends; running sums over the ranks then give every order's totals,
and documents are read once, however many orders there are.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.llm.storage import stored

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
TEXT_RULES = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "over 2 % capital letters",
    "D": "holds one of #$%&*|",
}
COPY_RULE = "E"


def failed_text_rules(text: str | None) -> int:
    """The rules of ``TEXT_RULES`` that a text fails: bit i stands for the i-th.  A null text is empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
             100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 2 * len(text),
             len(raw.translate(None, SYMBOLS)) < len(raw))
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def document_masks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``mask``: the rules each document fails, the fifth being that it is a copy.

    A copy has the same text as a document of a smaller id.  A document without an id has no smaller one, so it
    is no copy; nor are rows that repeat an id and text.  Null texts are empty and copies of each other.
    """

    @F.pandas_udf("mask int, name_a long, name_b long")
    def judge(texts: pd.Series) -> pd.DataFrame:
        digests = b"".join(xxhash.xxh3_128_digest((t or "").encode("utf-8", "surrogatepass")) for t in texts)
        names = np.frombuffer(digests, dtype="<i8").reshape(-1, 2)
        return pd.DataFrame({"mask": [failed_text_rules(t) for t in texts], "name_a": names[:, 0],
                             "name_b": names[:, 1]})

    kept = [c for c in docs.columns if c not in (text_col, "mask")]
    judged = docs.withColumn("_judged", judge(text_col)).select(
        *kept, F.col("_judged.mask").alias("_mask"), F.col("_judged.name_a").alias("_a"),
        F.col("_judged.name_b").alias("_b"))
    judged = stored(judged, "judged-texts")
    # Joining on text and id keeps the copies of one text apart, so a text half the corpus repeats is no hot key.
    firsts = judged.groupBy(F.col("_a").alias("_first_a"), F.col("_b").alias("_first_b")).agg(
        F.min(id_col).alias("_first"))
    is_first = ((F.col("_a") == F.col("_first_a")) & (F.col("_b") == F.col("_first_b"))
                & (F.col(id_col) == F.col("_first")))
    copy = F.col("_first").isNull() & F.col(id_col).isNotNull()
    mask = F.col("_mask") + F.when(copy, 1 << len(TEXT_RULES)).otherwise(0)
    return judged.join(firsts, is_first, "left").select(*kept, mask.cast("int").alias("mask"))


def removal_intervals(n_filters: int) -> list[tuple[int, int, int, int]]:
    """For every mask and step, the ranks of the orders that remove its documents there: mask, step, first, stop."""
    found = []

    def extend(mask: int, passed: list[int], first: int) -> None:
        left = [f for f in range(n_filters) if f not in passed]
        size = factorial(len(left) - 1)
        for digit, f in enumerate(left):
            begin = first + digit * size
            if mask >> f & 1:
                found.append((mask, len(passed) + 1, begin, begin + size))
            else:
                extend(mask, [*passed, f], begin)

    for mask in range(1, 1 << n_filters):
        extend(mask, [], 0)
    return found


def count_removals(masks: DataFrame, filters: str = "ABCDE", group_col: str = "part",
                   weights: tuple[str, ...] = ()) -> DataFrame:
    """Per group, order and step: what the step's filter removes and what it leaves.

    ``masks`` has one row per document: ``group_col``, ``mask`` (bit i: fails the i-th filter) and the columns
    ``weights``, numbers to add up over the removed documents.  Filters are named by single letters; there can be
    six at most, as the result has a row for every step of every order.

    Returns ``group_col``, ``filter_order``, ``step`` (from 1), ``kept`` (documents left after it), ``removed``,
    ``redundant`` (fail its filter but left earlier), ``unique_fails`` (fail no other filter), ``<weight>_lost`` for
    each weight, and ``shapley`` (removed by its filter, summed over all orders).  A group without documents has
    no rows; a null group is one of its own, named by an empty string.
    """
    n = len(filters)
    if not 1 <= n <= 6:
        raise ValueError("one to six filters")
    spark, group = masks.sparkSession, "_group"
    sums = ["_docs", *(f"_{w}" for w in weights)]
    counts = masks.groupBy(F.coalesce(group_col, F.lit("")).alias(group), F.col("mask").alias("_mask")).agg(
        F.count(F.lit(1)).alias("_docs"), *(F.sum(F.coalesce(w, F.lit(0))).cast("long").alias(f"_{w}") for w in weights))
    counts = stored(counts, "mask-counts")

    intervals = spark.createDataFrame(removal_intervals(n), "_mask int, _step int, _begin int, _stop int")
    covered = counts.join(F.broadcast(intervals), "_mask")
    ends = [covered.select(group, "_step", F.col(at).alias("_rank"), *((sign * F.col(s)).alias(s) for s in sums))
            for at, sign in (("_begin", 1), ("_stop", -1))]
    every_place = counts.select(group).distinct().select(
        group, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_step"),
        *(F.lit(0).cast("long").alias(s) for s in sums)).withColumn(
        "_rank", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))))
    changes = (ends[0].unionByName(ends[1]).unionByName(every_place).groupBy(group, "_step", "_rank")
               .agg(*(F.sum(s).alias(s) for s in sums)))
    up_to_rank = Window.partitionBy(group, "_step").orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0)
    removed = changes.select(group, "_step", "_rank", *(F.sum(s).over(up_to_rank).alias(s) for s in sums))

    orders = [(rank, step, order[step - 1], "".join(order))
              for rank, order in enumerate(permutations(filters)) for step in range(1, n + 1)]
    steps = spark.createDataFrame(orders, "_rank int, _step int, _filter string, filter_order string")
    fails = spark.createDataFrame([(m, f, m == 1 << i) for m in range(1 << n) for i, f in enumerate(filters)
                                   if m >> i & 1], "_mask int, _filter string, _only boolean")
    failing = counts.join(F.broadcast(fails), "_mask").groupBy(group, "_filter").agg(
        F.sum("_docs").alias("_failing"), F.sum(F.when(F.col("_only"), F.col("_docs")).otherwise(0)).alias("_unique"))
    totals = counts.groupBy(group).agg(F.sum("_docs").alias("_total"))

    so_far = Window.partitionBy(group, "_rank").orderBy("_step").rowsBetween(Window.unboundedPreceding, 0)
    any_order = Window.partitionBy(group, "_filter")
    zero = F.lit(0).cast("long")
    return (removed.join(F.broadcast(steps), ["_rank", "_step"]).join(totals, group)
            .join(failing, [group, "_filter"], "left")
            .select(F.col(group).alias(group_col), "filter_order", F.col("_step").alias("step"),
                    (F.col("_total") - F.sum("_docs").over(so_far)).alias("kept"), F.col("_docs").alias("removed"),
                    (F.coalesce("_failing", zero) - F.col("_docs")).alias("redundant"),
                    F.coalesce("_unique", zero).alias("unique_fails"),
                    *(F.col(f"_{w}").alias(f"{w}_lost") for w in weights),
                    F.sum("_docs").over(any_order).alias("shapley")))
