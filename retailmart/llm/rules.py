"""Quality rules for documents and for the hosts they come from, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.llm.storage import stored

SPACE = r"[ \t\n\x0B\f\r]+"
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures that the rules look at, all long.

    Words are runs of anything but ASCII white space.  ``n_words`` counts them, ``word_chars`` their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, ``n_repeat_words`` the words in eight-word windows that the text has twice or more, first
    occurrences included (windows are compared by 64-bit hashes).  A null or empty text has zero of each.
    Columns of these names that are already there are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.drop(*MEASURES).withColumns({
        "_words": F.filter(F.split(text, SPACE), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")) != ""),
        "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long"),
    })
    hashed = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    windows = hashed.withColumn("_windows", F.when(F.size("_hashes") > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("_hashes") - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)))))
    # Sorted by hash, repeated windows stand beside each other.  Most texts have none and skip all this.
    ordered = windows.withColumn("_ordered", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    places = ordered.withColumn("_places", F.array_sort(F.transform(F.filter(
        F.transform("_ordered", lambda x, i: F.struct(x["at"].alias("at"), (
            F.coalesce(F.get("_ordered", i - 1)["hash"] == x["hash"], F.lit(False))
            | F.coalesce(F.get("_ordered", i + 1)["hash"] == x["hash"], F.lit(False))).alias("repeated"))),
        lambda x: x["repeated"]), lambda x: x["at"])))
    # Each repeated window adds its eight words, or those before the next repeated window begins.
    added = F.transform("_places", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_places", i + 1) - at, F.lit(WINDOW))))
    covered = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)
    return (places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
            .drop("_words", "_lines", "_hashes", "_windows", "_ordered", "_places"))


def base_failed(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Whether a measured document is too short or repeats itself too much."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def too_many_symbols(max_symbol_percent: int = 10) -> Column:
    """Whether symbols are a large share of a measured document's characters other than white space."""
    return 100 * F.col("n_symbols") > max_symbol_percent * F.col("word_chars")


def judge_hosts(rows: DataFrame, host_col: str, max_failure_rate: float = 0.5) -> DataFrame:
    """Failure rate of every host, shrunk towards the corpus, and the verdict.

    ``rows`` has ``host_col`` and the boolean ``failed``.  A beta prior is fitted to the hosts' rates by
    their mean and variance, less the variance that small hosts show by chance; each host's rate is then the
    mean of its posterior.  A host with few documents so stays near the corpus's rate.  Returns ``host_col``,
    ``host_failure_rate`` and ``host_kept``; a null host is one host like others.
    """
    hosts = rows.groupBy(host_col).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("k"))
    rate = F.col("k") / F.col("n")
    seen = hosts.agg(F.sum("k").alias("k"), F.sum("n").alias("n"), F.var_pop(rate).alias("variance"),
                     F.avg(1 / F.col("n")).alias("per_document")).first()
    mean = min(max((seen["k"] or 0) / max(seen["n"] or 0, 1), 1e-6), 1 - 1e-6)
    between = max((seen["variance"] or 0.0) - mean * (1 - mean) * (seen["per_document"] or 0.0), 1e-6)
    strength = max(mean * (1 - mean) / between - 1, 1.0)
    shrunk = (F.col("k") + mean * strength) / (F.col("n") + strength)
    return hosts.select(host_col, shrunk.alias("host_failure_rate"), (shrunk <= max_failure_rate).alias("host_kept"))


def apply_rules(docs: DataFrame, host_col: str = "source", text_col: str = "text", min_words: int = 20,
                max_repeat_percent: int = 30, max_host_failure_rate: float = 0.5, max_symbol_percent: int = 10) -> DataFrame:
    """Every document's measures, whether it fails by itself, its host's failure rate, and the verdict ``kept``.

    Returns all columns of ``docs`` but the text.  A document is kept if it passes the base rules and its
    host's shrunk failure rate is at most ``max_host_failure_rate``.  Documents with more than
    ``max_symbol_percent`` % symbols also count as failures of their host, though not by themselves.  Texts are read once: hosts are judged
    on the stored measures.
    """
    measured = with_measures(docs.drop("base_failed", "kept", "host_failure_rate", "host_kept"), text_col)
    rows = stored(measured.drop(text_col).withColumn("base_failed", base_failed(min_words, max_repeat_percent)),
                  "measures")
    failed = F.col("base_failed") | too_many_symbols(max_symbol_percent)
    hosts = judge_hosts(rows.select(host_col, failed.alias("failed")), host_col, max_host_failure_rate)
    hosts = hosts.withColumnRenamed(host_col, "_host")
    judged = rows.join(hosts, F.col(host_col).eqNullSafe(F.col("_host")), "left")
    return judged.select(*rows.columns, "host_failure_rate", (~F.col("base_failed") & F.col("host_kept")).alias("kept"))
