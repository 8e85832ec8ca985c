"""A document quality classifier that also weighs the site a document comes from.

A logistic model over words and the text's shape gives each document's own evidence.  Hosts, and paths within
them, get posterior rates of wanted documents by hierarchical empirical Bayes: a path with little evidence is
shrunk towards its host, a host towards the whole corpus.  The site's odds then shift the document's.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.storage import stored

SHAPES = 6
BEGINNINGS = range(3, 8)
REMEMBERED_WORDS = 300_000


@dataclass(frozen=True)
class DocumentModel:
    """Weights of a fitted classifier; at most ``max_features`` words and beginnings, so it is small enough to send to tasks."""

    words: dict[str, int]
    weights: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    bias: float
    base_log_odds: float
    remembered: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def known(self, words: Iterable[str]) -> list[int]:
        """Numbers of the features that some of a text's words have."""
        found: set[int] = set()
        for word in words:
            own = self.remembered.get(word)
            if own is None:
                own = tuple(self.words[f] for f in _word_features(word) if f in self.words)
                if len(self.remembered) >= REMEMBERED_WORDS:
                    self.remembered.clear()
                self.remembered[word] = own
            found.update(own)
        return sorted(found)

    def log_odds(self, text: str | None) -> float:
        """Log odds that a text is wanted."""
        words, shape = _words_and_shape(text)
        shaped = (shape - self.center) / self.scale
        return float(self.weights[self.known(words)].sum() + shaped @ self.weights[len(self.words):] + self.bias)


def _word_features(word: str) -> list[str]:
    """A word and its beginnings, which stand for inflected and compound words too rare to know one by one."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if n <= len(word))]


def _words_and_shape(text: str | None) -> tuple[set[str], np.ndarray]:
    """The distinct words, in lower case without outer punctuation, and the shape of a text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    split = raw.split()
    n, size = max(len(split), 1), max(len(raw), 1)
    letters = len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    plain = len(raw.translate(None, b"#*$%&|<>!"))
    pairs = len(set(zip(split, split[1:])))
    shape = np.array([(size - letters) / size, (size - plain) / size, len(set(split)) / n, (pairs + 1) / n,
                      min(math.log1p(n), 8.0), min(size / n, 40.0)])
    return {w.strip(".,;:!?\"'()") for w in set((text or "").lower().split())}, shape


def _telling_features(words: list[Iterable[str]], wanted: list[int], max_features: int, min_documents: int) -> dict[str, int]:
    """The features whose presence goes most with one of the classes (chi-squared), numbered."""
    seen, good = Counter(), Counter()
    for own, label in zip(words, wanted):
        features = {f for w in own for f in _word_features(w)}
        seen.update(features)
        if label:
            good.update(features)
    total, all_good = len(wanted), sum(wanted)
    strength = {f: (good[f] * total - n * all_good) ** 2 / (n * (total - n + 1))
                for f, n in seen.items() if n >= min_documents}
    return {f: i for i, f in enumerate(sorted(strength, key=lambda f: (-strength[f], f))[:max_features])}


def fit(texts: list[str | None], wanted: list[int], **settings) -> DocumentModel:
    """Fit a logistic model to texts; see :func:`fit_described`."""
    return fit_described([_words_and_shape(t) for t in texts], wanted, **settings)


def fit_described(found: list[tuple[Iterable[str], np.ndarray]], wanted: list[int], max_features: int = 3000, min_documents: int = 4,
        rounds: int = 150, penalty: float = 1e-4) -> DocumentModel:
    """Fit a logistic model to texts' words and shapes by full-batch gradient steps; classes weigh as they come."""
    words = _telling_features([own for own, _ in found], wanted, max_features, min_documents)
    shapes = np.array([shape for _, shape in found])
    center, scale = shapes.mean(axis=0), shapes.std(axis=0) + 1e-3
    shapes = (shapes - center) / scale
    unfitted = DocumentModel(words, np.zeros(0), center, scale, 0.0, 0.0)
    known = [unfitted.known(own) for own, _ in found]
    row = np.repeat(np.arange(len(found)), [len(k) for k in known])
    column = np.fromiter((i for k in known for i in k), dtype=np.int64)
    y = np.array(wanted, dtype=float)
    mean = min(max(y.mean(), 1e-3), 1 - 1e-3)
    weights, bias = np.zeros(len(words) + SHAPES), math.log(mean / (1 - mean))
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, rounds + 1):
        score = np.bincount(row, weights[column], len(y)) + shapes @ weights[len(words):] + bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - y) / len(y)
        slope = np.concatenate([np.bincount(column, error[row], len(words)), error @ shapes]) + penalty * weights
        slope = np.append(slope, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return DocumentModel(words, weights, center, scale, float(bias), math.log(mean / (1 - mean)))


def fit_on_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  wanted_col: str = "wanted", sample_rows: int = 5000) -> DocumentModel:
    """Fit on at most ``sample_rows`` labelled documents, those whose ids come first by hash.

    ``labels`` has ``id_col`` and ``wanted_col`` (0 or 1).  Tasks read the drawn texts whole and hand on their
    distinct words, so the driver never holds a long text, and it holds each word once for all texts.  Without
    labelled documents every text gets even odds.
    """
    drawn = (labels.where(F.col(wanted_col).isNotNull() & F.col(id_col).isNotNull())
             .groupBy(id_col).agg(F.min(wanted_col).alias("_wanted"))
             .orderBy(F.xxhash64(id_col), id_col).limit(sample_rows))

    @F.pandas_udf("words string, shape array<double>")  # a space follows every word
    def describe(texts: pd.Series) -> pd.DataFrame:
        found = [_words_and_shape(t) for t in texts]
        return pd.DataFrame({"words": ["".join(f"{w} " for w in sorted(words)) for words, _ in found], "shape": [shape for _, shape in found]})

    texts = docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(drawn), id_col).limit(sample_rows)
    rows = texts.select("_wanted", describe("_text").alias("_found")).select("_wanted", "_found.*").collect()
    if not rows:
        return DocumentModel({}, np.zeros(SHAPES), np.zeros(SHAPES), np.ones(SHAPES), 0.0, 0.0)
    one: dict[str, str] = {}
    described = [(r["shape"], [one.setdefault(w, w) for w in r["words"].split(" ")[:-1]], r["_wanted"]) for r in rows]
    described.sort()
    return fit_described([(words, np.array(shape)) for shape, words, _ in described], [wanted for *_, wanted in described])


def _prior_strength(groups: DataFrame, mean: str) -> float:
    """How many documents the group above counts as, from how far groups' rates spread around its rate.

    ``groups`` has ``n``, ``good`` and the rate above in column ``mean``.  The spread that small groups show
    by chance is taken off first.
    """
    rate = F.col("good") / F.col("n")
    m = F.col(mean)
    seen = groups.agg(F.avg((rate - m) ** 2).alias("spread"), F.avg(m * (1 - m)).alias("single"),
                      F.avg(m * (1 - m) / F.col("n")).alias("chance")).first()
    if seen["single"] is None:
        return 1.0
    return min(max(seen["single"] / max(seen["spread"] - seen["chance"], 1e-4) - 1, 1.0), 1e4)


def score(docs: DataFrame, model: DocumentModel, host_col: str = "source", path_col: str = "lang",
          text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Every document's evidence, its site's posterior rates, and the verdict.

    Returns all columns of ``docs`` but the text, with ``document_probability`` (the classifier alone),
    ``host_rate`` and ``path_rate`` (posterior rates of wanted documents), ``quality`` (the probability with the
    site's odds instead of the corpus's) and ``kept`` (``quality`` at least ``threshold``).  Rates come from all
    documents, less the judged one's own evidence.  Null hosts and paths are sites of their own.  A null text
    is judged as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def log_odds(texts: pd.Series) -> pd.Series:
        own = shared.value
        return pd.Series([own.log_odds(t) for t in texts], dtype="float64")

    added = ["document_probability", "host_rate", "path_rate", "quality", "kept"]
    scored = docs.drop(*added).withColumn("_odds", log_odds(F.col(text_col))).drop(text_col)
    rows = stored(scored.withColumn("document_probability", 1 / (1 + F.exp(-F.col("_odds")))), "evidence")
    paths = rows.groupBy(F.col(host_col).alias("_host"), F.col(path_col).alias("_path")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("document_probability").alias("good"))
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    whole = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = min(max((whole["good"] or 0.0) / max(whole["n"] or 0, 1), 1e-3), 1 - 1e-3)
    host_prior = _prior_strength(hosts.withColumn("above", F.lit(overall)), "above")
    shrunk = hosts.select(F.col("_host").alias("_of"), F.col("n").alias("_host_n"), F.col("good").alias("_host_good"),
                          ((F.col("good") + host_prior * overall) / (F.col("n") + host_prior)).alias("above"))
    sites = paths.join(shrunk, F.col("_host").eqNullSafe(F.col("_of")))
    path_prior = _prior_strength(sites, "above")
    sites = sites.withColumnsRenamed({"n": "_n", "good": "_good", "above": "_above"})
    own = F.col("document_probability")
    host_rate = (F.col("_host_good") - own + host_prior * overall) / (F.col("_host_n") - 1 + host_prior)
    path_rate = (F.col("_good") - own + path_prior * F.col("host_rate")) / (F.col("_n") - 1 + path_prior)
    odds = F.col("_odds") + F.log(F.col("path_rate") / (1 - F.col("path_rate"))) - math.log(overall / (1 - overall))
    judged = (rows.join(sites, F.col(host_col).eqNullSafe(F.col("_host")) & F.col(path_col).eqNullSafe(F.col("_path")))
              .withColumn("host_rate", _inside(host_rate)).withColumn("path_rate", _inside(path_rate))
              .withColumn("quality", 1 / (1 + F.exp(-odds))))
    return judged.select(*[c for c in docs.columns if c not in (*added, text_col)], *added[:-1],
                         (F.col("quality") >= threshold).alias("kept"))


def keep_wanted(docs: DataFrame, model: DocumentModel, id_col: str = "doc_id", host_col: str = "source",
                path_col: str = "lang", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that :func:`score` rejects; columns as they came."""
    keyed = docs.select(id_col, host_col, path_col, text_col, F.xxhash64(text_col).alias("_text_hash"))
    judged = score(keyed, model, host_col, path_col, text_col, threshold)
    rejected = judged.where("not kept").select(F.col(id_col).alias("_id"), F.col("_text_hash").alias("_hash"))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash"))
    return docs.join(rejected, same, "left_anti")


def _inside(rate):
    """A rate kept off 0 and 1, where odds are infinite."""
    return F.greatest(F.least(rate, F.lit(1 - 1e-3)), F.lit(1e-3))
