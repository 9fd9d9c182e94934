"""Toxicity classifier regularised by counterfactual identity terms.

The features are words and word beginnings that occur unevenly in toxic and
other documents. While fitting, every labelled document that mentions an
identity group is paired with a copy in which the group is swapped for
another, and a change of the score between the two is penalised, so that
naming a group alone does not make a text toxic.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.linear import fit_logistic, sigmoid
from varloom.llm.texts import documents, saved, text_function, text_rows

WORD = re.compile(r"\w+")
BEGINNINGS = (3, 4, 5, 6)
# Most labelled documents the classifier is fitted on; they are chosen by a hash of the id.
SAMPLE_ROWS = 30_000
MAX_FEATURES = 4096
LEAST_DOCUMENTS = 4
# A feature's document frequencies must differ by so many standard errors; among a million, chance rarely gives more.
LEAST_ERRORS = 5.0
INVARIANCE = 10.0
COUNTED_AT_ONCE = 500_000

# Interchangeable names of groups of people, by language and kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("immigrants", "refugees", "citizens"), ("deaf", "blind", "disabled"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
OTHER_GROUP = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}


def features(words: set[str]) -> set[str]:
    """The words, and their beginnings marked by a trailing hyphen."""
    return words | {word[:n] + "-" for word in words for n in BEGINNINGS if len(word) > n}


def _count_features(parts):
    counts = defaultdict(Counter)
    for rows in parts:
        for toxic, text in rows:
            counts[toxic].update(features(set(WORD.findall((text or "").lower()))))
        if sum(map(len, counts.values())) > COUNTED_AT_ONCE:
            yield [(feature, toxic, n) for toxic, found in counts.items() for feature, n in found.items()]
            counts.clear()
    yield [(feature, toxic, n) for toxic, found in counts.items() for feature, n in found.items()]


def choose_features(sample: DataFrame, most: int = MAX_FEATURES) -> list[str]:
    """The features whose document frequencies differ most between the labels, in standard errors."""
    totals = {row["toxic"]: row["n"] for row in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        return []
    counts = text_rows(sample.select("toxic", "text"), _count_features, "feature string, toxic int, n bigint")
    both = counts.groupBy("feature").agg(
        F.coalesce(F.sum(F.when(F.col("toxic") == 1, F.col("n"))), F.lit(0)).alias("a"),
        F.coalesce(F.sum(F.when(F.col("toxic") == 0, F.col("n"))), F.lit(0)).alias("b"))
    share = (F.col("a") + F.col("b") + 1) / (toxic + other + 2)
    gap = (F.col("a") / toxic - F.col("b") / other) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / other))
    best = both.where((F.col("a") + F.col("b") >= LEAST_DOCUMENTS) & (F.abs(gap) >= LEAST_ERRORS)).orderBy(F.abs(gap).desc(), "feature").limit(most)
    return [row["feature"] for row in best.select("feature").collect()]


class ToxicityModel:
    def __init__(self, names: list[str], weights: np.ndarray):
        self.bias = float(weights[-1])
        self.words = {n: float(w) for n, w in zip(names, weights) if not n.endswith("-")}
        self.beginnings = {n[:-1]: float(w) for n, w in zip(names, weights) if n.endswith("-")}

    def score(self, texts: list[str]) -> list[float]:
        """Probability of the label 1 for each text; the empty text has that of the intercept."""
        scores = []
        for text in texts:
            words = set(WORD.findall(text.lower()))
            begun = {word[:n] for n in BEGINNINGS for word in words if len(word) > n}
            scores.append(self.bias + sum(self.words[w] for w in self.words.keys() & words)
                          + sum(self.beginnings[b] for b in self.beginnings.keys() & begun))
        return sigmoid(np.array(scores)).tolist()


def _indexed(names: list[str]):
    """Feature numbers of a text and of its copy with swapped groups (null without any group)."""
    index = {name: i for i, name in enumerate(names)}

    def work(texts: list[str]) -> list[tuple]:
        found = []
        for text in texts:
            words = set(WORD.findall(text.lower()))
            own = sorted(index[f] for f in features(words) & index.keys())
            swapped = None
            if words & OTHER_GROUP.keys():
                swapped = sorted(index[f] for f in features({OTHER_GROUP.get(w, w) for w in words}) & index.keys())
            found.append((own, swapped))
        return found
    return work


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, invariance: float = INVARIANCE) -> ToxicityModel:
    """Fit on at most ``sample_rows`` of ``labels(doc_id, toxic)`` with their texts from ``docs(doc_id, text)``.

    Labels other than 0 and 1 are left out. Without labels of both kinds every
    text scores one half.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # Bounded by sample_rows, so the texts are not shuffled to find their labels.
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "labelled")
    names = choose_features(sample)
    if not names:
        return ToxicityModel([], np.zeros(1))
    found = text_function(lambda: _indexed(names), "own array<int>, swapped array<int>")
    rows = sample.select("toxic", found("text").alias("found")).select("toxic", "found.*").collect()
    ones = [(row["own"], [1.0] * len(row["own"])) for row in rows]
    changes = [(row["own"] + row["swapped"], [1.0] * len(row["own"]) + [-1.0] * len(row["swapped"]))
               for row in rows if row["swapped"] is not None]
    labelled = np.array([row["toxic"] for row in rows], np.float64)
    return ToxicityModel(names, fit_logistic(ones, labelled, len(names), differences=changes, invariance=invariance))


def toxicity(model: ToxicityModel, text_col: str = "text"):
    """Column of the probability that a text is toxic; null is the empty text."""
    return text_function(lambda: model.score, "double")(text_col)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training, by a fifth of the checksums of its id."""
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(5)) == 0


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
