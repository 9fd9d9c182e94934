"""Text quality from weak labels.

Simple rules vote on every text or abstain. Expectation-maximisation over the
counts of vote patterns estimates how accurate each rule is, which gives each
pattern a probability of good quality. A linear scorer over hashed token
shapes is then fitted to these probabilities and scores all texts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varloom.llm.linear import fit_logistic, sigmoid
from varloom.llm.texts import documents, text_function

HASHED_FEATURES = 1 << 14
# Most documents the scorer is fitted on; they are chosen by a hash of the id. The votes of all are counted.
SAMPLE_ROWS = 20_000
EM_ROUNDS = 200
# A letter becomes a or A, a digit 0; runs of one kind count as one.
SHAPES = bytes(97 if b >= 128 or 97 <= b <= 122 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b for b in range(256))
RUNS = re.compile(rb"([aA0])\1+")


def shapes(text: str) -> list[bytes]:
    return RUNS.sub(rb"\1", text.encode().translate(SHAPES)).split()


def _between(value: float, good: float, bad: float) -> int:
    """1 on the good side, -1 on the bad side, 0 between."""
    if good < bad:
        return (value <= good) - (value >= bad)
    return (value >= good) - (value <= bad)


#: What the rules look at, in the order of their votes.
RULES = ("few symbols", "few capitals", "no stuttering", "no dominant word", "words rather than marks",
         "single punctuation", "enough words", "varied words")


def votes(text: str, kinds: list[bytes]) -> tuple[int, ...]:
    """Each rule's vote: 1 good, -1 bad, 0 no opinion. A text without words is bad by every rule."""
    words = text.lower().split()
    if not words:
        return (-1,) * len(RULES)
    n = len(words)
    letters = sum(kind.count(b"a") + kind.count(b"A") for kind in kinds)
    marks = sum(len(kind) for kind in kinds) - letters - sum(kind.count(b"0") for kind in kinds)
    counts = Counter(words)
    repeats = sum(a == b for a, b in zip(words, words[1:])) / n
    plain = sum(1 for kind in kinds if b"a" in kind or b"A" in kind or b"0" in kind)
    double = sum(1 for kind in kinds if len(kind) > 2 and kind[-1] == kind[-2])
    capital = sum(1 for kind in kinds if b"A" in kind and b"a" not in kind)
    return (
        _between(marks / n, 0.35, 0.8),
        _between(capital / n, 0.1, 0.4),
        _between(repeats, 0.02, 0.1),
        _between(max(counts.values()) / n, 0.12, 0.3) if n >= 20 else 0,
        _between(plain / n, 0.95, 0.85),
        _between(double / n, 0.02, 0.15),
        _between(n, 30, 4),
        _between(len(counts) / min(n, 400), 0.35, 0.15) if n >= 20 else 0,
    )


def hashed(kinds: list[bytes], text: str) -> tuple[list[int], list[float]]:
    """Hashed shares of token shapes, and of tokens that repeat the one before."""
    tokens = text.split()
    counts = Counter(kinds)
    counts[b"repeat"] = sum(a == b for a, b in zip(tokens, tokens[1:]))
    sums: dict[int, float] = {}
    for kind, n in counts.items():
        at = zlib.crc32(kind) % HASHED_FEATURES
        sums[at] = sums.get(at, 0.0) + (n / max(len(tokens), 1)) ** 0.5
    return list(sums), list(sums.values())


def label_model(patterns: dict[tuple[int, ...], int], rounds: int = EM_ROUNDS) -> dict[tuple[int, ...], float]:
    """Probability of good quality for each vote pattern, from the number of texts with each.

    Each rule has its own chances of voting good, bad or neither on good and
    on bad texts, estimated without labels from how the rules agree; the
    start is the share of good votes.
    """
    if not patterns:
        return {}
    table = np.array(list(patterns), np.int64) + 1
    weight = np.array(list(patterns.values()), np.float64)
    good = 0.1 + 0.8 * ((table == 2).sum(1) + 0.5) / ((table != 1).sum(1) + 1)
    votes_cast = np.eye(3)[table]
    for _ in range(rounds):
        logs = []
        for side in (good, 1 - good):
            mass = (weight * side) @ votes_cast.reshape(len(table), -1) + 1
            chance = mass.reshape(-1, 3) / mass.reshape(-1, 3).sum(1, keepdims=True)
            logs.append(np.log((weight * side).sum() + 1) + (votes_cast * np.log(chance)).sum((1, 2)))
        good = sigmoid(logs[0] - logs[1])
    return dict(zip(patterns, good.tolist()))


def _votes_of(texts: list[str]) -> list[list[int]]:
    return [list(votes(text, shapes(text))) for text in texts]


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights of the hashed scorer; the votes of all texts are counted, ``sample_rows`` texts fit the scorer."""
    vote = text_function(lambda: _votes_of, "array<int>")
    counted = docs.select(vote(text_col).alias("votes")).groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()
    good = label_model({tuple(row["votes"]): row["n"] for row in counted})
    chosen = docs.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(sample_rows).distinct()
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)

    def featured(texts: list[str]) -> list[tuple]:
        rows = []
        for text in texts:
            kinds = shapes(text)
            rows.append((*hashed(kinds, text), good[votes(text, kinds)]))
        return rows

    found = text_function(lambda: featured, "at array<int>, value array<double>, good double")
    rows = sample.select(found(text_col).alias("found")).select("found.*").collect()
    return fit_logistic([(row["at"], row["value"]) for row in rows], np.array([row["good"] for row in rows]), HASHED_FEATURES)


def quality(weights: np.ndarray, text_col: str = "text"):
    """Column of the probability that a text is of good quality; null is the empty text."""
    def score(texts: list[str]) -> list[float]:
        sums = []
        for text in texts:
            at, value = hashed(shapes(text), text)
            sums.append(float(weights[at] @ np.array(value)) + weights[-1])
        return sigmoid(np.array(sums)).tolist()
    return text_function(lambda: score, "double")(text_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = documents(spark, data_dir)
    scored = docs.select("doc_id", quality(fit(docs)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)
