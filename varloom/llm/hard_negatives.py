"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Vectors are scored by the inner product of whole numbers, so all results are
exact. Every row is stored with its angles to a few reference directions. By
the triangle inequality, two angles to one direction bound the angle between
two rows, and with their norms the score. Rows lie in blocks of near angles;
an anchor is scored against a block only if the bounds overlap the scores it
still looks for.

Anchors are handled a bounded number at a time. They go to every task, each of
which reads its own rows once and hands on its best few for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.llm.texts import saved

SCALE = 256
# Rows whose directions serve as references.
DIRECTIONS = 8
# Anchors sent to the tasks at once, about.
ANCHORS_AT_ONCE = 20_000
# Rows and anchors scored at once; their scores take 8 bytes for each pair.
ROWS_IN_BLOCK = 512
ANCHORS_IN_BLOCK = 1024
# Scores of longer vectors might not fit a long.
MOST_NORM = 2.0 ** 31
# Below this, sums of whole numbers are exact as doubles.
MOST_EXACT = 2.0 ** 53

ROW = "vec_id bigint, label int, numbers array<double>, norm double, nearest int, angle double, angles array<double>"
FOUND = "anchor_id bigint, place int, vec_id bigint, score bigint"


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists as the rows of a matrix; short ones are filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), max(sizes, default=0)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


def _angles(numbers: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of every row to every direction; the zero vector stands at right angles to all."""
    lengths = norms[:, None] * np.linalg.norm(directions, axis=1)
    return np.arccos(np.clip(_product(numbers, directions) / np.where(lengths > 0, lengths, 1), -1, 1))


def _described(directions: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _matrix(batch["numbers"])
            norms = np.linalg.norm(numbers, axis=1)
            angles = _angles(numbers, norms, directions)
            nearest = angles.argmin(axis=1)
            yield pa.record_batch({
                "vec_id": batch["vec_id"], "label": batch["label"], "numbers": batch["numbers"], "norm": norms,
                "nearest": nearest.astype(np.int32), "angle": angles[np.arange(len(angles)), nearest],
                "angles": pa.array(list(angles), pa.list_(pa.float64()))})
    return run


def stored_vectors(vectors: DataFrame, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """Vectors as whole numbers with their norms and angles, written in order of their nearest direction.

    Left out are rows without a label, a vector or one of its components, with
    a component that is not finite, or with a norm of 2^31 or more after
    scaling. Repeated rows count once.
    """
    numbers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = (vectors.where(F.col(label_col).isNotNull() & F.forall(vector_col, lambda x: F.abs(x) < float("inf")))
            .select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).cast("int").alias("label"),
                    numbers.alias("numbers")).distinct())
    # The rows whose ids hash lowest: a fixed sample, so that directions lie where rows do.
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(DIRECTIONS).select("numbers").toArrow()
    directions = _matrix(sample["numbers"].combine_chunks())
    if not len(directions):
        return rows.sparkSession.createDataFrame([], ROW)
    return saved(rows.mapInArrow(_described(directions), ROW).where(F.col("norm") < MOST_NORM)
                 .repartitionByRange("nearest", "angle").sortWithinPartitions("nearest", "angle"), "vectors")


class Search:
    """The best rows for each anchor and each of its score ranges, over the rows given so far.

    ``low`` and ``high`` hold one range of scores per anchor and place. Rows
    must have the anchor's label, or another one. The highest ``most`` scores
    stay; of equal ones the smaller id.
    """

    def __init__(self, anchors: pa.Table, low: np.ndarray, high: np.ndarray, same_label: bool, most: int):
        self.ids, self.labels, self.norms = (anchors[name].to_numpy() for name in ("vec_id", "label", "norm"))
        self.numbers, self.angles = (_matrix(anchors[name].combine_chunks()) for name in ("numbers", "angles"))
        self.low, self.high, self.same_label, self.most = low.copy(), high, same_label, most
        nothing = np.zeros(0, np.int64)
        self.best = {first: (nothing, nothing, nothing) for first in range(0, len(self.ids), ANCHORS_IN_BLOCK)}

    def _in_reach(self, part: slice, norms: np.ndarray, angles: np.ndarray) -> np.ndarray:
        """Which anchors may have a score within one of their ranges with some row of a block."""
        nearest, farthest = angles.min(axis=0), angles.max(axis=0)
        own = self.angles[part]
        least = np.maximum(np.maximum(nearest - own, own - farthest), 0).max(axis=1)
        most = np.minimum(own + farthest, np.pi).min(axis=1)
        ends = self.norms[part, None] * [norms.min(), norms.max()]
        # Angles are exact to about 1e-8, which moves a score by this much at most.
        slack = 1 + 1e-7 * ends[:, 1:]
        upper = (ends * np.cos(least)[:, None]).max(axis=1, keepdims=True) + slack
        lower = (ends * np.cos(most)[:, None]).min(axis=1, keepdims=True) - slack
        return np.flatnonzero(((upper >= self.low[part]) & (lower <= self.high[part])).any(axis=1))

    def add(self, ids: np.ndarray, labels: np.ndarray, numbers: np.ndarray, norms: np.ndarray, angles: np.ndarray) -> None:
        """Score a block of rows."""
        for first in self.best:
            part = slice(first, first + ANCHORS_IN_BLOCK)
            chosen = first + self._in_reach(part, norms, angles)
            if not len(chosen):
                continue
            own = self.numbers[chosen]
            exact = self.norms[chosen].max() * norms.max() < MOST_EXACT
            scores = _product(own, numbers) if exact else _product(own.astype(np.int64), numbers.astype(np.int64))
            fits = ((self.labels[chosen, None] == labels) == self.same_label) & (self.ids[chosen, None] != ids)
            found = [self.best[first]]
            for place in range(self.low.shape[1]):
                hits = fits & (scores >= self.low[chosen, place, None]) & (scores <= self.high[chosen, place, None])
                anchor, row = np.nonzero(hits)
                found.append((chosen[anchor] * self.low.shape[1] + place, scores[anchor, row].astype(np.int64), ids[row]))
            if any(len(slots) for slots, _, _ in found[1:]):
                self._keep(first, *map(np.concatenate, zip(*found)))

    def _keep(self, first: int, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        order = np.lexsort((ids, -scores, slots))
        slots, scores, ids = slots[order], scores[order], ids[order]
        rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
        # Rows below the last of a full list are not looked for any more.
        full = rank == self.most - 1
        self.low.reshape(-1)[slots[full]] = scores[full]
        stay = rank < self.most
        self.best[first] = slots[stay], scores[stay], ids[stay]

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_IN_BLOCK):
                block = batch.slice(at, ROWS_IN_BLOCK)
                self.add(*(block[name].to_numpy() for name in ("vec_id", "label")), _matrix(block["numbers"]),
                         block["norm"].to_numpy(), _matrix(block["angles"]))
        for slots, scores, ids in self.best.values():
            anchor, place = np.divmod(slots, self.low.shape[1])
            yield pa.record_batch({"anchor_id": self.ids[anchor], "place": place.astype(np.int32), "vec_id": ids, "score": scores})


def _search(rows: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, same_label: bool, most: int) -> DataFrame:
    """The best rows over all tasks, with their ``rank`` from 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from Search(anchors, low, high, same_label, most).run(batches)

    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _mined(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    limit = np.full((anchors.num_rows, 1), np.iinfo(np.int64).max)
    nearest = saved(_search(rows, anchors, -limit, limit, True, positives)
                    .select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"),
                            F.col("score").alias("positive_score")), "positives")
    known = nearest.toArrow()
    row_of = {anchor: row for row, anchor in enumerate(anchors["vec_id"].to_pylist())}
    at = [row_of[anchor] for anchor in known["anchor_id"].to_pylist()], known["place"].to_numpy() - 1
    scores = known["positive_score"].to_numpy()
    # An empty range where an anchor has fewer positives.
    low, high = np.ones((2, anchors.num_rows, positives), np.int64) * np.array([1, 0])[:, None, None]
    low[at] = [-(-least * score // 100) for score in scores.tolist()]
    high[at] = [most * score // 100 for score in scores.tolist()]
    found = _search(rows, anchors, low, high, False, negatives).withColumn("place", F.col("place") + 1)
    return saved(found.join(nearest, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score")), "hard-negatives")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for every anchor.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id`` and ``label``. An anchor's positives are the
    highest scoring other rows of its label. For each of them, the negatives
    are the highest scoring rows of other labels whose score is ``least`` to
    ``most`` per cent of the positive's. Smaller ids come first among equal
    scores. Ids are taken to be unique, apart from repeated rows, which count
    once; vectors of unequal length are compared as if the shorter ended in
    zeros. An empty table, or one without anchors, gives no rows.
    """
    rows = stored_vectors(vectors)
    anchors = rows.where(is_anchor)
    passes = anchors.count() // ANCHORS_AT_ONCE + 1
    parts = []
    for number in range(passes):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow()
        parts.append(_mined(rows, chosen, positives, negatives, least, most))
    return reduce(DataFrame.unionByName, parts)
