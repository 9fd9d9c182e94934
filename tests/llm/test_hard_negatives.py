import math
import random

import pytest
from pyspark.sql import functions as F

from varloom.llm import hard_negatives as mining
from varloom.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, norm int"


def plain_result(rows, every):
    valid = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor, label, own in valid:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, other, v in valid if i != anchor)
        for minus, positive, _ in [row for row in scored if row[2] == label][:5]:
            close = [row for row in scored if row[2] != label and -50 * minus <= -100 * row[0] <= -95 * minus][:3]
            found |= {(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(close, 1)}
    return found


def clustered(count, size=12):
    random.seed(count)
    centres = [[random.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = [(i, [x + random.gauss(0, 0.3) for x in random.choice(centres)], random.randrange(3)) for i in range(count)]
    # Repeated vectors, so that scores tie.
    return rows + [(count + i, rows[i % 7][1], i % 3) for i in range(60)]


@pytest.mark.parametrize("anchors_at_once", [20_000, 30])
def test_matches_brute_force(spark, monkeypatch, anchors_at_once):
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", anchors_at_once)
    monkeypatch.setattr(mining, "ANCHORS_IN_BLOCK", 16)
    monkeypatch.setattr(mining, "ROWS_IN_BLOCK", 20)
    odd = [(1000, None, 1), (1005, [1.0, None], 1), (1010, [float("nan")] * 12, 2), (1015, [float("inf")] * 12, 2),
           (1020, [0.5] * 12, None), (1025, [0.0] * 12, 0), (1030, [], 1), (1035, [1.5, 0.5], 2), (1040, [-1.0] * 12, 7)]
    rows = clustered(300) + odd
    table = spark.createDataFrame([(*row, "x", 1) for row in rows + rows[:20]], SCHEMA.replace("float", "double"))
    found = hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == plain_result(rows, 5)


def test_far_blocks_are_not_scored(monkeypatch):
    import numpy as np
    import pyarrow as pa
    numbers = np.array([[100.0, 0.0], [0.0, 100.0]])
    angles = mining._angles(numbers, np.linalg.norm(numbers, axis=1), numbers)
    anchors = pa.table({"vec_id": [0], "label": [1], "norm": [100.0], "numbers": [[100.0, 0.0]], "angles": [list(angles[0])]})
    search = mining.Search(anchors, np.array([[5000]]), np.array([[9000]]), False, 3)
    monkeypatch.setattr(mining, "_product", lambda a, b: pytest.fail("scored a block out of reach"))
    search.add(np.array([1]), np.array([2]), numbers[1:], np.array([100.0]), angles[1:])


def test_empty_tables_and_large_numbers(spark):
    table = spark.createDataFrame([(0, [3e6, 1.0], 1, "", 0), (1, [3e6, 0.5], 1, "", 0), (2, [2e6, 3.0], 2, "", 0),
                                   (3, [1e30, 0.0], 2, "", 0)], SCHEMA.replace("float", "double"))
    found = hard_negatives(table, F.col("vec_id") == 0).collect()
    high, low = 768_000_000 ** 2 + 256 * 128, 768_000_000 * 512_000_000 + 256 * 768
    assert [tuple(row) for row in found] == [(0, 1, 1, 2, high, low)]
    assert hard_negatives(table.where("false"), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(table, F.col("vec_id") == 9).count() == 0
