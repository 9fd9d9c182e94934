"""The binned overlap join equals the plain overlap join at any bin size."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from varloom.operators.intervals import overlap_pairs, plain_overlap_pairs
from varloom.operators import annotate as ann


def _pairs(df):
    return sorted((r["id"], r["r_rid"]) for r in df.select("id", "r_rid").collect())


def test_edges(spark):
    left = spark.createDataFrame([(1, "1", 99, 99), (2, "1", 100, 100), (3, "1", 200, 200),
                                  (4, "1", 201, 201), (5, "1", 995, 1005)],
                                 "id int, chrom string, start long, `end` long")
    # BED 1:99-200 is 100-200 in closed form; 900-1100 is a second region.
    right = spark.createDataFrame([(10, "1", 100, 200), (11, "1", 900, 1100)],
                                  "rid int, chrom string, start long, `end` long")
    assert _pairs(overlap_pairs(left, right, 1000)) == [(2, 10), (3, 10), (5, 11)]


intervals = st.lists(st.tuples(st.integers(1, 5000), st.integers(0, 400)), min_size=1, max_size=25)


@settings(max_examples=8, deadline=None)
@given(left=intervals, right=intervals, bin_size=st.sampled_from([7, 100, 1000, 100000]))
def test_binned_equals_plain(spark, left, right, bin_size):
    ldf = spark.createDataFrame([(i, "1", s, s + w) for i, (s, w) in enumerate(left)],
                                "id int, chrom string, start long, `end` long")
    rdf = spark.createDataFrame([(i, "1", s, s + w) for i, (s, w) in enumerate(right)],
                                "rid int, chrom string, start long, `end` long")
    assert _pairs(overlap_pairs(ldf, rdf, bin_size)) == _pairs(plain_overlap_pairs(ldf, rdf))


def test_annotation_keeps_row_count(spark):
    left = spark.createDataFrame([(i, "1", 100 * i, 100 * i + 5) for i in range(50)],
                                 "id int, chrom string, start long, `end` long")
    regions = spark.createDataFrame([("t", "1", 150, 420, "a"), ("t", "1", 300, 301, "b"),
                                     ("t", "1", 300, 301, "b")],
                                    "track string, chrom string, start long, `end` long, name string")
    out = ann.annotate_regions(left, regions, "t")
    assert out.count() == 50
    names = {r["id"]: r["names"] for r in out.collect()}
    assert names[3] == ["a", "b"] and names[0] is None
