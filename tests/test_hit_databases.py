"""Hit databases that are too large to broadcast; all rows are made up for the tests."""

import random

import pytest

from varloom.operators.annotate import annotate_hits, combine_hits, seen_hits
from varloom.plans.sizing import LIMIT_CONF

ALLELES = "chrom string, start long, end long, ref string, alt string"
HITS = "line_no long, db string, value string, chrom string, start long, end long, ref string, obs string"


@pytest.fixture
def large_database(spark):
    """20,000 hit lines over 5,000 identities, of which the cohort holds 50; some are repeated in a later line."""
    random.seed(6)
    lines = [(i, random.choice("de"), f"v{i}", "1", at, at, "A", "C") for i, at in enumerate(random.choices(range(5000), k=20_000))]
    spark.conf.set(LIMIT_CONF, "20000")
    yield spark.createDataFrame([(*((str(at % 2 + 1)), at, at), "A", "C") for at in range(0, 5000, 50)], ALLELES), spark.createDataFrame(lines, HITS), lines
    spark.conf.unset(LIMIT_CONF)


def test_hits_of_other_alleles_are_dropped_early(large_database):
    alleles, hits, lines = large_database
    wanted = {line for line in lines if line[4] % 50 == 0 and line[4] % 2 == 0}
    left = {tuple(row) for row in seen_hits(hits, alleles).collect()}
    assert wanted <= left and len(left - wanted) < 1000


def test_last_values_come_from_one_shuffle_of_the_hits(spark, large_database):
    alleles, hits, lines = large_database
    last = {(line[1], line[4]): line[2] for line in lines}
    found = {row.start: (row.chrom, row.d, row.e) for row in combine_hits(alleles, hits, ["e", "d"]).collect()}
    assert found == {at: (str(at % 2 + 1), *(last.get((db, at), "") if at % 2 == 0 else "" for db in "de")) for at in range(0, 5000, 50)}
    annotated = annotate_hits(alleles, hits, "d")
    assert {row.start: row.value for row in annotated.collect()} == {at: last.get(("d", at)) if at % 2 == 0 else None for at in found}
    plan = annotated._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    # One exchange each for the alleles and the hits, and one for the bitmap's parts.
    assert plan.count("Exchange hashpartitioning") == 3
