"""Plan shape: no nested-loop or Cartesian joins, and no shuffle in single-variant models."""

import pytest

from varloom.jobs import annotation, cohort, inheritance, reports
from varloom.plans.sizing import LIMIT_CONF


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [inheritance.trio_de_novo, inheritance.trio_recessive,
                                 inheritance.trio_dominant, inheritance.trio_clinvar,
                                 inheritance.family_shared_hom, inheritance.family_shared_het,
                                 inheritance.couple_shared_het, inheritance.best_candidates,
                                 cohort.attach_relatives, cohort.extract_sample])
def test_single_variant_models_do_not_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Exchange" not in plan


@pytest.mark.parametrize("job", [annotation.annotate_exact, annotation.annotate_regions,
                                 annotation.annotate_panels, annotation.annotate_region_scores,
                                 annotation.combine_hits, cohort.filter_by_keys,
                                 cohort.filter_by_genes, inheritance.trio_compound_het,
                                 cohort.twin_discordant, cohort.intersect_affected])
def test_joins_have_equality_keys(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns(spark, sf001):
    df = inheritance.filter_pass(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "calls" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters" in plan


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """A stand-in for a session, made up for the test: only conf and context."""

    def __init__(self, master, conf=(), checkpoint_dir=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master, checkpoint_dir)


def test_checkpoint_folder_rules():
    from varloom.session import ensure_checkpoint_dir
    shared = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert ensure_checkpoint_dir(shared) == "hdfs:///shared/ckpt"
    assert shared.sparkContext.getCheckpointDir() == "hdfs:///shared/ckpt"
    with pytest.raises(ValueError):
        ensure_checkpoint_dir(_Session("yarn"))
    local = _Session("local[4]")
    made = ensure_checkpoint_dir(local)
    assert made and local.conf.get("spark.checkpoint.dir") == made


@pytest.mark.parametrize("job", [reports.trio_report, reports.couple_report, cohort.clinvar_carrier_screen])
def test_small_sides_are_broadcast_by_their_own_size(spark, sf001, job):
    """The estimate for the few genes or alleles follows the whole input; their stored rows fit the limit."""
    spark.conf.set(LIMIT_CONF, "100000")
    try:
        plan = _plan(job(spark, sf001)).split("Initial Plan")[-1]
    finally:
        spark.conf.unset(LIMIT_CONF)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
