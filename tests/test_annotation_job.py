"""The annotation job agrees, column by column, with each source's plain-SQL statement.

The job folds every source into one plan over the distinct allele identities;
here each annotation column is recomputed on its own by DuckDB over the same
tables and compared row by row, so a mistake in the fold (a wrong join key, a
lost or repeated row, a wrong default) shows up even where the sources'
individual results are right.
"""

import glob
import math
import os

import duckdb
import pytest

from varloom.jobs import annotation as ann_jobs
from varloom.jobs import cohort as coh_jobs
from varloom.jobs import reports
from varloom.jobs import sql_fragments as q
from varloom.plans.annotation import HIT_COLUMN_NAMES

IDENT = ["chrom", "start", "end", "ref", "obs"]


def _duck(data_dir):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    job = reports.annotate_vcf(spark, data_dir).drop("calls", "info").toPandas()
    return job, _duck(data_dir)


def _by(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.to_dict("records")}


def test_one_row_per_concrete_allele(both):
    job, con = both
    text = con.execute("SELECT text FROM vcf_header WHERE starts_with(text, '#CHROM')").fetchone()[0]
    n_samples = len(text.split("\t")) - 9
    want = con.execute(
        f"WITH {q.vcf_alleles_cte()} SELECT a.line_no, a.alt_index, a.chrom, a.start, a.\"end\", "
        "a.ref, a.alt FROM alleles a JOIN vcf_records v USING (line_no) "
        f"WHERE len(v.calls) = {n_samples}").df()
    assert len(job) == len(want)
    got = _by(job, ["line_no", "alt_index"])
    for r in want.to_dict("records"):
        g = got[(r["line_no"], r["alt_index"])]
        assert (g["chrom"], g["start"], g["end"], g["ref"], g["obs"]) == (
            r["chrom"], r["start"], r["end"], r["ref"], r["alt"])


def test_hit_columns_match_latest_hits(both):
    job, con = both
    want = _by(con.execute(ann_jobs.COMBINE_HITS_SQL).df().rename(columns={"alt": "obs"}), IDENT)
    for r in job.to_dict("records"):
        w = want[tuple(r[k] for k in IDENT)]
        for db in ann_jobs.HIT_DATABASES:
            assert r[HIT_COLUMN_NAMES.get(db, db)] == (w[db] or "."), (db, r["row_no"])


def test_clinical_columns_match_newest_release(both):
    job, con = both
    want = _by(con.execute(ann_jobs.UPSERT_CLINVAR_RELEASES_SQL).df().rename(columns={"alt": "obs"}), IDENT)
    for r in job.to_dict("records"):
        w = want.get(tuple(r[k] for k in IDENT))
        for col in ("clnsig", "clnrevstat"):
            expected = "." if w is None or w[col] is None else w[col]
            assert r[col] == expected, (col, r["row_no"])


def test_tracks_and_panels_match_overlaps(both):
    job, con = both
    tracks = _by(con.execute(ann_jobs.ANNOTATE_REGIONS_SQL).df(), ["line_no", "alt_index"])
    panels = _by(con.execute(ann_jobs.ANNOTATE_PANELS_SQL).df(), ["line_no", "alt_index"])

    def joined(values, sep):
        return "." if values is None else sep.join(values)

    for r in job.to_dict("records"):
        key = (r["line_no"], r["alt_index"])
        assert r["conserved"] == joined(tracks[key]["names"], ","), r["row_no"]
        assert r["panels"] == joined(panels[key]["panels"], ";"), r["row_no"]


def test_allele_fraction_matches_cohort_fraction(both):
    job, con = both
    want = _by(con.execute(coh_jobs.COHORT_ALLELE_FRACTION_SQL).df(), ["line_no", "alt_index"])
    for r in job.to_dict("records"):
        w = want[(r["line_no"], r["alt_index"])]["allele_fraction"]
        g = r["allele_fraction"]
        if w is None or (isinstance(w, float) and math.isnan(w)):
            assert g is None or math.isnan(g)
        else:
            assert g == pytest.approx(w)


def _dosage(call, alt_index):
    alleles = call.split(":", 1)[0].replace("|", "/").split("/")
    return sum(a == str(alt_index) for a in alleles)


def test_case_control_report_all_tier_by_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    con = _duck(data_dir)
    text = con.execute("SELECT text FROM vcf_header WHERE starts_with(text, '#CHROM')").fetchone()[0]
    samples = text.split("\t")[9:]
    cases = [r[0] for r in con.execute(
        "SELECT sample_id FROM cohort_samples WHERE family_id = 'CC1' AND role = 'case'").fetchall()
        if r[0] in samples]
    kept_lines = {r[0] for r in con.execute(coh_jobs.CONTRAST_CASES_CONTROLS_SQL).fetchall()}
    # Annotation is per allele identity, so the annotation of the kept lines is
    # the full annotation restricted to them.
    rows = [r for r in reports.annotate_vcf(spark, data_dir)
            .select("row_no", "line_no", "alt_index", "chrom", "start", "ref", "obs", "calls").collect()
            if r["line_no"] in kept_lines]
    cases_by_key, carrier_rows = {}, set()
    for r in rows:
        key = "-".join([r["chrom"].removeprefix("chr"), str(r["start"]), r["ref"], r["obs"]])
        for c in cases:
            if _dosage(r["calls"][samples.index(c)], r["alt_index"]) > 0:
                cases_by_key.setdefault(key, set()).add(c)
                carrier_rows.add((c, r["row_no"], key))
    shared = {k for k, v in cases_by_key.items() if v == set(cases)}
    want = {(c, row_no) for c, row_no, key in carrier_rows if key in shared}
    assert want
    out = reports.case_control_report(spark, data_dir)
    got = {(r["sample_id"], r["row_no"]) for r in out.filter("tier = 'all'").collect()}
    assert got == want
    best = {(r["sample_id"], r["row_no"]) for r in out.filter("tier = 'best'").collect()}
    assert best <= got
    assert out.count() == len(got) + len(best)
