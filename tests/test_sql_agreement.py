"""Each job equals its plain-SQL statement, run by DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pandas as pd
import pytest

from varloom.jobs import annotation, cohort, inheritance, io, screening, streaming

MODULES = (inheritance, cohort, annotation, io, screening, streaming)
CASES = sorted((m.__name__.rsplit(".", 1)[-1], name[:-4].lower())
               for m in MODULES for name in dir(m) if name.endswith("_SQL") and not name.startswith("_"))


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df, cols):
    return sorted((tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False)), key=repr)


def _duck(data_dir):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_job_matches_sql(spark, data_root, folder, module, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is not present")
    mod = {m.__name__.rsplit(".", 1)[-1]: m for m in MODULES}[module]
    got = getattr(mod, name)(spark, data_dir).toPandas()
    want = _duck(data_dir).execute(getattr(mod, name.upper() + "_SQL")).df()
    cols = list(got.columns)
    assert set(cols) <= set(want.columns)
    assert _rows(got, cols) == _rows(want, cols)
