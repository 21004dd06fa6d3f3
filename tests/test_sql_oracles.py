"""Each job that has a ``<NAME>_SQL`` constant beside it is compared with
DuckDB running that SQL over the same tables: same columns, and the same
rows as a multiset."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from tessera.plans import blog, fare, lessons, movies, passengers, payments, rides, search, taxi
from tests.conftest import as_multiset, data_dir

MODULES = [blog, fare, lessons, movies, passengers, payments, rides, search, taxi]


def _pairs():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    yield pytest.param(job, getattr(module, name), id=job.__name__)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


@pytest.fixture(scope="module")
def ducks():
    return {name: _duck(data_dir(name)) for name in ("sf0.001", "odd")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", list(_pairs()))
def test_job_matches_sql(spark, ducks, folder, job, sql):
    df = job(spark, data_dir(folder))
    result = ducks[folder].execute(sql)
    assert df.columns == [d[0] for d in result.description]
    assert as_multiset(df.collect()) == as_multiset(result.fetchall())
