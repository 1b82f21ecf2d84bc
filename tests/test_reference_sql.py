"""Every job against its reference SQL (DuckDB) on the shared tables and the odd copy."""

import pytest

import oracle
from rateline.plans import jobs, reference_sql

NAMES = sorted(n for n in dir(jobs) if not n.startswith("_") and hasattr(reference_sql, n.upper())
               and callable(getattr(jobs, n)))


def test_every_reference_has_a_job():
    constants = {n.lower() for n in dir(reference_sql)
                 if n.isupper() and not n.startswith("_") and isinstance(getattr(reference_sql, n), str)}
    constants -= {"lambdas"}
    assert constants <= set(dir(jobs))
    assert len(NAMES) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    con = oracle.duck(data_dir)
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = oracle.rows_of_sql(con, getattr(reference_sql, name.upper()))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    problem = oracle.compare(oracle.rows_of_spark(df), expected)
    assert problem is None, problem
