"""Every job that has reference SQL, run on the wiki tables and compared.

The tables are the smallest set and a small copy with nulls, repeated rows
and repeated keys. Both sides get the same Parquet files; rows are compared
as multisets with floats to 1e-9 relative.
"""

import os

import pytest

from compare import duck_rows, same_rows
from linkrank.plans import catalog
from linkrank.plans.reference_sql import by_query
from linkrank.streaming import catalog as stream_catalog

SQL = by_query()


def job(name):
    return getattr(catalog, name, None) or getattr(stream_catalog, name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, tables, name):
    got = job(name)(spark, tables).collect()
    ok, message = same_rows(got, duck_rows(tables, SQL[name]))
    assert ok, message
