"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same raw extracts."""

from __future__ import annotations

import os

import pytest

from grantlens.plans import queries
from grantlens.plans.reference_sql import available, reference_sql
from tests.compare import duck, rows_of, sql_rows
from tests.conftest import data_dir

NAMES = [n for n in available() if hasattr(queries, n)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    root = os.path.join(data_dir(), request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, dataset, name):
    root, con = dataset
    df = getattr(queries, name)(spark, root)
    cols, expected = sql_rows(con, reference_sql(name))
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
