"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from frames import assert_rows_match, data_dir, duck_rows
from regimelens.plans import queries
from regimelens.plans.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    df = getattr(queries, name)(spark, base)
    cols, expected = duck_rows(base, REFERENCE_SQL[name])
    assert df.columns == cols
    actual = [tuple(r) for r in df.collect()]
    assert_rows_match(actual, expected)
