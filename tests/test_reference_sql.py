"""Every report with a reference SQL statement returns exactly the rows of that SQL."""

from __future__ import annotations

import pytest

from lexrel.plans import queries
from lexrel.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows
from tests.conftest import tables_root


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, name, scale):
    tables_dir = str(tables_root() / scale)
    result = getattr(queries, name)(spark, tables_dir)
    assert_same_rows(result, tables_dir, REFERENCE_SQL[name])
