"""Every query that has a SQL statement returns the same bag of rows as DuckDB running it."""

from __future__ import annotations

import pytest

from ledgerlens import jobs
from ledgerlens.statements import query_statements
from tests.compare import assert_same_bag
from tests.conftest import data_dir

STATEMENTS = query_statements()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql(spark, name, dataset):
    location = data_dir(dataset)
    result = getattr(jobs, name)(spark, location)
    assert_same_bag(result, location, STATEMENTS[name])
