"""Check the built-in approximate queries against independent results on sample tables and edge cases."""

import pytest

from tests.comparing import QUERIES, collect_rows, tables_in
from tests.estimates import CHECKS


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", CHECKS)
def test_estimate_is_well_formed(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    CHECKS[name](collect_rows(QUERIES[name](spark, data_dir)), tables_in(data_dir))


@pytest.mark.parametrize("name", CHECKS)
def test_estimate_is_accurate(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    CHECKS[name](collect_rows(QUERIES[name](spark, data_dir)), tables_in(data_dir))
