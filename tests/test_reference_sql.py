"""Every plan that carries reference SQL returns the same rows as DuckDB on the same tables."""

import os

import pytest

from chainops.plans import  orders, stock, streams
from tests.oracle import assert_same, duck
# Stream jobs whose final table has a batch statement.
STREAM_CASES = [("stock_mirror_stream", stock.STOCK_MIRROR_SQL), ("stock_drift_stream", stock.STOCK_DRIFT_SQL)]


@pytest.mark.parametrize("name,sql", STREAM_CASES)
def test_stream_matches_reference_sql(spark, sf_dir, name, sql):
    assert_same(getattr(streams, name)(spark, sf_dir), duck(sf_dir), sql)
