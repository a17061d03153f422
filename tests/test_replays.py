"""Arrival-order replays against plain-Python walks over the same requests."""

import pytest

from chainops.plans import orders, workforce
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_assign_shifts_replay(spark, base):
    want = brute.assign_shifts(base)
    got = {r.seq: (r.accepted, r.reason) for r in workforce.assign_shifts_replay(spark, base).collect()}
    assert got == want


def test_cart_totals(spark, base):
    want = brute.carts(base)
    got = {r.cart_id: (r.store_id, r.line_count, r.units, r.total_cents,
                       [(x.sku, x.qty, x.price_cents) for x in r.lines]) for r in orders.cart_totals(spark, base).collect()}
    assert got == want
