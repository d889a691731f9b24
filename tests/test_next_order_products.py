"""What is bought in the next order, on made-up orders, whether products are common or not."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from orderlens import runs

# Customer, then the products of each order in turn; the last customer is unknown.
ORDERS = [
    (1, [[1, 2], [2, 3], [1, 2], [2, 3]]),
    (2, [[1], [2, 2, 3], [4]]),
    (3, [[1, 4], [3]]),
    (4, [[1, 2, 3]]),
    (5, [[None], [1], [None, 2]]),
    (None, [[1], [2]]),
]


def _expected(least: int) -> dict:
    pairs, before, after, returning = Counter(), Counter(), Counter(), 0
    for customer, orders in ORDERS:
        held = [x for x in ({p for p in products if p} for products in orders) if x]
        steps = list(zip(held, held[1:]))
        pairs.update({(a, b) for x, y in steps for a in x for b in y})
        before.update({a for x, _ in steps for a in x})
        after.update({b for _, y in steps for b in y})
        returning += bool(steps) and customer is not None
    return {
        (a, b): (n, pytest.approx(n / before[a]), pytest.approx(n / before[a] / (after[b] / returning)))
        for (a, b), n in pairs.items()
        if n >= least
    }


def test_next_products_are_sent_as_lists(spark, sf001):
    """Pairs are made after they were dealt to the tasks that count them."""
    plan = runs.next_order_products(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    dealt = re.search(r"RepartitionByExpression \[product_id#\w+, (\w+)#\w+\]", plan)
    assert dealt and dealt[1] != "next_product_id"
