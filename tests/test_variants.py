"""Report variants: grouping by entity id instead of name, the original statements' numbers,
and two-place means instead of truncated ones, each checked against its own SQL."""

from __future__ import annotations

import os

import pytest

from orderlens.functions.numeric import duck_div_round
from orderlens.operators import cleaning, products, sales
from orderlens.sources import SalesTables
from tests.compare import compare, duck


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return SalesTables(spark, sf001)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_products_by_id(tables, con):
    got, want = compare(
        products.top_products_by_quantity(tables.product, tables.lines, by="id"),
        con,
        """
        SELECT p.product_id, p.name, sum(d.order_qty) q FROM sales_order_detail d
        JOIN product p USING (product_id) GROUP BY 1, 2 ORDER BY q DESC, 2, 1 LIMIT 5
        """,
    )
    assert len(got) == 5 and got == want


def test_product_rank_by_id(tables, con):
    got, want = compare(
        products.product_revenue_rank(tables.product, tables.lines, by="id"),
        con,
        """
        WITH r AS (SELECT p.product_id, p.name, round(sum(d.line_total), 2) rev
                   FROM sales_order_detail d JOIN product p USING (product_id) GROUP BY 1, 2)
        SELECT product_id, name, rev, dense_rank() OVER (ORDER BY rev DESC) FROM r
        """,
    )
    assert len(got) > 0 and got == want


def test_salesperson_by_id(tables, con):
    got, want = compare(
        sales.revenue_by_salesperson(tables.orders, tables.person, by="id"),
        con,
        """
        SELECT h.sales_person_id, concat_ws(' ', p.first_name, p.middle_name, p.last_name), round(sum(h.sub_total), 2)
        FROM sales_order_header h JOIN person p ON p.business_entity_id = h.sales_person_id
        GROUP BY 1, 2
        """,
    )
    assert len(got) > 0 and got == want


def test_by_rejects_unknown_key(tables):
    with pytest.raises(ValueError):
        products.top_products_by_quantity(tables.product, tables.lines, by="sku")


def test_cleaned_products_as_written(tables, con):
    got, want = compare(
        cleaning.cleaned_products(tables.product, as_written=True),
        con,
        """
        SELECT product_id, name, coalesce(size, 'No Size'), coalesce(color, 'No Color'),
               coalesce(style, 'No Style'), coalesce(size, 'No Class') FROM product
        """,
    )
    assert len(got) > 0 and got == want


def test_orphans_as_written(tables, con):
    got, want = compare(
        cleaning.orphan_customers(tables.sales_customer, tables.person, tables.store, as_written=True),
        con,
        """
        SELECT customer_id FROM sales_customer
        WHERE customer_id NOT IN (SELECT business_entity_id FROM person)
           OR customer_id NOT IN (SELECT business_entity_id FROM store)
        """,
    )
    assert got == want


def test_days_to_ship_as_written_is_sorted(tables):
    rows = sales.days_to_ship(tables.orders, as_written=True).collect()
    texts = [r["order_date"] for r in rows]
    assert texts == sorted(texts) and len(rows) == tables.orders.count()


DAYS = "date_diff('day', CAST(h.order_date AS DATE), CAST(d.due_date AS DATE))"


def _fill(col: str) -> str:
    own = duck_div_round(f"v.s_{col}", f"v.c_{col}", 4, precision=19)
    everyone = duck_div_round(f"a.s_{col}", f"a.c_{col}", 4, precision=19)
    return (
        f"CAST(CASE WHEN h.{col} IS NULL OR h.{col} < 0 THEN "
        f"CASE WHEN coalesce(v.c_{col}, 0) > 0 THEN {own} ELSE {everyone} END "
        f"ELSE h.{col} END AS DECIMAL(19,4))"
    )


def _valid_sums(col: str) -> str:
    return (
        f"sum(CASE WHEN {col} >= 0 THEN {col} END) AS s_{col}, "
        f"count(CASE WHEN {col} >= 0 THEN {col} END) AS c_{col}"
    )


TERRITORY_MEAN_CHARGES_SQL = f"""
WITH v AS (SELECT territory_id, {_valid_sums("freight")}, {_valid_sums("tax_amt")}
           FROM sales_order_header WHERE territory_id IS NOT NULL GROUP BY 1),
     a AS (SELECT {_valid_sums("freight")}, {_valid_sums("tax_amt")} FROM sales_order_header)
SELECT h.sales_order_id, h.freight, h.tax_amt,
       concat_ws(',', CASE WHEN h.freight IS NULL THEN 'freight_missing' END,
                      CASE WHEN h.freight < 0 THEN 'freight_negative' END,
                      CASE WHEN h.tax_amt IS NULL THEN 'tax_missing' END,
                      CASE WHEN h.tax_amt < 0 THEN 'tax_negative' END),
       {_fill("freight")}, {_fill("tax_amt")}
FROM sales_order_header h LEFT JOIN v USING (territory_id) CROSS JOIN a
WHERE h.freight IS NULL OR h.freight < 0 OR h.tax_amt IS NULL OR h.tax_amt < 0
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_territory_mean_imputation(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    df = cleaning.imputed_order_charges(SalesTables(spark, path).orders, strategy="territory_mean")
    got, want = compare(df, duck(path), TERRITORY_MEAN_CHARGES_SQL)
    assert len(got) > 0 and got == want
