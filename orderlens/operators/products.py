"""Product reports: quantities, line revenue, categories, margins, ranks and territory profit.

Revenue here is the order line's ``line_total``; every detail row counts, repeated and
superseded rows included. One product carries a large share of all lines, so every report sums
lines per product_id (map-side partial aggregation collapses the hot product) before it joins
the product catalogue, which then meets one row per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.grouping import dealt, name_keys
from orderlens.functions.numeric import dec, div_round, duck_div_round, half_up
from orderlens.functions.totals import with_scalars
from orderlens.operators.ranking import with_dense_rank, with_small_dense_rank

#: Order lines that one task holds, or whose pairs of products it holds.
LINES_PER_PART = 200_000


def line_totals_by_product(lines: DataFrame) -> DataFrame:
    """product_id, summed quantity and exact line revenue, over every detail row."""
    return lines.groupBy("product_id").agg(
        F.sum("order_qty").alias("quantity"), F.sum("line_total").alias("revenue")
    )


def _by_name(
    lines: DataFrame, product: DataFrame, per_product: DataFrame | None = None, by: str = "name"
) -> DataFrame:
    sums = per_product if per_product is not None else line_totals_by_product(lines)
    return (
        sums
        .join(product.select("product_id", F.col("name").alias("product_name")), "product_id")
        .groupBy(*name_keys("product_id", "product_name", by))
        .agg(F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue"))
    )


def top_products_by_quantity(
    product: DataFrame,
    lines: DataFrame,
    top: int = 5,
    per_product: DataFrame | None = None,
    by: str = "name",
) -> DataFrame:
    """The ``top`` product names by total ordered quantity; ties by name (binary order).

    ``per_product`` may pass an already computed ``line_totals_by_product`` result (likewise
    for the other line-revenue reports below). ``by="id"`` ranks products instead of names and
    adds product_id first.
    """
    keys = name_keys("product_id", "product_name", by)
    return (
        _by_name(lines, product, per_product, by)
        .orderBy(F.col("quantity").desc(), "product_name", *keys[:-1])
        .limit(top)
        .select(*keys, F.col("quantity").cast("bigint").alias("total_quantity"))
    )


TOP_PRODUCTS_BY_QUANTITY_SQL = """
SELECT p.name AS product_name, CAST(sum(d.order_qty) AS BIGINT) AS total_quantity
FROM sales_order_detail d JOIN product p ON d.product_id = p.product_id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
"""


def unsold_products(product: DataFrame, lines: DataFrame, per_product: DataFrame | None = None) -> DataFrame:
    """Products on no order line.

    The sold ids are de-duplicated first, so the anti join shuffles one row per sold product
    instead of every line of the hot product.
    """
    sold = (per_product if per_product is not None else lines).select("product_id").distinct()
    return (
        product.join(sold, "product_id", "left_anti")
        .select("product_id", F.col("name").alias("product_name"))
        .orderBy("product_id")
    )


UNSOLD_PRODUCTS_SQL = """
SELECT product_id, name AS product_name FROM product
WHERE product_id NOT IN (SELECT product_id FROM sales_order_detail) ORDER BY 1
"""


def revenue_by_category(
    subcategory: DataFrame, product: DataFrame, lines: DataFrame, per_product: DataFrame | None = None
) -> DataFrame:
    """Line revenue per product category; products without a known subcategory drop out.

    The subcategory table is a fixed 36-row dimension, so it is broadcast.
    """
    cats = subcategory.select("product_subcategory_id", "category_name")
    return (
        (per_product if per_product is not None else line_totals_by_product(lines))
        .join(product.select("product_id", "product_subcategory_id"), "product_id")
        .join(F.broadcast(cats), "product_subcategory_id")
        .groupBy("category_name")
        .agg(half_up(F.sum("revenue"), 2).alias("total_revenue"))
        .orderBy("category_name")
    )


REVENUE_BY_CATEGORY_SQL = """
SELECT s.category_name, CAST(round(sum(d.line_total), 2) AS DECIMAL(38,2)) AS total_revenue
FROM sales_order_detail d JOIN product p ON d.product_id = p.product_id
JOIN product_subcategory s ON p.product_subcategory_id = s.product_subcategory_id
GROUP BY 1 ORDER BY 1
"""


def markup_percent(list_price: str = "list_price", cost: str = "standard_cost") -> F.Column:
    """(list - cost) / cost x 100 to 4 places; NULL when cost is 0 or list price NULL."""
    return div_round(F.col(list_price) - F.col(cost), F.col(cost), 4, factor=100)


def product_margins(
    product: DataFrame, lines: DataFrame | None = None, sold_only: bool = False
) -> DataFrame:
    """Margin and markup on cost per product with a positive list price.

    With ``sold_only`` only products on some order line are kept (a semi join on the
    de-duplicated sold ids).
    """
    base = product.where(F.col("list_price") > 0)
    if sold_only:
        if lines is None:
            raise ValueError("sold_only needs the order lines")
        base = base.join(lines.select("product_id").distinct(), "product_id", "left_semi")
    return base.select(
        "product_id",
        F.col("name").alias("product_name"),
        half_up("standard_cost", 2, 19).alias("standard_cost"),
        "list_price",
        half_up(F.col("list_price") - F.col("standard_cost"), 2, 20).alias("margin"),
        markup_percent().alias("margin_percent"),
    )


PRODUCT_MARGINS_SQL = f"""
SELECT product_id, name AS product_name,
       CAST(round(standard_cost, 2) AS DECIMAL(19,2)) AS standard_cost, list_price,
       CAST(round(list_price - standard_cost, 2) AS DECIMAL(20,2)) AS margin,
       {duck_div_round("list_price - standard_cost", "standard_cost", 4, 100)} AS margin_percent
FROM product WHERE list_price > 0
"""


def product_revenue_rank(
    product: DataFrame, lines: DataFrame, per_product: DataFrame | None = None, by: str = "name"
) -> DataFrame:
    """Dense rank of product names by line revenue (to cents), highest first.

    Equal rounded revenues share a rank. The rank is computed by positioning the distinct
    revenue values in parallel, not by a global window. ``by="id"`` ranks products, with
    product_id first.
    """
    keys = name_keys("product_id", "product_name", by)
    named = _by_name(lines, product, per_product, by).select(*keys, half_up("revenue", 2).alias("revenue"))
    return with_dense_rank(named, "revenue", "revenue_rank")


PRODUCT_REVENUE_RANK_SQL = """
WITH n AS (
  SELECT p.name AS product_name, CAST(round(sum(d.line_total), 2) AS DECIMAL(38,2)) AS revenue
  FROM sales_order_detail d JOIN product p ON d.product_id = p.product_id GROUP BY 1
)
SELECT product_name, revenue, CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM n
"""


def top_products_revenue_share(
    product: DataFrame, lines: DataFrame, top: int = 5, per_product: DataFrame | None = None
) -> DataFrame:
    """The ``top`` product names by line revenue with their share and cumulative share of it."""
    named = _by_name(lines, product, per_product)
    total = named.agg(F.sum("revenue").alias("_all"))
    leaders = named.orderBy(F.col("revenue").desc(), "product_name").limit(top)
    running = Window.orderBy(F.col("revenue").desc(), "product_name").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        with_scalars(leaders, total)
        .withColumn("_cum", F.sum("revenue").over(running))
        .select(
            "product_name",
            half_up("revenue", 2).alias("revenue"),
            div_round(F.col("revenue"), F.col("_all"), 2, factor=100).alias("share_percent"),
            div_round(F.col("_cum"), F.col("_all"), 2, factor=100).alias("cumulative_percent"),
        )
        .orderBy(F.col("revenue").desc(), "product_name")
    )


TOP_PRODUCTS_REVENUE_SHARE_SQL = f"""
WITH n AS (
  SELECT p.name AS product_name, sum(d.line_total) AS revenue
  FROM sales_order_detail d JOIN product p ON d.product_id = p.product_id GROUP BY 1
), t AS (SELECT sum(revenue) AS all_r FROM n),
top AS (SELECT * FROM n ORDER BY revenue DESC, product_name LIMIT 5),
c AS (SELECT product_name, revenue,
             sum(revenue) OVER (ORDER BY revenue DESC, product_name ROWS UNBOUNDED PRECEDING) AS cum
      FROM top)
SELECT product_name, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       {duck_div_round("revenue", "all_r", 2, 100)} AS share_percent,
       {duck_div_round("cum", "all_r", 2, 100)} AS cumulative_percent
FROM c, t ORDER BY revenue DESC, product_name
"""


def territory_line_margins(
    territory: DataFrame, orders: DataFrame, lines: DataFrame, product: DataFrame
) -> DataFrame:
    """territory_name, exact line revenue and product cost (standard_cost x qty) per territory.

    Lines meet their order's territory, are summed per (territory, product) - a small table that
    absorbs both the hot product and repeated lines - and only then meet product costs.
    """
    per_pair = (
        lines.select("sales_order_id", "product_id", "order_qty", "line_total")
        .join(orders.select("sales_order_id", "territory_id"), "sales_order_id")
        .groupBy("territory_id", "product_id")
        .agg(F.sum("line_total").alias("revenue"), F.sum("order_qty").alias("qty"))
    )
    return (
        per_pair.join(product.select("product_id", "standard_cost"), "product_id")
        .join(F.broadcast(territory.select("territory_id", F.col("name").alias("territory_name"))), "territory_id")
        .groupBy("territory_name")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("standard_cost") * F.col("qty")).alias("cost"),
        )
    )


def _profit_margin() -> Column:
    """Margin in percent from revenue and cost; the share is rounded to two places first."""
    share = div_round(F.col("revenue") - F.col("cost"), F.col("revenue"), 2)
    return (share * 100).cast(dec(38, 2))


def territory_profit_rank(
    territory: DataFrame, orders: DataFrame, lines: DataFrame, product: DataFrame
) -> DataFrame:
    """Profit margin per territory, dense-ranked highest first.

    profit_margin = round((revenue - cost) / revenue, 2) x 100, so whole percents that often
    tie; NULL when revenue is 0. At most one row per territory reaches the ranking window.
    """
    margins = territory_line_margins(territory, orders, lines, product).select(
        "territory_name", _profit_margin().alias("profit_margin")
    )
    return with_small_dense_rank(margins, "profit_margin", "profit_rank").orderBy(
        "profit_rank", "territory_name"
    )


TERRITORY_MARGINS_SQL = f"""
SELECT t.name AS territory_name,
       CAST({duck_div_round("sum(d.line_total) - sum(p.standard_cost * d.order_qty)", "sum(d.line_total)", 2)} * 100
            AS DECIMAL(38,2)) AS profit_margin
FROM sales_order_detail d
JOIN sales_order_header h ON d.sales_order_id = h.sales_order_id
JOIN sales_territory t ON h.territory_id = t.territory_id
JOIN product p ON d.product_id = p.product_id
GROUP BY 1
"""

TERRITORY_PROFIT_RANK_SQL = f"""
WITH m AS ({TERRITORY_MARGINS_SQL})
SELECT territory_name, profit_margin,
       CAST(dense_rank() OVER (ORDER BY profit_margin DESC NULLS LAST) AS INTEGER) AS profit_rank
FROM m ORDER BY 3, 1
"""


def territory_margin_drivers(
    territory: DataFrame, orders: DataFrame, lines: DataFrame, product: DataFrame, max_margin: int = 30
) -> DataFrame:
    """What eats each territory's profit margin: discounts, sales below cost or freight.

    ``low_margin`` marks margins below ``max_margin`` percent. Discounts are a share of the list
    value of all lines, sales below standard cost a share of line revenue, freight (faulty freight
    counts as 0) a share of the subtotals of all orders, those without lines included. Every
    detail row counts. Lines are summed per territory, product and price before they meet the
    product's cost, so a product that is sold very often is a few rows by then.
    """
    price, discount = F.col("unit_price"), F.col("unit_price_discount").cast(dec(9, 4))
    order_territory = orders.select("sales_order_id", "territory_id")
    per_price = (
        lines.join(order_territory, "sales_order_id")
        .groupBy("territory_id", "product_id", "unit_price", "unit_price_discount")
        .agg(F.sum("line_total").alias("revenue"), F.sum("order_qty").alias("qty"))
    )
    listed = (price * F.col("qty")).cast(dec(28, 4))
    paid = price * (1 - discount)
    names = F.broadcast(territory.select("territory_id", F.col("name").alias("territory_name")))
    margins = (
        per_price.join(product.select("product_id", "standard_cost"), "product_id")
        .join(names, "territory_id")
        .groupBy("territory_name")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum(F.col("standard_cost") * F.col("qty")).alias("cost"),
            F.sum(listed).alias("listed"),
            F.sum((listed * discount).cast(dec(38, 8))).alias("discount"),
            F.sum(F.when(paid < F.col("standard_cost"), F.col("revenue"))).alias("below_cost"),
        )
    )
    freight = F.when(F.col("freight") > 0, F.col("freight")).otherwise(0)
    charges = (
        orders.groupBy("territory_id")
        .agg(F.sum(freight).alias("freight"), F.sum("sub_total").alias("sub_total"))
        .join(names, "territory_id")
        .groupBy("territory_name")
        .agg(F.sum("freight").alias("freight"), F.sum("sub_total").alias("sub_total"))
    )
    margin = _profit_margin()
    below_cost = F.coalesce("below_cost", F.lit(0))
    return margins.join(charges, "territory_name").select(
        "territory_name",
        margin.alias("profit_margin"),
        (margin < max_margin).alias("low_margin"),
        div_round(F.col("discount"), F.col("listed"), 2, factor=100).alias("discount_percent"),
        div_round(below_cost, F.col("revenue"), 2, factor=100).alias("below_cost_percent"),
        div_round(F.col("freight"), F.col("sub_total"), 2, factor=100).alias("freight_percent"),
    )


TERRITORY_MARGIN_DRIVERS_SQL = f"""
WITH m AS ({TERRITORY_MARGINS_SQL}),
l AS (
  SELECT t.name AS territory_name, sum(d.line_total) AS revenue,
         sum(d.unit_price * d.order_qty) AS listed,
         sum(CAST(d.unit_price * d.order_qty AS DECIMAL(24,4)) * CAST(d.unit_price_discount AS DECIMAL(9,4))) AS discount,
         coalesce(sum(d.line_total) FILTER (
           CAST(d.unit_price AS DECIMAL(19,4)) * CAST(1 - d.unit_price_discount AS DECIMAL(9,4)) < p.standard_cost), 0)
           AS below_cost
  FROM sales_order_detail d
  JOIN sales_order_header h ON d.sales_order_id = h.sales_order_id
  JOIN sales_territory t ON h.territory_id = t.territory_id
  JOIN product p ON d.product_id = p.product_id
  GROUP BY 1
), f AS (
  SELECT t.name AS territory_name, sum(greatest(coalesce(freight, 0), 0)) AS freight, sum(sub_total) AS sub_total
  FROM sales_order_header h JOIN sales_territory t ON h.territory_id = t.territory_id GROUP BY 1
)
SELECT territory_name, profit_margin, profit_margin < 30 AS low_margin,
       {duck_div_round("discount", "listed", 2, 100)} AS discount_percent,
       {duck_div_round("below_cost", "revenue", 2, 100)} AS below_cost_percent,
       {duck_div_round("freight", "sub_total", 2, 100)} AS freight_percent
FROM m JOIN l USING (territory_name) JOIN f USING (territory_name)
"""


def revenue_by_category_month(
    subcategory: DataFrame, product: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Line revenue, quantity and distinct orders per product category and order month.

    Lines are summed per (order, product), mapped to their category and summed per
    (order, category) - one row per order and category - before meeting the order header, so
    the distinct order count becomes a plain row count. Both sums are made in parts whose number
    grows with the lines, which keeps the memory of a task.
    """
    cats = subcategory.select("product_subcategory_id", "category_name")
    sold = lines.select("sales_order_id", "product_id", "line_total", "order_qty")
    by_product = (
        dealt(sold, lines, LINES_PER_PART, "sales_order_id", "product_id")
        .groupBy("sales_order_id", "product_id")
        .agg(F.sum("line_total").alias("revenue"), F.sum("order_qty").alias("qty"))
        .join(product.select("product_id", "product_subcategory_id"), "product_id")
        .join(F.broadcast(cats), "product_subcategory_id")
        .select("sales_order_id", "category_name", "revenue", "qty")
    )
    per_order_category = (
        dealt(by_product, lines, LINES_PER_PART, "sales_order_id")
        .groupBy("sales_order_id", "category_name")
        .agg(F.sum("revenue").alias("revenue"), F.sum("qty").alias("qty"))
    )
    return (
        per_order_category.join(orders.select("sales_order_id", "order_date"), "sales_order_id")
        .groupBy(
            "category_name",
            F.make_date(F.year("order_date"), F.month("order_date"), F.lit(1)).alias("order_month"),
        )
        .agg(
            half_up(F.sum("revenue"), 2).alias("total_revenue"),
            F.sum("qty").cast("bigint").alias("total_quantity"),
            F.count(F.lit(1)).cast("bigint").alias("order_count"),
        )
        .orderBy("category_name", "order_month")
    )


REVENUE_BY_CATEGORY_MONTH_SQL = """
SELECT s.category_name, CAST(date_trunc('month', h.order_date) AS DATE) AS order_month,
       CAST(round(sum(d.line_total), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(d.order_qty) AS BIGINT) AS total_quantity,
       CAST(count(DISTINCT d.sales_order_id) AS BIGINT) AS order_count
FROM sales_order_detail d
JOIN sales_order_header h ON d.sales_order_id = h.sales_order_id
JOIN product p ON d.product_id = p.product_id
JOIN product_subcategory s ON p.product_subcategory_id = s.product_subcategory_id
GROUP BY 1, 2 ORDER BY 1, 2
"""


def approx_heavy_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all ordered quantity.

    The per-product sums are exact (a partially aggregated group-by is as cheap as a sketch
    here, since it emits one row per product), which satisfies any approximate bound; the list
    keeps every product with q(p) >= share x Q and no other.
    """
    per_product = lines.groupBy("product_id").agg(F.sum("order_qty").alias("q"))
    total = per_product.agg(F.sum("q").alias("_all"))
    return (
        with_scalars(per_product, total)
        .where(F.col("q") >= F.lit(share) * F.col("_all"))
        .select("product_id", F.col("q").cast("double").alias("estimated_quantity"))
        .orderBy(F.col("estimated_quantity").desc(), "product_id")
    )


def products_bought_together(lines: DataFrame, min_orders: int = 10) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold together, with their lift.

    Repeated rows, later versions and quantities do not matter. Products in fewer orders than
    that cannot form such a pair and are dropped before orders are joined with themselves. A lift
    above 1 means more often together than by chance. Orders and pairs are dealt into parts whose
    number grows with the lines, which keeps the memory of a task.
    """
    held = dealt(lines.select("sales_order_id", "product_id"), lines, LINES_PER_PART, "sales_order_id").distinct()
    orders_of = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")).where(
        F.col("orders") >= min_orders
    )
    common = dealt(
        held.join(orders_of.select("product_id").hint("shuffle_hash"), "product_id", "left_semi"),
        lines,
        LINES_PER_PART,
        "sales_order_id",
    )
    a = common.select("sales_order_id", F.col("product_id").alias("product_a"))
    b = common.select("sales_order_id", F.col("product_id").alias("product_b"))
    both = a.join(b, "sales_order_id").where("product_a < product_b").select("product_a", "product_b")
    pairs = (
        dealt(both, lines, LINES_PER_PART, "product_a", "product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") >= min_orders)
    )
    total = lines.agg(F.countDistinct("sales_order_id").alias("total"))
    counted = pairs.join(
        orders_of.select(F.col("product_id").alias("product_a"), F.col("orders").alias("_a")), "product_a"
    ).join(orders_of.select(F.col("product_id").alias("product_b"), F.col("orders").alias("_b")), "product_b")
    lift = F.col("order_count").cast("double") * F.col("total") / (F.col("_a").cast("double") * F.col("_b"))
    return with_scalars(counted, total).select("product_a", "product_b", "order_count", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT sales_order_id, product_id FROM sales_order_detail),
n AS (SELECT product_id, count(*) AS orders FROM h GROUP BY 1),
p AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count
  FROM h a JOIN h b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT product_a, product_b, order_count,
       order_count::DOUBLE * (SELECT count(DISTINCT sales_order_id) FROM h)
         / (na.orders::DOUBLE * nb.orders::DOUBLE) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
