"""Order-header revenue reports: totals, yearly and monthly trends, territories, anomalies.

Revenue here is the header ``sub_total``. Every report aggregates on numeric keys first
(partial aggregation runs map-side) and joins names or formats labels only on the small
aggregated result. Outputs bounded by the calendar or by the fixed territory list are sorted;
per-order outputs are left unsorted, since a global sort of every order is a full shuffle that
no consumer needs.
"""

from __future__ import annotations



from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import day_diff, month_label
from orderlens.functions.grouping import name_keys
from orderlens.functions.numeric import dec, div_round, duck_div_round, half_up, mean_round
from orderlens.functions.text import full_name
from orderlens.functions.totals import with_scalars


def total_revenue(orders: DataFrame) -> DataFrame:
    """Sum of sub_total over all orders, to cents."""
    return orders.agg(half_up(F.sum("sub_total"), 2).alias("total_sales_revenue"))


TOTAL_REVENUE_SQL = """
SELECT CAST(round(sum(sub_total), 2) AS DECIMAL(38,2)) AS total_sales_revenue
FROM sales_order_header
"""


def average_order_value(orders: DataFrame) -> DataFrame:
    """Mean sub_total over all orders, to 4 places (exact half-up rounding of sum / count)."""
    return orders.agg(mean_round("sub_total", 4).alias("average_order_value"))


AVERAGE_ORDER_VALUE_SQL = f"""
SELECT {duck_div_round("sum(sub_total)", "count(sub_total)", 4)} AS average_order_value
FROM sales_order_header
"""


def total_freight(orders: DataFrame) -> DataFrame:
    """Sum of non-NULL freight, negative values included, to cents."""
    return orders.agg(half_up(F.sum("freight"), 2).alias("total_freight"))


TOTAL_FREIGHT_SQL = """
SELECT CAST(round(sum(freight), 2) AS DECIMAL(38,2)) AS total_freight FROM sales_order_header
"""


def total_tax(orders: DataFrame) -> DataFrame:
    """Sum of non-NULL tax_amt, negative values included, to cents."""
    return orders.agg(half_up(F.sum("tax_amt"), 2).alias("total_tax"))


TOTAL_TAX_SQL = """
SELECT CAST(round(sum(tax_amt), 2) AS DECIMAL(38,2)) AS total_tax FROM sales_order_header
"""


def yearly_revenue_unrounded(orders: DataFrame) -> DataFrame:
    """order_year and the exact sum of sub_total for it."""
    return orders.groupBy(F.year("order_date").alias("order_year")).agg(
        F.sum("sub_total").alias("revenue")
    )


def revenue_by_year(orders: DataFrame) -> DataFrame:
    """Revenue per calendar year of order_date, faulty years included; years ascending."""
    return (
        yearly_revenue_unrounded(orders)
        .select("order_year", half_up("revenue", 2).alias("total_revenue"))
        .orderBy("order_year")
    )


REVENUE_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(round(sum(sub_total), 2) AS DECIMAL(38,2)) AS total_revenue
FROM sales_order_header GROUP BY 1 ORDER BY 1
"""


def yoy_growth(orders: DataFrame) -> DataFrame:
    """Yearly revenue with the previous present year's revenue and the growth percent.

    The comparison is with the previous *row*: a gap year compares with the last year present.
    A previous revenue of 0 is shown as NULL, and growth is then NULL too. There is at most one
    row per calendar year, so the ordered window runs on a tiny input.
    """
    yearly = revenue_by_year(orders)
    last = F.lag("total_revenue").over(Window.orderBy("order_year"))
    return (
        yearly.withColumn("last_year_revenue", F.nullif(last, F.lit(0)).cast(dec(38, 2)))
        .withColumn(
            "growth_percent",
            div_round(
                F.col("total_revenue") - F.col("last_year_revenue"),
                F.col("last_year_revenue"),
                2,
                factor=100,
            ),
        )
        .orderBy("order_year")
    )


YOY_GROWTH_SQL = f"""
WITH y AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(round(sum(sub_total), 2) AS DECIMAL(38,2)) AS total_revenue
  FROM sales_order_header GROUP BY 1
), l AS (
  SELECT order_year, total_revenue,
         CAST(nullif(lag(total_revenue) OVER (ORDER BY order_year), 0) AS DECIMAL(38,2)) AS last_year_revenue
  FROM y
)
SELECT order_year, total_revenue, last_year_revenue,
       {duck_div_round("total_revenue - last_year_revenue", "last_year_revenue", 2, 100)} AS growth_percent
FROM l ORDER BY order_year
"""


def orders_by_territory(orders: DataFrame, territory: DataFrame) -> DataFrame:
    """Orders per territory name; NULL or unknown territories drop out.

    Orders are counted per territory_id first, so only one row per territory meets the
    twelve-row territory table.
    """
    per_id = orders.where(F.col("territory_id").isNotNull()).groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_id.join(F.broadcast(territory.select("territory_id", "name")), "territory_id")
        .groupBy(F.col("name").alias("territory_name"))
        .agg(F.sum("n").cast("bigint").alias("order_count"))
        .orderBy("territory_name")
    )


ORDERS_BY_TERRITORY_SQL = """
SELECT t.name AS territory_name, CAST(count(*) AS BIGINT) AS order_count
FROM sales_order_header h JOIN sales_territory t ON h.territory_id = t.territory_id
GROUP BY t.name ORDER BY 1
"""


def revenue_by_salesperson(orders: DataFrame, person: DataFrame, by: str = "name") -> DataFrame:
    """Revenue per salesperson full name, highest first; namesakes merge.

    ``by="id"`` sums per salesperson, with sales_person_id first.
    """
    keys = name_keys("sales_person_id", "salesperson_name", by)
    per_id = orders.where(F.col("sales_person_id").isNotNull()).groupBy("sales_person_id").agg(
        F.sum("sub_total").alias("revenue")
    )
    names = person.select(
        F.col("business_entity_id").alias("sales_person_id"), full_name().alias("salesperson_name")
    )
    return (
        per_id.join(names, "sales_person_id")
        .groupBy(*keys)
        .agg(half_up(F.sum("revenue"), 2).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc(), "salesperson_name", *keys[:-1])
    )


def salesperson_quota_attainment(orders: DataFrame, quotas: DataFrame, person: DataFrame) -> DataFrame:
    """Revenue per salesperson and calendar year against that year's quota.

    A row for every id and year with orders, a quota or both; revenue is 0 without orders. The
    attainment is NULL where the quota is missing or not positive, the name where the id names
    no person.
    """
    sold = (
        orders.where(F.col("sales_person_id").isNotNull())
        .groupBy("sales_person_id", F.year("order_date").alias("order_year"))
        .agg(F.sum("sub_total").alias("_revenue"))
    )
    planned = quotas.select("sales_person_id", F.col("quota_year").alias("order_year"), "sales_quota")
    names = person.select(
        F.col("business_entity_id").alias("sales_person_id"), full_name().alias("salesperson_name")
    )
    revenue, quota = F.coalesce("_revenue", F.lit(0)).cast(dec(38, 4)), F.col("sales_quota")
    return (
        sold.join(planned, ["sales_person_id", "order_year"], "full")
        .join(names, "sales_person_id", "left")
        .select(
            "sales_person_id",
            "order_year",
            "salesperson_name",
            half_up(revenue, 2).alias("revenue"),
            "sales_quota",
            F.when(quota > 0, div_round(revenue, quota, 2, factor=100)).alias("attainment_percent"),
        )
    )


SALESPERSON_QUOTA_ATTAINMENT_SQL = f"""
WITH s AS (
  SELECT sales_person_id, year(order_date) AS order_year, sum(sub_total) AS revenue
  FROM sales_order_header WHERE sales_person_id IS NOT NULL GROUP BY 1, 2
), q AS (SELECT sales_person_id, quota_year AS order_year, sales_quota FROM sales_person_quota)
SELECT sales_person_id, CAST(order_year AS INT) AS order_year,
       CASE WHEN p.business_entity_id IS NOT NULL
            THEN concat_ws(' ', p.first_name, p.middle_name, p.last_name) END AS salesperson_name,
       CAST(round(coalesce(revenue, 0), 2) AS DECIMAL(38,2)) AS revenue, sales_quota,
       CASE WHEN sales_quota > 0
            THEN {duck_div_round("coalesce(revenue, 0)", "sales_quota", 2, factor=100)} END
         AS attainment_percent
FROM s FULL JOIN q USING (sales_person_id, order_year)
LEFT JOIN person p ON p.business_entity_id = sales_person_id
"""


REVENUE_BY_SALESPERSON_SQL = """
SELECT concat_ws(' ', p.first_name, p.middle_name, p.last_name) AS salesperson_name,
       CAST(round(sum(h.sub_total), 2) AS DECIMAL(38,2)) AS total_revenue
FROM sales_order_header h JOIN person p ON h.sales_person_id = p.business_entity_id
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def order_discounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Discount granted per order over its discounted lines (every line row counts).

    unit_price x qty is narrowed to decimal(24,4) and the discount to decimal(9,4) so that their
    product keeps all 8 fractional digits; Spark would otherwise round wide products to 6.
    """
    gross = (F.col("unit_price") * F.col("order_qty")).cast(dec(24, 4))
    discount = gross * F.col("unit_price_discount").cast(dec(9, 4))
    per_order = (
        lines.where(F.col("unit_price_discount") > 0)
        .groupBy("sales_order_id")
        .agg(F.sum(discount).alias("discount"))
    )
    return per_order.join(orders.select("sales_order_id"), "sales_order_id", "left_semi").select(
        "sales_order_id", half_up("discount", 2).alias("total_discount")
    )


ORDER_DISCOUNTS_SQL = """
SELECT d.sales_order_id,
       CAST(round(sum(d.unit_price * d.order_qty * d.unit_price_discount), 2) AS DECIMAL(38,2)) AS total_discount
FROM sales_order_detail d
WHERE d.unit_price_discount > 0
  AND d.sales_order_id IN (SELECT sales_order_id FROM sales_order_header)
GROUP BY d.sales_order_id
"""


def revenue_by_territory_month(orders: DataFrame, territory: DataFrame) -> DataFrame:
    """Revenue per territory name and calendar month ('2019 Mar'), by name then chronologically."""
    per_id = (
        orders.where(F.col("territory_id").isNotNull())
        .groupBy(
            "territory_id",
            F.year("order_date").alias("y"),
            F.month("order_date").alias("m"),
        )
        .agg(F.sum("sub_total").alias("revenue"))
    )
    return (
        per_id.join(F.broadcast(territory.select("territory_id", "name")), "territory_id")
        .groupBy(F.col("name").alias("territory_name"), "y", "m")
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy("territory_name", "y", "m")
        .select(
            "territory_name",
            month_label(F.col("y"), F.col("m")).alias("month_year"),
            half_up("revenue", 2).alias("total_revenue"),
        )
    )


REVENUE_BY_TERRITORY_MONTH_SQL = """
SELECT t.name AS territory_name, strftime(h.order_date, '%Y %b') AS month_year,
       CAST(round(sum(h.sub_total), 2) AS DECIMAL(38,2)) AS total_revenue
FROM sales_order_header h JOIN sales_territory t ON h.territory_id = t.territory_id
GROUP BY 1, 2
"""


def days_to_ship(orders: DataFrame, as_written: bool = False) -> DataFrame:
    """Calendar days from order to shipment per order; order_date as text like '02 Jan 16'.

    Unordered by default: a per-order listing needs no global sort. ``as_written`` sorts by the
    date text, day of month first, as the original statement ends up doing.
    """
    listed = orders.select(
        "sales_order_id",
        F.date_format("order_date", "dd MMM yy").alias("order_date"),
        day_diff(F.col("order_date"), F.col("ship_date")).cast("int").alias("days_taken_to_ship"),
    )
    return listed.orderBy("order_date") if as_written else listed


DAYS_TO_SHIP_SQL = """
SELECT sales_order_id, strftime(order_date, '%d %b %y') AS order_date,
       CAST(date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE)) AS INTEGER) AS days_taken_to_ship
FROM sales_order_header
"""


def seasonal_trend(orders: DataFrame) -> DataFrame:
    """Mean order value per calendar month, all years pooled, marked 'Peak' or 'BelowAverage'.

    'Peak' when the unrounded monthly mean exceeds the mean of all orders; the comparison is
    done exactly as sum_m * count_all > sum_all * count_m. The overall sums are taken from the
    monthly sums, so the header is scanned and shuffled once.
    """
    monthly = orders.groupBy(F.month("order_date").alias("m")).agg(
        F.sum("sub_total").alias("s"), F.count("sub_total").alias("c")
    )
    overall = monthly.agg(F.sum("s").alias("s_all"), F.sum("c").alias("c_all"))
    peak = F.col("s") * F.col("c_all") > F.col("s_all") * F.col("c")
    return (
        with_scalars(monthly, overall)
        .select(
            month_label(F.lit(2000), F.col("m"), "MMM").alias("month"),
            div_round(F.col("s"), F.col("c"), 2).alias("average_revenue"),
            F.when(peak, "Peak").otherwise("BelowAverage").alias("trend"),
        )
        .orderBy(F.col("average_revenue").desc(), "month")
    )


SEASONAL_TREND_SQL = f"""
WITH m AS (
  SELECT month(order_date) AS mo, sum(sub_total) AS s, count(sub_total) AS c
  FROM sales_order_header GROUP BY 1
), a AS (SELECT sum(sub_total) AS s_all, count(sub_total) AS c_all FROM sales_order_header)
SELECT strftime(make_date(2000, mo, 1), '%b') AS month,
       {duck_div_round("s", "c", 2)} AS average_revenue,
       CASE WHEN s * c_all > s_all * c THEN 'Peak' ELSE 'BelowAverage' END AS trend
FROM m, a ORDER BY 2 DESC, 1
"""


def order_anomalies(orders: DataFrame, threshold: float = 2) -> DataFrame:
    """Orders whose sub_total lies more than ``threshold`` sample deviations from the mean.

    Mean and deviation are rounded to cents first, as published; z = (sub_total - m) / s and the
    test |z| > threshold is evaluated exactly as |sub_total - m| > threshold * s. Mean and
    deviation are one global aggregate, inlined as scalar subqueries; no rows when s is 0 or NULL.
    """
    stats = orders.agg(
        mean_round("sub_total", 2).alias("_m"),
        half_up(F.stddev_samp("sub_total").cast(dec(38, 10)), 2).alias("_s"),
    )
    t = F.lit(threshold).cast(dec(20, 6))
    diff = F.col("sub_total") - F.col("_m")
    return (
        with_scalars(orders.select("sales_order_id", "sub_total"), stats)
        .where((F.col("_s") > 0) & (F.abs(diff) > t * F.col("_s")))
        .select(
            "sales_order_id",
            half_up("sub_total", 2, 19).alias("sub_total"),
            div_round(diff, F.col("_s"), 2).alias("deviation"),
        )
    )


ORDER_ANOMALIES_SQL = f"""
WITH s AS (
  SELECT {duck_div_round("sum(sub_total)", "count(sub_total)", 2)} AS m,
         CAST(round(CAST(stddev_samp(sub_total) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS sd
  FROM sales_order_header
)
SELECT h.sales_order_id, CAST(round(h.sub_total, 2) AS DECIMAL(19,2)) AS sub_total,
       {duck_div_round("h.sub_total - s.m", "s.sd", 2)} AS deviation
FROM sales_order_header h, s
WHERE s.sd > 0 AND abs(h.sub_total - s.m) > 2 * s.sd
"""


def monthly_revenue_unrounded(orders: DataFrame) -> DataFrame:
    """(y, m, revenue): exact sub_total sums per calendar year-month."""
    return orders.groupBy(
        F.year("order_date").alias("y"), F.month("order_date").alias("m")
    ).agg(F.sum("sub_total").alias("revenue"))


def peak_sales_month(orders: DataFrame) -> DataFrame:
    """The best calendar month by revenue against the best month before it.

    Ties go to the earliest month. The running maximum runs over one row per calendar month.
    """
    monthly = monthly_revenue_unrounded(orders)
    before = Window.orderBy("y", "m").rowsBetween(Window.unboundedPreceding, -1)
    ranked = monthly.withColumn("prev", F.max("revenue").over(before))
    best = ranked.orderBy(F.col("revenue").desc(), "y", "m").limit(1)
    return best.select(
        month_label(F.col("y"), F.col("m")).alias("month"),
        half_up("revenue", 2).alias("revenue"),
        half_up("prev", 2).alias("previous_peak"),
        div_round(F.col("revenue") - F.col("prev"), F.col("prev"), 2, factor=100).alias(
            "growth_percent"
        ),
    )


PEAK_SALES_MONTH_SQL = f"""
WITH mo AS (
  SELECT year(order_date) AS y, month(order_date) AS m, sum(sub_total) AS revenue
  FROM sales_order_header GROUP BY 1, 2
), r AS (
  SELECT y, m, revenue,
         max(revenue) OVER (ORDER BY y, m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM mo
), best AS (SELECT * FROM r ORDER BY revenue DESC, y, m LIMIT 1)
SELECT strftime(make_date(y, m, 1), '%Y %b') AS month,
       CAST(round(revenue, 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(prev, 2) AS DECIMAL(38,2)) AS previous_peak,
       {duck_div_round("revenue - prev", "prev", 2, 100)} AS growth_percent
FROM best
"""


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per calendar month (HyperLogLog++, ~1% error).

    The sketch keeps a fixed few kilobytes per month however many orders arrive, and partial
    sketches merge across partitions.
    """
    return (
        orders.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("n"))
        .select(
            F.make_date("y", "m", F.lit(1)).alias("order_month"),
            F.col("n").cast("double").alias("distinct_customers"),
        )
        .orderBy("order_month")
    )


def approx_order_value_quantiles(
    orders: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of sub_total (Greenwald-Khanna, rank error <= 1 / accuracy).

    The returned values are sub_totals that occur in the data.
    """
    qs = list(quantiles)
    approx = orders.agg(
        F.percentile_approx("sub_total", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v")
    )
    return approx.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("value"))
        ).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.value").cast(dec(19, 4)).alias("value"))


def current_lines(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The latest version of each order line: per sales_order_detail_id, the row with the
    latest modified_date. Rows sharing both are identical copies, so any of them will do.

    One shuffle and one sort by line id and date; a line has only a handful of versions, so no
    key is hot. ``keys`` names further columns that the line id determines (such as a storage
    block); input already partitioned by them skips the shuffle.
    """
    versions = Window.partitionBy(*(keys or []), "sales_order_detail_id").orderBy(F.desc("modified_date"))
    return lines.withColumn("_version", F.row_number().over(versions)).where("_version = 1").drop("_version")


ORDER_LINE_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date DESC) AS rn
  FROM sales_order_detail
) WHERE rn = 1
"""


def sold_lines(orders: DataFrame, lines: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The current lines of known orders, each with its order's ``order_date`` and
    ``online_order_flag``. ``current`` may pass the current lines if they are already at hand."""
    latest = current if current is not None else current_lines(lines)
    return latest.join(orders.select("sales_order_id", "order_date", "online_order_flag"), "sales_order_id")


def order_total_reconciliation(
    orders: DataFrame, lines: DataFrame, current: DataFrame | None = None
) -> DataFrame:
    """Orders whose sub_total differs from the sum of their current lines (to 4 places).

    An order without lines has a line sum of 0; lines of unknown orders are ignored. ``current``
    may pass the current lines if they are already at hand.
    """
    latest = (
        (current if current is not None else current_lines(lines))
        .groupBy("sales_order_id")
        .agg(F.sum("line_total").alias("line_sum"))
    )
    line_sum = half_up(F.coalesce(F.col("line_sum"), F.lit(0)), 4)
    return (
        orders.select("sales_order_id", "sub_total")
        .join(latest, "sales_order_id", "left")
        .withColumn("line_sum", line_sum)
        .where(F.col("sub_total") != F.col("line_sum"))
        .select(
            "sales_order_id",
            "sub_total",
            "line_sum",
            (F.col("sub_total") - F.col("line_sum")).cast(dec(38, 4)).alias("difference"),
        )
    )


ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH cur AS ({ORDER_LINE_CURRENT_SQL}),
s AS (SELECT sales_order_id, sum(line_total) AS line_sum FROM cur GROUP BY 1)
SELECT h.sales_order_id, h.sub_total,
       CAST(round(coalesce(s.line_sum, 0), 4) AS DECIMAL(38,4)) AS line_sum,
       CAST(h.sub_total - round(coalesce(s.line_sum, 0), 4) AS DECIMAL(38,4)) AS difference
FROM sales_order_header h LEFT JOIN s ON h.sales_order_id = s.sales_order_id
WHERE h.sub_total <> round(coalesce(s.line_sum, 0), 4)
"""


