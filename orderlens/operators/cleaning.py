"""Data-quality audits and cleaned views over the raw extracts.

Audits return the offending rows unchanged; cleaned views return one row per input row with
the fix applied. Everything is row-local (filters and projections that stay inside whole-stage
codegen) except the few checks that need another table, which use semi or anti joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import ts_literal
from orderlens.functions.numeric import dec, div_round, duck_div_round, half_up
from orderlens.functions.text import full_name, phone_digits10, phone_last12, standardized_title
from orderlens.functions.totals import with_scalars
from orderlens.session import saved

# Lowest plausible order year; earlier dates are data-entry faults.
MIN_VALID_YEAR = 2000

# Snapshot time for the date and charge audits when run over the extracts: the first instant
# after their period (orders run to the end of 2023), so later dates count as future.
AUDIT_AS_OF = dt.datetime(2024, 1, 1)
AUDIT_AS_OF_SQL = "TIMESTAMP '2024-01-01 00:00:00'"


def _as_of(as_of: dt.datetime | str | None) -> Column:
    """A literal snapshot time, or the session's local clock when none is given."""
    return F.localtimestamp() if as_of is None else ts_literal(as_of)


def products_missing_attributes(product: DataFrame) -> DataFrame:
    """Products whose size, color, style or class is NULL (blank strings are not NULL)."""
    missing = F.lit(False)
    for c in ("size", "color", "style", "class"):
        missing = missing | F.col(c).isNull()
    return product.where(missing)


PRODUCTS_MISSING_ATTRIBUTES_SQL = """
SELECT * FROM product WHERE size IS NULL OR color IS NULL OR style IS NULL OR class IS NULL
"""


def cleaned_products(product: DataFrame, as_written: bool = False) -> DataFrame:
    """Product view with NULL size, color, style and class replaced by placeholder labels.

    ``as_written`` fills cleaned_class from size, as the original view does.
    """
    return product.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.coalesce("size", F.lit("No Size")).alias("cleaned_size"),
        F.coalesce("color", F.lit("No Color")).alias("cleaned_color"),
        F.coalesce("style", F.lit("No Style")).alias("cleaned_style"),
        F.coalesce("size" if as_written else "class", F.lit("No Class")).alias("cleaned_class"),
    )


CLEANED_PRODUCTS_SQL = """
SELECT product_id, name AS product_name, coalesce(size, 'No Size') AS cleaned_size,
       coalesce(color, 'No Color') AS cleaned_color, coalesce(style, 'No Style') AS cleaned_style,
       coalesce(class, 'No Class') AS cleaned_class
FROM product
"""


def cleaned_persons(person: DataFrame) -> DataFrame:
    """Person view: title defaulted to 'N/A' when NULL, and one full-name column."""
    return person.select(
        "business_entity_id",
        F.coalesce("title", F.lit("N/A")).alias("title"),
        full_name().alias("full_name"),
    )


CLEANED_PERSONS_SQL = """
SELECT business_entity_id, coalesce(title, 'N/A') AS title,
       concat_ws(' ', first_name, middle_name, last_name) AS full_name
FROM person
"""


def standardized_titles(person: DataFrame) -> DataFrame:
    """Titles trimmed and capitalized; Mr, Mrs, Ms and Dr end in exactly one dot."""
    return person.select(
        "business_entity_id",
        standardized_title(F.col("title")).alias("standardized_title"),
        full_name().alias("full_name"),
    )


STANDARDIZED_TITLES_SQL = """
WITH t AS (
  SELECT business_entity_id, title, trim(title) AS t, regexp_replace(trim(title), '\\.+$', '') AS b,
         concat_ws(' ', first_name, middle_name, last_name) AS full_name
  FROM person
)
SELECT business_entity_id,
       CASE WHEN title IS NULL OR t = '' THEN 'N/A'
            WHEN lower(b) IN ('mr', 'mrs', 'ms', 'dr') THEN upper(b[1]) || lower(b[2:]) || '.'
            ELSE upper(t[1]) || lower(t[2:]) END AS standardized_title,
       full_name
FROM t
"""


def _date_outside(c: str, as_of: Column) -> Column:
    """Date after ``as_of`` or before 2000, NULL for a NULL date; plain comparisons that a scan
    can use to skip rows."""
    return (F.col(c) > as_of) | (F.col(c) < ts_literal(dt.datetime(MIN_VALID_YEAR, 1, 1)))


def _date_invalid(c: str, as_of: Column) -> Column:
    """Date after ``as_of`` or before 2000; a NULL date is never invalid."""
    return F.coalesce(_date_outside(c, as_of), F.lit(False))


def invalid_order_date_rows(orders: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Whole header rows whose order or ship date lies after ``as_of`` or before 2000."""
    t = _as_of(as_of)
    return orders.where(_date_outside("order_date", t) | _date_outside("ship_date", t))


def invalid_order_dates(orders: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Orders whose order or ship date lies after ``as_of`` or before the year 2000."""
    return invalid_order_date_rows(orders, as_of).select("sales_order_id", "order_date", "ship_date")


def invalid_order_dates_sql(as_of: str) -> str:
    return f"""
SELECT sales_order_id, order_date, ship_date FROM sales_order_header
WHERE coalesce(order_date > {as_of} OR year(order_date) < 2000, false)
   OR coalesce(ship_date > {as_of} OR year(ship_date) < 2000, false)
"""


INVALID_ORDER_DATES_SQL = invalid_order_dates_sql(AUDIT_AS_OF_SQL)


def order_date_flags(orders: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Each order's dates flagged 'Future', 'TooOld' or 'Valid' and clamped into range.

    Clamping maps dates into [2000-01-01 00:00, as_of]; NULL stays NULL.
    """
    t = _as_of(as_of)
    floor = ts_literal(dt.datetime(MIN_VALID_YEAR, 1, 1))
    future = F.coalesce(F.col("order_date") > t, F.lit(False)) | F.coalesce(F.col("ship_date") > t, F.lit(False))
    old = F.coalesce(F.year("order_date") < MIN_VALID_YEAR, F.lit(False)) | F.coalesce(
        F.year("ship_date") < MIN_VALID_YEAR, F.lit(False)
    )

    def clamp(c: str) -> Column:
        return F.when(F.col(c) < floor, floor).when(F.col(c) > t, t).otherwise(F.col(c))

    return orders.select(
        "sales_order_id",
        "order_date",
        "ship_date",
        F.when(future, "Future").when(old, "TooOld").otherwise("Valid").alias("date_status"),
        clamp("order_date").alias("cleaned_order_date"),
        clamp("ship_date").alias("cleaned_ship_date"),
    )


def order_date_flags_sql(as_of: str) -> str:
    return f"""
SELECT sales_order_id, order_date, ship_date,
       CASE WHEN coalesce(order_date > {as_of}, false) OR coalesce(ship_date > {as_of}, false) THEN 'Future'
            WHEN coalesce(year(order_date) < 2000, false) OR coalesce(year(ship_date) < 2000, false) THEN 'TooOld'
            ELSE 'Valid' END AS date_status,
       CASE WHEN order_date < TIMESTAMP '2000-01-01' THEN TIMESTAMP '2000-01-01'
            WHEN order_date > {as_of} THEN {as_of} ELSE order_date END AS cleaned_order_date,
       CASE WHEN ship_date < TIMESTAMP '2000-01-01' THEN TIMESTAMP '2000-01-01'
            WHEN ship_date > {as_of} THEN {as_of} ELSE ship_date END AS cleaned_ship_date
FROM sales_order_header
"""


ORDER_DATE_FLAGS_SQL = order_date_flags_sql(AUDIT_AS_OF_SQL)


def duplicate_emails(person: DataFrame, min_entities: int = 2) -> DataFrame:
    """Lower-cased email addresses held by at least ``min_entities`` distinct people.

    occurrences counts person rows; business_entity_ids lists the distinct ids ascending,
    comma-separated. Rows are first reduced to distinct (address, id) pairs by a shuffle on
    both columns, which spreads a heavily shared address over many tasks; the second shuffle
    by address then carries one row per pair, partially aggregated on the map side, and
    addresses with fewer distinct ids are dropped after the count.
    """
    emails = person.where(F.col("email_address").isNotNull()).select(
        F.lower("email_address").alias("email_address"), "business_entity_id"
    )
    pairs = emails.groupBy("email_address", "business_entity_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.groupBy("email_address")
        .agg(
            F.sum("n").cast("bigint").alias("occurrences"),
            F.count(F.lit(1)).alias("_ids"),
            F.sort_array(F.collect_list("business_entity_id")).alias("_id_list"),
        )
        .where(F.col("_ids") >= min_entities)
        .select(
            "email_address",
            "occurrences",
            F.array_join(F.transform("_id_list", lambda x: x.cast("string")), ",").alias("business_entity_ids"),
        )
        .orderBy(F.col("occurrences").desc(), "email_address")
    )


DUPLICATE_EMAILS_SQL = """
SELECT lower(email_address) AS email_address, CAST(count(*) AS BIGINT) AS occurrences,
       array_to_string(list_sort(list(DISTINCT business_entity_id)), ',') AS business_entity_ids
FROM person WHERE email_address IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT business_entity_id) >= 2 ORDER BY 2 DESC, 1
"""


def cleaned_phones(person: DataFrame) -> DataFrame:
    """Phone view stripping separators; long values keep their last 12 characters."""
    return person.where(F.col("phone_number").isNotNull()).select(
        "business_entity_id",
        F.col("phone_number").alias("original_phone"),
        phone_last12(F.col("phone_number")).alias("cleaned_phone"),
    )


CLEANED_PHONES_SQL = """
SELECT business_entity_id, phone_number AS original_phone,
       CASE WHEN length(rtrim(phone_number, ' ')) > 12
            THEN replace(replace(right(rtrim(phone_number, ' '), 12), '-', ''), ' ', '')
            ELSE replace(phone_number, '-', '') END AS cleaned_phone
FROM person WHERE phone_number IS NOT NULL
"""


def normalized_phones(person: DataFrame) -> DataFrame:
    """Phones reduced to their last ten ASCII digits; valid when exactly ten remain."""
    cleaned = phone_digits10(F.col("phone_number"))
    return person.where(F.col("phone_number").isNotNull()).select(
        "business_entity_id",
        F.col("phone_number").alias("original_phone"),
        cleaned.alias("cleaned_phone"),
        (F.length(cleaned) == 10).alias("is_valid"),
    )


NORMALIZED_PHONES_SQL = """
SELECT business_entity_id, phone_number AS original_phone,
       right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 10) AS cleaned_phone,
       length(right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 10)) = 10 AS is_valid
FROM person WHERE phone_number IS NOT NULL
"""


def _charge_bad(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) < 0)


def invalid_order_charges(orders: DataFrame) -> DataFrame:
    """Orders whose freight or tax is NULL or negative (zero is valid), all columns."""
    return orders.where(_charge_bad("freight") | _charge_bad("tax_amt"))


INVALID_ORDER_CHARGES_SQL = """
SELECT * FROM sales_order_header
WHERE freight IS NULL OR freight < 0 OR tax_amt IS NULL OR tax_amt < 0
"""


def imputed_order_charges(orders: DataFrame, strategy: str = "zero") -> DataFrame:
    """Faulty freight and tax named and replaced.

    issue_type lists, comma-separated and in this order, freight_missing, freight_negative,
    tax_missing, tax_negative. Bad values become 0 under 'zero'; under 'territory_mean' they
    become the mean valid value of the column in the order's territory (over all orders when the
    territory is NULL or has no valid value), to 4 places. The means come from one small
    aggregate per territory (bounded by the territory dimension), broadcast back to the faulty
    rows.
    """
    if strategy not in ("zero", "territory_mean"):
        raise ValueError(f"unknown strategy {strategy!r}")
    issues = F.concat_ws(
        ",",
        F.when(F.col("freight").isNull(), "freight_missing"),
        F.when(F.col("freight") < 0, "freight_negative"),
        F.when(F.col("tax_amt").isNull(), "tax_missing"),
        F.when(F.col("tax_amt") < 0, "tax_negative"),
    )
    faulty = invalid_order_charges(orders).select(
        "sales_order_id", "territory_id", "freight", "tax_amt", issues.alias("issue_type")
    )
    if strategy == "zero":
        fill_freight = fill_tax = F.lit(0)
        filled = faulty
    else:

        def valid(c: str) -> Column:
            return F.when(~_charge_bad(c), F.col(c))

        def means(df: DataFrame) -> list[Column]:
            return [
                F.sum(valid("freight")).alias("_sf"),
                F.count(valid("freight")).alias("_cf"),
                F.sum(valid("tax_amt")).alias("_st"),
                F.count(valid("tax_amt")).alias("_ct"),
            ]

        # One aggregate per territory (NULL included) feeds both the territory means and the
        # overall means, so the header is scanned and shuffled once.
        by_territory = orders.groupBy("territory_id").agg(*means(orders))
        per_territory = by_territory.where(F.col("territory_id").isNotNull())
        overall = by_territory.agg(*[F.sum(c).alias(c + "_all") for c in ("_sf", "_cf", "_st", "_ct")])
        filled = with_scalars(faulty.join(F.broadcast(per_territory), "territory_id", "left"), overall)

        def pick(s: str, c: str) -> Column:
            own = div_round(F.col(s), F.col(c), 4, precision=19)
            everyone = div_round(F.col(s + "_all"), F.col(c + "_all"), 4, precision=19)
            return F.when(F.coalesce(F.col(c), F.lit(0)) > 0, own).otherwise(everyone)

        fill_freight, fill_tax = pick("_sf", "_cf"), pick("_st", "_ct")

    return filled.select(
        "sales_order_id",
        "freight",
        "tax_amt",
        "issue_type",
        F.when(_charge_bad("freight"), fill_freight).otherwise(F.col("freight")).cast(dec(19, 4)).alias("cleaned_freight"),
        F.when(_charge_bad("tax_amt"), fill_tax).otherwise(F.col("tax_amt")).cast(dec(19, 4)).alias("cleaned_tax"),
    )


IMPUTED_ORDER_CHARGES_SQL = """
SELECT sales_order_id, freight, tax_amt,
       concat_ws(',', CASE WHEN freight IS NULL THEN 'freight_missing' END,
                      CASE WHEN freight < 0 THEN 'freight_negative' END,
                      CASE WHEN tax_amt IS NULL THEN 'tax_missing' END,
                      CASE WHEN tax_amt < 0 THEN 'tax_negative' END) AS issue_type,
       CAST(CASE WHEN freight IS NULL OR freight < 0 THEN 0 ELSE freight END AS DECIMAL(19,4)) AS cleaned_freight,
       CAST(CASE WHEN tax_amt IS NULL OR tax_amt < 0 THEN 0 ELSE tax_amt END AS DECIMAL(19,4)) AS cleaned_tax
FROM sales_order_header
WHERE freight IS NULL OR freight < 0 OR tax_amt IS NULL OR tax_amt < 0
"""

IMPUTED_ORDER_CHARGES_TERRITORY_MEAN_SQL = f"""
WITH v AS (
  SELECT territory_id,
         CASE WHEN freight >= 0 THEN freight END AS f, CASE WHEN tax_amt >= 0 THEN tax_amt END AS t
  FROM sales_order_header
), pt AS (
  SELECT territory_id, sum(f) AS sf, count(f) AS cf, sum(t) AS st, count(t) AS ct
  FROM v WHERE territory_id IS NOT NULL GROUP BY 1
), a AS (SELECT sum(f) AS sf, count(f) AS cf, sum(t) AS st, count(t) AS ct FROM v)
SELECT h.sales_order_id, h.freight, h.tax_amt,
       concat_ws(',', CASE WHEN h.freight IS NULL THEN 'freight_missing' END,
                      CASE WHEN h.freight < 0 THEN 'freight_negative' END,
                      CASE WHEN h.tax_amt IS NULL THEN 'tax_missing' END,
                      CASE WHEN h.tax_amt < 0 THEN 'tax_negative' END) AS issue_type,
       CAST(CASE WHEN h.freight IS NULL OR h.freight < 0 THEN
              CASE WHEN coalesce(pt.cf, 0) > 0 THEN {duck_div_round("pt.sf", "pt.cf", 4, 1, 19)}
                   ELSE {duck_div_round("a.sf", "a.cf", 4, 1, 19)} END
            ELSE h.freight END AS DECIMAL(19,4)) AS cleaned_freight,
       CAST(CASE WHEN h.tax_amt IS NULL OR h.tax_amt < 0 THEN
              CASE WHEN coalesce(pt.ct, 0) > 0 THEN {duck_div_round("pt.st", "pt.ct", 4, 1, 19)}
                   ELSE {duck_div_round("a.st", "a.ct", 4, 1, 19)} END
            ELSE h.tax_amt END AS DECIMAL(19,4)) AS cleaned_tax
FROM sales_order_header h LEFT JOIN pt ON h.territory_id = pt.territory_id CROSS JOIN a
WHERE h.freight IS NULL OR h.freight < 0 OR h.tax_amt IS NULL OR h.tax_amt < 0
"""


def invalid_product_price_rows(product: DataFrame) -> DataFrame:
    """Whole product rows whose list price is NULL or below standard cost."""
    return product.where(F.col("list_price").isNull() | (F.col("list_price") < F.col("standard_cost")))


def invalid_product_prices(product: DataFrame) -> DataFrame:
    """Products whose list price is NULL or below standard cost (equal is valid)."""
    return invalid_product_price_rows(product).select("product_id", "name", "standard_cost", "list_price")


INVALID_PRODUCT_PRICES_SQL = """
SELECT product_id, name, standard_cost, list_price FROM product
WHERE list_price IS NULL OR list_price < standard_cost
"""


def product_price_status(product: DataFrame, min_margin: float = 0.2) -> DataFrame:
    """Every product's price marked 'OK' or 'Invalid', with a suggested price for invalid ones.

    The suggestion is standard_cost x (1 + min_margin), to cents.
    """
    invalid = F.col("list_price").isNull() | (F.col("list_price") < F.col("standard_cost"))
    factor = F.lit(1 + min_margin).cast(dec(12, 6))
    return product.select(
        "product_id",
        "name",
        "standard_cost",
        "list_price",
        div_round(F.col("list_price") - F.col("standard_cost"), F.col("standard_cost"), 4, factor=100).alias(
            "margin_percent"
        ),
        F.when(invalid, "Invalid").otherwise("OK").alias("status"),
        F.when(invalid, half_up(F.col("standard_cost") * factor, 2)).alias("suggested_price"),
    )


PRODUCT_PRICE_STATUS_SQL = f"""
SELECT product_id, name, standard_cost, list_price,
       {duck_div_round("list_price - standard_cost", "standard_cost", 4, 100)} AS margin_percent,
       CASE WHEN list_price IS NULL OR list_price < standard_cost THEN 'Invalid' ELSE 'OK' END AS status,
       CASE WHEN list_price IS NULL OR list_price < standard_cost
            THEN CAST(round(standard_cost * CAST(1.2 AS DECIMAL(12,6)), 2) AS DECIMAL(38,2)) END AS suggested_price
FROM product
"""


def _link(column: str) -> Column:
    """``column``, an id; where it is null, a negative number that no entity has. Most customers have
    no store and many no person, and null keys would all meet in one task of a join."""
    return F.coalesce(column, -1 - F.abs("customer_id"))


def customer_completeness(customer: DataFrame, person: DataFrame, store: DataFrame) -> DataFrame:
    """Per customer: whether its person link and its store link resolve.

    The id lists are de-duplicated before the outer joins so each customer gets exactly one row.
    """
    persons = person.select(F.col("business_entity_id").alias("_person")).distinct().withColumn("_p", F.lit(True))
    stores = store.select(F.col("business_entity_id").alias("_store")).distinct().withColumn("_s", F.lit(True))
    flagged = (
        customer.select("customer_id", "person_id", "store_id")
        .join(persons, _link("person_id") == F.col("_person"), "left")
        .join(stores, _link("store_id") == F.col("_store"), "left")
        .select(
            "customer_id",
            F.coalesce("_p", F.lit(False)).alias("has_person"),
            F.coalesce("_s", F.lit(False)).alias("has_store"),
        )
    )
    return flagged.withColumn("is_incomplete", ~F.col("has_person") & ~F.col("has_store"))


CUSTOMER_COMPLETENESS_SQL = """
SELECT c.customer_id,
       c.person_id IN (SELECT business_entity_id FROM person) IS TRUE AS has_person,
       c.store_id IN (SELECT business_entity_id FROM store) IS TRUE AS has_store,
       NOT (c.person_id IN (SELECT business_entity_id FROM person) IS TRUE)
         AND NOT (c.store_id IN (SELECT business_entity_id FROM store) IS TRUE) AS is_incomplete
FROM sales_customer c
"""


def orphan_customer_rows(customer: DataFrame, person: DataFrame, store: DataFrame) -> DataFrame:
    """Whole customer rows whose person_id matches no person and store_id no store."""
    persons = person.select(F.col("business_entity_id").alias("_person"))
    stores = store.select(F.col("business_entity_id").alias("_store"))
    nobody = customer.join(persons, _link("person_id") == F.col("_person"), "left_anti")
    return nobody.join(stores, _link("store_id") == F.col("_store"), "left_anti").select(*customer.columns)


def orphan_customers(
    customer: DataFrame, person: DataFrame, store: DataFrame, as_written: bool = False
) -> DataFrame:
    """Customers whose person_id matches no person and whose store_id matches no store.

    ``as_written`` reproduces the original check: the customer id itself is looked up among
    person ids and among store ids, and a customer missing from either counts.
    """
    if not as_written:
        return orphan_customer_rows(customer, person, store).select("customer_id")
    ids = customer.select("customer_id")
    in_person = ids.join(person.select(F.col("business_entity_id").alias("customer_id")), "customer_id", "left_semi")
    in_store = ids.join(store.select(F.col("business_entity_id").alias("customer_id")), "customer_id", "left_semi")
    return ids.join(in_person.join(in_store, "customer_id", "left_semi"), "customer_id", "left_anti")


ORPHAN_CUSTOMERS_SQL = """
SELECT customer_id FROM sales_customer c
WHERE NOT EXISTS (SELECT 1 FROM person p WHERE p.business_entity_id = c.person_id)
  AND NOT EXISTS (SELECT 1 FROM store s WHERE s.business_entity_id = c.store_id)
"""


#: Join keys that the lines of one product are spread over.
PRODUCT_PARTS = 16


def sales_fact(lines: DataFrame, orders: DataFrame, product: DataFrame) -> DataFrame:
    """Line-grain sales fact: each detail row with its order header and product.

    Lines without a known order or product drop out; repeated and superseded rows each give a
    row. Amounts are rounded to cents. The order's freight repeats on each of its lines, so it
    must not be summed over lines.

    One product can hold a large share of all lines, so the lines of each product are spread over
    ``PRODUCT_PARTS`` join keys by their order; the far smaller catalogue is repeated for each.
    Both joins hash the smaller side, whose ids are unique, so no task sorts its lines in memory.
    """
    names = product.select(
        "product_id",
        F.col("name").alias("cleaned_product_name"),
        F.explode(F.sequence(F.lit(0), F.lit(PRODUCT_PARTS - 1))).alias("_part"),
    )
    headers = orders.select("sales_order_id", "order_date", "customer_id", "freight")
    return (
        lines.select("sales_order_id", "product_id", "line_total")
        .join(headers.hint("shuffle_hash"), "sales_order_id")
        .withColumn("_part", F.pmod(F.hash("sales_order_id"), F.lit(PRODUCT_PARTS)))
        .join(names.hint("shuffle_hash"), ["product_id", "_part"])
        .select(
            "sales_order_id",
            "order_date",
            "customer_id",
            "product_id",
            "cleaned_product_name",
            half_up("line_total", 2).alias("line_total"),
            half_up("freight", 2, 19).alias("freight"),
        )
    )


SALES_FACT_SQL = """
SELECT d.sales_order_id, h.order_date, h.customer_id, d.product_id, p.name AS cleaned_product_name,
       CAST(round(d.line_total, 2) AS DECIMAL(38,2)) AS line_total,
       CAST(round(h.freight, 2) AS DECIMAL(19,2)) AS freight
FROM sales_order_detail d
JOIN sales_order_header h ON d.sales_order_id = h.sales_order_id
JOIN product p ON d.product_id = p.product_id
"""


def cleaned_sales_fact(
    lines: DataFrame,
    orders: DataFrame,
    product: DataFrame,
    customer: DataFrame,
    person: DataFrame,
    store: DataFrame,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """The sales fact on cleaned dates and charges, without orders of orphan customers.

    order_date is clamped into [2000-01-01, as_of]; faulty freight becomes 0; orders of
    customers that resolve to neither a person nor a store are dropped.
    """
    orphans = orphan_customers(customer, person, store)
    t = _as_of(as_of)
    floor = ts_literal(dt.datetime(MIN_VALID_YEAR, 1, 1))
    clean_orders = orders.join(orphans, "customer_id", "left_anti").select(
        "sales_order_id",
        F.when(F.col("order_date") < floor, floor)
        .when(F.col("order_date") > t, t)
        .otherwise(F.col("order_date"))
        .alias("order_date"),
        "customer_id",
        F.when(_charge_bad("freight"), F.lit(0)).otherwise(F.col("freight")).cast(dec(19, 4)).alias("freight"),
    )
    return sales_fact(lines, clean_orders, product)


def cleaned_sales_fact_sql(as_of: str) -> str:
    return f"""
SELECT d.sales_order_id,
       CASE WHEN h.order_date < TIMESTAMP '2000-01-01' THEN TIMESTAMP '2000-01-01'
            WHEN h.order_date > {as_of} THEN {as_of} ELSE h.order_date END AS order_date,
       h.customer_id, d.product_id, p.name AS cleaned_product_name,
       CAST(round(d.line_total, 2) AS DECIMAL(38,2)) AS line_total,
       CAST(round(CASE WHEN h.freight IS NULL OR h.freight < 0 THEN 0 ELSE h.freight END, 2) AS DECIMAL(19,2)) AS freight
FROM sales_order_detail d
JOIN sales_order_header h ON d.sales_order_id = h.sales_order_id
JOIN product p ON d.product_id = p.product_id
WHERE h.customer_id NOT IN ({ORPHAN_CUSTOMERS_SQL})
"""


CLEANED_SALES_FACT_SQL = cleaned_sales_fact_sql(AUDIT_AS_OF_SQL)


def orphan_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Detail rows whose order is not in the header."""
    return lines.join(orders.select("sales_order_id"), "sales_order_id", "left_anti")


def unknown_product_lines(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Detail rows whose product is not in the catalogue."""
    return lines.join(product.select("product_id"), "product_id", "left_anti")


def duplicate_email_holders(person: DataFrame) -> DataFrame:
    """Every person row with its address and whether someone else has it too.

    Addresses are compared in lower case, untrimmed; a NULL address is never a duplicate. Only
    the least and the greatest id per address are needed, so a widely shared address costs one
    small row per task. These are stored before the join back, where Spark can then split such an
    address; people without one are spread by their id.
    """
    address = F.coalesce(F.lower("email_address"), F.concat(F.lit("\n"), "business_entity_id"))
    holders = person.select("business_entity_id", "email_address", address.alias("_address"))
    shared = saved(
        holders.where(F.col("email_address").isNotNull())
        .groupBy("_address")
        .agg(F.min("business_entity_id").alias("_low"), F.max("business_entity_id").alias("_high"))
        .where("_low != _high")
        .select("_address", F.lit(True).alias("_shared"))
    )
    return holders.join(shared, "_address", "left").select(
        "business_entity_id", "email_address", F.coalesce("_shared", F.lit(False)).alias("is_duplicate")
    )


DUPLICATE_EMAIL_HOLDERS_SQL = """
SELECT business_entity_id, email_address,
       coalesce(lower(email_address) IN (
         SELECT lower(email_address) FROM person WHERE email_address IS NOT NULL
         GROUP BY 1 HAVING count(DISTINCT business_entity_id) > 1), false) AS is_duplicate
FROM person
"""
