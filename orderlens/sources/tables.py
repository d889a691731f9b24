"""Declared schemas of the twelve raw extract tables and a checked Parquet reader.

Every table is one Parquet file (or folder) named ``<table>.parquet`` under a tables folder.
Reading checks the file's column names and types against the declared schema, so a changed
extract fails loudly instead of flowing into a report with the wrong types. The check reads only
the Parquet footer; no data is scanned.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """A StructType from 'name TYPE, ...' using the handful of types the extracts use."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.split(" ")
        decimal = re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", type_name)
        dtype = DecimalType(int(decimal[1]), int(decimal[2])) if decimal else _SIMPLE_TYPES[type_name]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


# Declared column names and types of the extract tables, in file order.
SCHEMAS: dict[str, StructType] = {
    name: _schema(ddl)
    for name, ddl in {
        "sales_order_header": (
            "sales_order_id BIGINT, revision_number INT, order_date TIMESTAMP_NTZ, "
            "due_date TIMESTAMP_NTZ, ship_date TIMESTAMP_NTZ, status INT, online_order_flag BOOLEAN, "
            "purchase_order_number STRING, customer_id BIGINT, sales_person_id BIGINT, "
            "territory_id BIGINT, sub_total DECIMAL(19,4), tax_amt DECIMAL(19,4), "
            "freight DECIMAL(19,4), total_due DECIMAL(19,4), comment STRING, "
            "modified_date TIMESTAMP_NTZ"
        ),
        "sales_order_detail": (
            "sales_order_id BIGINT, sales_order_detail_id BIGINT, carrier_tracking_number STRING, "
            "order_qty INT, product_id BIGINT, special_offer_id INT, unit_price DECIMAL(19,4), "
            "unit_price_discount DECIMAL(19,4), line_total DECIMAL(38,6), modified_date TIMESTAMP_NTZ"
        ),
        "sales_customer": (
            "customer_id BIGINT, person_id BIGINT, store_id BIGINT, territory_id BIGINT, "
            "account_number STRING, modified_date TIMESTAMP_NTZ"
        ),
        "person": (
            "business_entity_id BIGINT, person_type STRING, title STRING, first_name STRING, "
            "middle_name STRING, last_name STRING, suffix STRING, email_promotion INT, "
            "email_address STRING, phone_number STRING, modified_date TIMESTAMP_NTZ"
        ),
        "store": (
            "business_entity_id BIGINT, name STRING, sales_person_id BIGINT, "
            "modified_date TIMESTAMP_NTZ"
        ),
        "sales_territory": (
            "territory_id BIGINT, name STRING, country_region_code STRING, territory_group STRING, "
            "modified_date TIMESTAMP_NTZ"
        ),
        "product": (
            "product_id BIGINT, name STRING, product_number STRING, color STRING, size STRING, "
            "style STRING, class STRING, standard_cost DECIMAL(19,4), list_price DECIMAL(19,4), "
            "product_subcategory_id BIGINT, sell_start_date TIMESTAMP_NTZ, "
            "sell_end_date TIMESTAMP_NTZ, modified_date TIMESTAMP_NTZ"
        ),
        "product_subcategory": (
            "product_subcategory_id BIGINT, name STRING, product_category_id BIGINT, "
            "category_name STRING, modified_date TIMESTAMP_NTZ"
        ),
        "product_inventory": (
            "product_id BIGINT, location_id INT, shelf STRING, bin INT, quantity INT, "
            "modified_date TIMESTAMP_NTZ"
        ),
        "vendor": (
            "business_entity_id BIGINT, account_number STRING, name STRING, credit_rating INT, "
            "preferred_vendor_status BOOLEAN, active_flag BOOLEAN, modified_date TIMESTAMP_NTZ"
        ),
        "purchase_order_header": (
            "purchase_order_id BIGINT, revision_number INT, status INT, employee_id BIGINT, "
            "vendor_id BIGINT, ship_method_id INT, order_date TIMESTAMP_NTZ, "
            "ship_date TIMESTAMP_NTZ, sub_total DECIMAL(19,4), tax_amt DECIMAL(19,4), "
            "freight DECIMAL(19,4), total_due DECIMAL(19,4), modified_date TIMESTAMP_NTZ"
        ),
        "purchase_order_detail": (
            "purchase_order_id BIGINT, purchase_order_detail_id BIGINT, due_date TIMESTAMP_NTZ, "
            "order_qty INT, product_id BIGINT, unit_price DECIMAL(19,4), line_total DECIMAL(19,4), "
            "received_qty DECIMAL(8,2), rejected_qty DECIMAL(8,2), modified_date TIMESTAMP_NTZ"
        ),
    }.items()
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``actual`` has the declared names and types, in order."""
    want = [(f.name, f.dataType) for f in SCHEMAS[name].fields]
    got = [(f.name, f.dataType) for f in actual.fields]
    if want != got:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(
            f"{name}: columns differ from the declared schema; "
            f"missing or retyped {missing}, unexpected {extra}"
        )


def read_table(spark: SparkSession, tables_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one extract table; with ``check`` its footer schema must match the declaration."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if check:
        check_schema(name, df.schema)
    return df


class SalesTables:
    """Lazy, memoized access to the extract tables of one folder: ``tables.product`` etc.

    Each attribute is a plain Parquet scan, so Catalyst prunes columns and pushes filters into
    the scan of whichever report uses it.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, check: bool = True):
        self.spark = spark
        self.tables_dir = tables_dir
        self._check = check
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name, self._check)
        return self._cache[name]

    # Short aliases used throughout the operators.
    @property
    def orders(self) -> DataFrame:
        return self.sales_order_header

    @property
    def lines(self) -> DataFrame:
        return self.sales_order_detail
