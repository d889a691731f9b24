"""orderlens: sales and business-performance analytics on Spark DataFrames.

The library audits and cleans the order-entry extracts of a retailer (orders, order lines,
customers, people, stores, products, stock and purchasing) and computes revenue, margin,
customer, product, inventory and supplier reports from them.

Layout:

* ``sources``   - declared table schemas and checked readers.
* ``functions`` - column expressions shared by the operators (exact rounding, names, dates).
* ``operators`` - pure ``DataFrame -> DataFrame`` reports and audits.
* ``plans``     - batch jobs that write tables (load, merge, audit, publish, alert, report run).
* ``streaming`` - Structured Streaming jobs over the order and order-line extracts.
* ``runs``      - one ``(spark, tables_dir)`` entry per named report, reading the extract folder.
"""

__version__ = "0.1.0"
