"""marketstar: e-commerce order analytics on Spark.

Loads and validates nine raw marketplace tables, models them as a star schema
(calendar, customer, product, seller and delivery dimensions around an
order-line fact), and answers executive, sales and operations questions as
Spark DataFrames: revenue, distinct orders, average order value, calendar
month-over-month growth, category rankings, customer segments and
late-delivery rates, all under slicers and a row-level role.

Every function builds a lazy DataFrame plan; nothing is collected except
bounded scalars (row counts, a handful of histogram buckets).
"""

from marketstar.sources.raw import RawTables, read_raw_tables
from marketstar.operators.star import Star, build_star

__all__ = ["RawTables", "read_raw_tables", "Star", "build_star"]
