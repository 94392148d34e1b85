"""shoplens: e-commerce funnel, sales, order and retention analytics on Spark.

The library is a set of pure DataFrame functions over a shop's star schema
(user actions, order rows, shoppers, products, offers, campaigns and a
calendar).  Every analysis is declared with Spark's built-in DataFrame API, so
Catalyst prunes columns, pushes filters into the Parquet scans and picks the
join strategy, and the same code runs on a laptop or a large cluster.

Layout:

* ``shoplens.sources``   - raw table schemas, loading, cleaned views, sinks
* ``shoplens.functions`` - Column expressions: date parsing, offer pricing,
  ages, money rounding and percentages
* ``shoplens.operators`` - reusable DataFrame operators: funnels, priced
  sales groups, shares, period changes, rankings, gaps, retention,
  connected components
* ``shoplens.plans``     - the analyses, each ``(spark, data_dir) -> DataFrame``
* ``shoplens.streaming`` - Structured Streaming jobs over the action log and
  order rows
"""

__version__ = "0.1.0"
