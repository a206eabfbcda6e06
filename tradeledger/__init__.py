"""Set-based analytics for a wholesale shop on Apache Spark.

Customer firms buy products on delivery notes; products sit in a tree of
product groups. The package computes the shop's reports, loyalty pricing,
all-or-nothing order fulfilment against stock, name-based product
classification, group-hierarchy analytics and constraint-checked loading as
DataFrame, Spark SQL and Structured Streaming jobs.

Layout:

* ``sources``   -- table schemas, typed readers, streams and sinks.
* ``functions`` -- column expressions shared by the jobs (money, calendar,
  basket parsing, LIKE patterns).
* ``operators`` -- the jobs themselves, each a function from DataFrames to a
  DataFrame, plus a ``(spark, root)`` form that reads the tables.
* ``plans``     -- multi-step jobs that write tables (loading, note creation,
  nightly reports, SQL function registration).
* ``streaming`` -- the same jobs driven by Structured Streaming.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
