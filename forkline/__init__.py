"""forkline: food-delivery marketplace analytics on Spark.

The package reads the seven raw marketplace feeds (restaurants, menu items,
customers, drivers, the order change feed, basket lines and deliveries),
cleans and enriches them, and answers questions about demand, revenue,
delivery performance, retention and subscriptions.  Every transform is a lazy
DataFrame plan built from Spark built-ins, so the same code runs on a laptop
or a large cluster.

Layout:

* ``sources``    -- reading and writing tables (Parquet, CSV, JDBC, curated).
* ``functions``  -- column expressions: exact sums, rounding, labels, time.
* ``operators``  -- reusable table transforms: versions, cleaning, enrichment,
  slicing, business rules, audits, sketches and the delivery-time model.
* ``plans``      -- the reports, dashboard queries, findings and batch jobs.
* ``streaming``  -- Structured Streaming ingestion and live metrics.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
