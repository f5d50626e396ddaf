"""shelfcast: retail demand and pricing analytics on Spark.

Two independent flows, both expressed as DataFrame plans:

* store sales: a wide daily unit file, a day calendar and weekly shelf prices become a
  weekly fact table, weekly demand and price features, KPI and promotion reports, a
  boosted-tree demand model, history and latest-week forecasts and bounded price what-ifs;
* online grocery baskets: orders, order lines and products become product-by-order-bucket
  demand rows with lag and trailing features.

Subpackages: ``sources`` (reading and writing tables), ``functions`` (column expressions),
``operators`` (DataFrame-to-DataFrame building blocks), ``plans`` (jobs that read raw tables,
write warehouse tables and train models) and ``streaming`` (incremental versions of the
weekly fact, the product-period base and the price what-ifs).
"""

__version__ = "0.1.0"
