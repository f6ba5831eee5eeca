"""saleshouse: a retail sales warehouse on Spark.

Raw customer, product and sales deliveries land as CSV files, stream into append-only bronze tables, are
cleaned into current silver tables by incremental newer-wins upserts, and are shaped into a gold star
schema (customer, product and time dimensions around a sales fact). Reports, distribution summaries and
two models (a ticket regression and a k-means customer segmentation) read the star.

Package layout:

- ``sources``: feed schemas, CSV readers and writers, and stored, versioned tables with catalog names.
- ``functions``: column expressions shared by the jobs (exact money sums, labels, age bands).
- ``operators``: reusable DataFrame operators (incremental selection, newer-wins upserts, skew-safe
  dimension joins, top-k, gap-free numbering, exact and approximate distribution summaries).
- ``plans``: the warehouse loads, reports, audits and models, as functions from DataFrames to DataFrames.
- ``streaming``: Structured Streaming ingestion into bronze and the continuous silver upsert.
- ``jobs``: ready-to-run jobs that take a SparkSession and the folder holding the feed tables.
"""

__version__ = "0.1.0"
