"""cohortkit: cohort analytics for contract spreadsheets and accountant billing, on Spark.

The package turns wide spreadsheet exports into typed contract tables, builds
cohort-by-age matrices from contract month rows, and produces gap-free monthly
billing cohort reports from accountant, organization, subscription and settings
tables. Every step is a DataFrame-to-DataFrame function built on Spark's own
expressions, so Catalyst plans it and the work spreads over the cluster.

Layout:

- ``sources``: typed table scans, sheet export readers, table writers.
- ``functions``: column expressions (month arithmetic, text rules, parsers).
- ``operators``: reusable relational building blocks (filters, joins,
  aggregates, windows, keys, the cohort spine, sketches, graph, models).
- ``plans``: the end-to-end jobs, each exposed as ``*_job(spark, root)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
