"""carelens: clinic booking and billing analytics on Spark.

The package cleans a dirty appointment log, joins the booking and billing
star tables, and computes the attendance, retention, satisfaction, revenue
and leakage tables behind management reports, dashboards and BI extracts.

Layout:

* ``sources``   -- typed readers and writers for the clinic tables.
* ``functions`` -- column expressions shared by every job (date parsing,
  rounding, bands, rupee formatting).
* ``operators`` -- DataFrame -> DataFrame building blocks: cleaning,
  feature columns, the master join, shared measures.
* ``plans``     -- the named analyses, reports and dashboard datasets, each
  a function of DataFrames plus a ``(spark, data_dir)`` job wrapper.
* ``streaming`` -- incremental versions of cleaning, monthly revenue,
  billing totals and the master upsert.
"""

__version__ = "0.1.0"
