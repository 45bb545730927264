"""Runnable jobs.  Each takes ``(spark, base_dir, ...)``: the folder holding the
table snapshots as ``<table>.parquet``, plus job parameters with defaults,
and returns the job's main result as a DataFrame."""
