"""rollbook: keyed-record reconciliation and calendar analytics on Spark.

Offline desktop clients of a college attendance service upload changes; this
library merges them into central keyed tables with explicit conflict
policies, serves incremental change feeds, validates attendance against the
teaching calendar, and reports on the stored data.  Everything is expressed
as DataFrame transformations so that Catalyst plans, prunes and shuffles the
work; inputs and outputs are plain Parquet tables.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
