"""rollcraft: curate county property-assessment rolls with Spark.

Raw assessor deliveries (spreadsheet exports, pipe-delimited text, workbooks,
Parquet) are typed, keyed, standardized, validated, enriched and written as
key-sorted partitioned Parquet.  Every job is a DataFrame transformation, so
Catalyst plans the whole flow and the work runs on the executors.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
