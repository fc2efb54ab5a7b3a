"""clickflow: batch and streaming clickstream analytics on Spark.

Web-log lines arrive from a message topic or from log files.  The speed layer
parses them, archives them as partitioned Parquet and keeps running purchase,
add-to-cart and page-view counts per product and hour.  The batch layer
recomputes those counts, with exact unique visitors, from the archive.  Both
publish to keyed serving tables whose current rows are resolved by last write
wins.  Every transformation is a DataFrame-to-DataFrame function, so batch
and streaming share the same parsing and aggregation code.
"""

__all__ = ["schemas", "workspace"]
