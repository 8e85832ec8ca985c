"""Retail order mart on Spark.

Loads order, activity, research and price extracts into staging, cleans and
deduplicates them, checks their quality, keeps insert-only city, item and
customer dimensions, and builds a refund-aware sales fact and a per-item
customer retention mart.  Every step is a DataFrame function; the jobs in
``retailmart.plans`` chain them and write Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
