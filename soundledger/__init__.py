"""Spark-native sales and customer analytics for a digital music store.

The package turns the store's raw exports (genre, media_type, artist, album,
track, patron, invoice, invoice_line) into reports: data-quality audits, sales
rankings and shares, geography, purchase behaviour, churn and lifetime value,
basket affinity, trends, incremental maintenance and streaming ingestion.

Every report is a function from DataFrames to a lazy DataFrame built only from
Spark's built-in expressions, so Catalyst can push filters into the Parquet
scans, prune columns and pick join strategies at run time.
"""

from soundledger.sources.store import Store

__all__ = ["Store"]
