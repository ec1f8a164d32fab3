"""rowgate: data-quality scoring and Bronze/Silver/Gold curation as Spark DataFrame operators.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark built-ins, so
Catalyst sees the whole plan: filters reach the Parquet scan, aggregations run partial then
final, and nothing row-level passes through Python.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
