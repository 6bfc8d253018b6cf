"""orderlake: an incremental medallion pipeline for marketplace order data on Spark.

Raw CSV feeds land in bronze tables (all text plus a load time), new rows are
typed into silver facts and dimensions (with customer location history kept as
versions), and gold reports are rebuilt from silver.  Every transform is a pure
DataFrame function; thin job functions wire them to stored tables and
Structured Streaming checkpoints.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
