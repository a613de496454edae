"""strata: incremental bronze / silver / gold tables on stock Apache Spark.

Landed files are appended to a raw (bronze) table with lineage, refined into
typed and flagged (silver) rows, and rolled up into aggregate (gold) tables that
are kept current by recomputing only the groups that changed.  Everything is
plain Parquet driven by DataFrame, Spark SQL and Structured Streaming code.
"""

__version__ = "0.1.0"
