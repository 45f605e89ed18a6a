"""Writers of result tables: partitioned parquet and relational tables over JDBC."""

from clicklens.sinks.jdbc import append_jdbc

__all__ = ["append_jdbc"]
