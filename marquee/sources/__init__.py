"""Sources and sinks: table loading, files, catalog tables and JDBC."""

from marquee.sources.tables import read_table, scan_parquet, table_path

__all__ = ["read_table", "scan_parquet", "table_path"]
