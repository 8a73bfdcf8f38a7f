"""Sources: Parquet tables, byte-range chunks of raw files, sequence files, sidecar texts."""

from reelwork.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
