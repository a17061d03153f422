"""Table schemas, batch and stream readers, and CSV sinks."""

from chainops.sources.tables import SCHEMA_DDL, read_table, schema_of, stream_table, table_path

__all__ = ["SCHEMA_DDL", "schema_of", "read_table", "stream_table", "table_path"]
