"""Typed scans of landed tables, payload decoders and rerunnable sinks."""

from threadmill.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]
