"""Reading the raw source tables and checking them as the source database would."""

from civix.sources.tables import SourceTables, read_table, read_sources, store_money

__all__ = ["SourceTables", "read_table", "read_sources", "store_money"]
