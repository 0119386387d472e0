"""Source tables: declared schemas, loading, ingestion and flattening."""

from shelfmart.sources.tables import Sources, load_table

__all__ = ["Sources", "load_table"]
