"""Repeatable writes of the stored marts (partitioned Parquet folders)."""

from shelfmart.sinks.tables import (
    finish_update,
    read_table,
    rebuild_table,
    reload_table,
    replace_days,
    replace_window,
    update_days,
    write_clustered,
)

__all__ = ["finish_update", "read_table", "rebuild_table", "reload_table", "replace_days", "replace_window",
           "update_days", "write_clustered"]
