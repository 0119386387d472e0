"""Write small hand-built source tables with the declared schemas into a folder."""

from __future__ import annotations

import os

from shelfmart.sources.schemas import SCHEMAS


def write_tables(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
