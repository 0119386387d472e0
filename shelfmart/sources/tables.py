"""Loading the raw sources with their declared schemas.

Each source is a Parquet table ``<root>/<name>.parquet`` (a file or a folder of
files). Reading with the declared schema means a column added upstream is ignored
and a type change fails at the scan instead of silently changing results.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Sources:
    """Lazily loaded sources of one data root; each table is read at most once per plan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._remembered: dict[str, DataFrame] = {}

    def remember(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """A small result derived from the sources, made once per instance."""
        if name not in self._remembered:
            self._remembered[name] = make()
        return self._remembered[name]

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.root, name)

    @cached_property
    def bids(self) -> DataFrame:
        return self.table("bids")

    @cached_property
    def item_photos(self) -> DataFrame:
        return self.table("item_photos")

    @cached_property
    def catalog_products(self) -> DataFrame:
        return self.table("catalog_products")

    @cached_property
    def product_status(self) -> DataFrame:
        return self.table("product_status")

    @cached_property
    def live_listings(self) -> DataFrame:
        return self.table("live_listings")

    @cached_property
    def optin_history(self) -> DataFrame:
        return self.table("optin_history")

    @cached_property
    def item_links(self) -> DataFrame:
        """Links of catalog listings to the listings they were made from."""
        links = self.spark.read.parquet(table_path(self.root, "item_links"))
        return links.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(links.columns, SCHEMAS["item_links"])])

    @cached_property
    def competitor_prices(self) -> DataFrame:
        return self.table("competitor_prices")

    @cached_property
    def listing_changes(self) -> DataFrame:
        return self.table("listing_changes")

    @cached_property
    def competitor_changes(self) -> DataFrame:
        return self.table("competitor_changes")

    @cached_property
    def product_changes(self) -> DataFrame:
        return self.table("product_changes")

    @cached_property
    def match_requests(self) -> DataFrame:
        return self.table("match_requests")

    @cached_property
    def purchase_orders(self) -> DataFrame:
        return self.table("purchase_orders")

    @cached_property
    def order_cases(self) -> DataFrame:
        return self.table("order_cases")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @cached_property
    def app_codes(self) -> DataFrame:
        return self.table("app_codes")
