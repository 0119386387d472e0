"""Daily catalog-listing reporting marts for a multi-site marketplace, built on Spark.

The package turns raw sale-line, listing, catalog, supply, opt-in, order, case and
seller tables into the stored marts and reports a catalog team reads every day:
product KPIs, sales adoption, cancellations by seller segment, product scorecards,
seller supply, account-manager target lists and referral-cohort reports.

Layout:
    sources    declared schemas, table loading, ingestion and flattening of nested sources
    functions  reusable column expressions (filters, keys, labels)
    operators  relational building blocks Spark lacks as one call
    plans      the marts and reports, as functions returning DataFrames
    sinks      repeatable writes: replace a day, a window, a table; in-place updates
    streaming  Structured Streaming versions of the incremental feeds
    jobs       refresh entry points that write the stored marts
"""

from shelfmart.config import RunConfig

__all__ = ["RunConfig"]
