"""Scope of the catalog marts: active domains and the product hierarchy.

A domain (product category) is *active* when at least one of its products is in
active buy-box competition. Most marts only report on active domains, and join
sales, listings and supply to the one-level product hierarchy built here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import product_key
from shelfmart.sources import Sources

BROADCAST_DOMAINS = 50_000  # a few MB of names


def active_domains(src: Sources) -> DataFrame:
    """Distinct catalog domains of products in active buy-box status.

    A status row without a catalog row (or a catalog row without a domain) gives
    the NULL member, which never matches an equality test downstream.
    """
    status = src.product_status.filter(F.col("status") == "active").select("prd_product_id", "sit_site_id")
    catalog = src.catalog_products.select("prd_product_id", "sit_site_id", "dom_domain_id")
    return status.join(catalog, ["prd_product_id", "sit_site_id"], "left").select("dom_domain_id").distinct()


def active_domain_keys(src: Sources) -> DataFrame:
    """Non-NULL active domains, the join side of 'domain is active' tests.

    Domains are few and facts crowd on some of them, so up to ``BROADCAST_DOMAINS`` are
    read once per run and broadcast, which spares the facts a shuffle on the domain.
    More of them are joined as any other table.
    """
    return src.remember("active_domain_keys", lambda: _broadcast_if_few(
        active_domains(src).filter(F.col("dom_domain_id").isNotNull())))


def _broadcast_if_few(keys: DataFrame) -> DataFrame:
    rows = keys.limit(BROADCAST_DOMAINS + 1).collect()
    return keys if len(rows) > BROADCAST_DOMAINS else F.broadcast(keys.sparkSession.createDataFrame(rows, keys.schema))


def keep_active_domains(df: DataFrame, src: Sources, col: str = "dom_domain_id") -> DataFrame:
    """Semi-join on active domains (the NULL domain never passes)."""
    keys = active_domain_keys(src).withColumnRenamed("dom_domain_id", col)
    return df.join(keys, col, "left_semi")


def with_active_domain(df: DataFrame, src: Sources, source_col: str, out_col: str = "dom_domain_id") -> DataFrame:
    """Add ``out_col`` = ``source_col`` when it is an active domain, else NULL.

    Active domains are distinct, so the left join never multiplies rows.
    """
    keys = active_domain_keys(src).select(F.col("dom_domain_id").alias("_act_dom"))
    joined = df.join(keys, df[source_col] == keys["_act_dom"], "left")
    keep = [c for c in df.columns if c != out_col]
    return joined.select(*keep, F.col("_act_dom").alias(out_col))


def active_catalog(src: Sources) -> DataFrame:
    """Catalog rows of active domains with their site-qualified key."""
    catalog = keep_active_domains(src.catalog_products, src)
    return catalog.select(
        "dom_domain_id", "sit_site_id", F.col("prd_product_id").alias("prd_id"), "prd_name",
        product_key("sit_site_id", "prd_product_id").alias("prd_id_string"), "prd_parent_id",
    )


def product_hierarchy(src: Sources) -> DataFrame:
    """Catalog products of active domains with one resolved parent level.

    par_id/par_name are the parent's (else the product's own); rama is 'child'
    when a parent matched, else 'parent'; status_bb is 'bb' when any status row
    exists for the product, whatever its status. Repeated keys multiply rows.
    """
    c = active_catalog(src)
    par = c.select(F.col("prd_id_string").alias("_par_key"), F.col("prd_id").alias("_par_id"),
                   F.col("prd_name").alias("_par_name"))
    status = src.product_status.select(
        F.col("prd_product_id").alias("_st_prd"), F.col("sit_site_id").alias("_st_site"),
        F.col("aud_ins_dt").alias("_st_ts"),
    )
    joined = (
        c.join(par, c["prd_parent_id"] == par["_par_key"], "left")
        .join(status, (c["prd_id"] == status["_st_prd"]) & (c["sit_site_id"] == status["_st_site"]), "left")
    )
    return joined.select(
        "prd_id_string", "dom_domain_id", "sit_site_id", "prd_id", "prd_name",
        F.coalesce("_par_id", "prd_id").alias("par_id"),
        F.coalesce("_par_name", "prd_name").alias("par_name"),
        F.when(F.col("_par_id").isNull(), F.lit("parent")).otherwise(F.lit("child")).alias("rama"),
        F.when(F.col("_st_prd").isNotNull(), F.lit("bb")).otherwise(F.lit("no bb")).alias("status_bb"),
        F.to_date("_st_ts").alias("last_upd"),
    )
