"""PII erasure for the addresses and review text of long-inactive buyers."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from tillhouse.functions.columns import total
from tillhouse.functions.times import PURCHASED_AT, timestamp_literal
from tillhouse.graphs.identities import resolve_identities
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import project, stack
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.updates import apply_order_updates
from tillhouse.scratch import resolve_output_path, pin
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.parquet import replace_table
from tillhouse.sources.rewriting import finish_rewrite, rewrite_table

# For each table, the join key that links a row to its buyer, and the PII columns.
PII_COLUMNS = {
    "raw_customers": ("customer_id", ("customer_zip_code_prefix", "customer_city")),
    "raw_reviews": ("order_id", ("review_comment_title", "review_comment_message")),
}


@dataclass(frozen=True)
class Buyers:
    """Erasure flags and id-to-buyer mappings. Safe to persist: they hold ids and times, not PII.

    Attributes:
        verdicts: Each buyer's `cluster_id`, `last_purchase` and `is_erased`.
        owned: Lookup tables from id to buyer `cluster_id`, keyed by 'customer_id' and 'order_id'.
    """

    verdicts: DataFrame
    owned: Mapping[str, DataFrame]


def flag_inactive_buyers(
    customers: DataFrame, orders: DataFrame, cutoff: str
) -> Buyers:
    """Resolve accounts into buyers and flag those whose last purchase was before `cutoff`.

    Buyers with no known purchase timestamp are not flagged.
    """
    accounts = pin(resolve_identities(customers).select("customer_id", "cluster_id"))
    orders = orders.select("order_id", "customer_id", PURCHASED_AT)
    orders = pin(lookup(orders, accounts, "customer_id", "inner").drop("customer_id"))
    last_purchase = F.max(PURCHASED_AT)
    is_erased = coalesce(last_purchase < timestamp_literal(cutoff), lit(False))
    by_buyer = stack([accounts, orders]).groupBy("cluster_id")
    flags_df = by_buyer.agg(
        last_purchase.alias("last_purchase"), is_erased.alias("is_erased")
    )
    return Buyers(
        pin(flags_df), {"customer_id": accounts, "order_id": orders.drop(PURCHASED_AT)}
    )


def erase_inactive(
    customers_path: str, reviews_path: str, orders: DataFrame, cutoff: str
) -> Buyers:
    """Null out inactive buyers' PII in the customers and reviews Parquet tables, in place.

    `orders` are the current staged orders. All rows are retained and every old file is replaced.
    Rerunning completes an interrupted erasure. The tables must not be read or written concurrently.
    """
    spark = orders.sparkSession
    paths = dict(zip(PII_COLUMNS, (customers_path, reviews_path)))
    for path in paths.values():
        finish_rewrite(spark, path)
    tables = {table: spark.read.parquet(path) for table, path in paths.items()}
    buyers = flag_inactive_buyers(tables["raw_customers"], orders, cutoff)
    inactive_buyers = buyers.verdicts.filter("is_erased")

    def erase_pii(table: str) -> None:
        (join_key, pii_cols), df = PII_COLUMNS[table], tables[table]
        inactive_ids = lookup(
            buyers.owned[join_key], inactive_buyers, "cluster_id", "left_semi"
        )
        flagged_df = lookup(
            df, inactive_ids.select(join_key, lit(True).alias("_erase")), join_key
        )
        redacted = {name: when(isnull("_erase"), col(name)) for name in pii_cols}
        rewrite_table(
            project(flagged_df, {n: redacted.get(n, n) for n in df.columns}),
            paths[table],
        )

    run_concurrently(spark, erase_pii, PII_COLUMNS)
    return buyers


def build_erasure_report(
    buyers: Buyers, before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Report each buyer's erasure flag, row counts, and non-null PII counts before and after."""
    count_cols = ("cells_before", "customer_rows", "review_rows", "cells_after")

    def count_pii_values(table: str, row_count_col: str) -> DataFrame:
        join_key, pii_cols = PII_COLUMNS[table]
        before_df = before[table].select(
            join_key, _non_null_count(pii_cols).alias("cells_before")
        )
        after_df = after[table].select(
            join_key, _non_null_count(pii_cols).alias("cells_after")
        )
        counts_df = stack([before_df, after_df.withColumn(row_count_col, lit(1))])
        return lookup(counts_df, buyers.owned[join_key], join_key, "inner")

    combined_df = stack(
        [
            buyers.verdicts,
            *map(count_pii_values, PII_COLUMNS, ("customer_rows", "review_rows")),
        ]
    )
    return combined_df.groupBy("cluster_id").agg(
        *(F.max(name).alias(name) for name in ("last_purchase", "is_erased")),
        *(total(name).alias(name) for name in count_cols),
    )


def inactive_buyer_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2023-01-01",
) -> DataFrame:
    """Erase inactive buyers' PII from copies of the customers and reviews, and return a report.

    The first run creates the copies. The source tables in `data_dir` are never modified.
    """
    marketplace = Marketplace.open(spark, data_dir)
    source_tables = {table: marketplace.raw(table) for table in PII_COLUMNS}
    paths = {
        table: resolve_output_path(spark, output_dir, f"retained_{table}")
        for table in PII_COLUMNS
    }

    def copy_if_missing(table: str) -> None:
        finish_rewrite(spark, paths[table])
        if not files.is_write_complete(spark, paths[table]):
            replace_table(source_tables[table], paths[table])

    run_concurrently(spark, copy_if_missing, PII_COLUMNS)
    orders = apply_order_updates(
        marketplace.order_headers, marketplace.raw("raw_order_updates")
    )
    buyers = erase_inactive(
        paths["raw_customers"], paths["raw_reviews"], orders, cutoff
    )
    return build_erasure_report(
        buyers, source_tables, {t: spark.read.parquet(p) for t, p in paths.items()}
    )


def _non_null_count(columns: tuple[str, ...]) -> Column:
    return expr(" + ".join(f"int({name} IS NOT NULL)" for name in columns))
