"""Atomic publishing of the warehouse as versioned releases."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    isnotnull,
    least,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from tillhouse.functions.columns import ALL, column, coalesce_unknown
from tillhouse.functions.times import PERIOD_COLUMNS
from tillhouse.operators.joins import split_by_bloom_filter
from tillhouse.operators.rows import flatten_arrays, stack
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.star import add_summary, line_fact, order_fact
from tillhouse.plans.updates import apply_order_updates, filter_valid_versions
from tillhouse.scratch import resolve_output_path, pin
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.journal import CommitLog
from tillhouse.sources.parquet import replace_table


class Releases:
    """Snapshots of a set of tables, versioned from 1, with one marked current. Single writer only.

    Each release is written to its own directory and is immutable once published. One commit log
    entry then makes all its tables current, so readers never see a run that fails before committing.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._journal = CommitLog(spark, path)

    def numbers(self) -> dict[str, int]:
        """Return the version number of each published release, keyed by name."""
        return {entry["name"]: entry["number"] for entry in self._journal.entries()}

    def current(self) -> int:
        """Return the version number of the current release."""
        return self._entry(None)["number"]

    def read(self, version: int | None = None) -> dict[str, DataFrame]:
        """Read a release's tables (default: current). They stay valid after a version switch."""
        return {
            table: self.spark.read.parquet(self._folder(table_version, table))
            for table, table_version in self._entry(version)["tables"].items()
        }

    def publish(
        self, name: str, tables: Mapping[str, DataFrame], base: int | None = None
    ) -> int:
        """Write a release, make it current and return its version. Idempotent per `name`.

        Tables in the `base` release that are not in `tables` are referenced rather than copied.
        """
        published = self.numbers()
        if name in published:
            return published[name]
        version = len(published) + 1
        base_tables = self._entry(base)["tables"] if base else {}

        def write_table(table: str) -> None:
            replace_table(tables[table], self._folder(version, table))

        run_concurrently(self.spark, write_table, tables)
        self._journal.add(
            name=name,
            number=version,
            tables=base_tables | dict.fromkeys(tables, version),
        )
        return version

    def make_current(self, version: int) -> None:
        """Switch readers to an existing release without rebuilding it."""
        self._journal.add(**self._entry(version))

    def compare(self, old_version: int, new_version: int) -> DataFrame:
        """Count rows kept, removed and added per table and purchase month. See `count_row_changes`."""
        old_tables = self.read(old_version)
        new_tables = self.read(new_version)
        if old_tables.keys() != new_tables.keys():
            raise ValueError(
                f"Releases {old_version} and {new_version} hold different tables"
            )
        manifests = [
            self._entry(version)["tables"] for version in (old_version, new_version)
        ]

        def diff_table(table: str) -> DataFrame:
            is_shared = manifests[0][table] == manifests[1][table]
            return (
                _unchanged_row_counts(old_tables[table])
                if is_shared
                else count_row_changes(old_tables[table], new_tables[table])
            )

        return stack(
            diff_table(table).select(lit(table).alias("table_name"), "*")
            for table in old_tables
        )

    def _entry(self, version: int | None) -> dict:
        for entry in reversed(self._journal.entries()):
            if version in (None, entry["number"]):
                return entry
        raise LookupError(
            f"{self.path} holds no release {'yet' if version is None else version}"
        )

    def _folder(self, version: int, table: str) -> str:
        return files.join(self.path, f"release-{version}", table)


def count_row_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the rows kept, removed and added between two snapshots of a table, per `period`.

    Duplicates are counted individually, and a changed row counts as one removal and one addition.
    Review titles are ignored because any of an order's titles is equally valid. Rows are matched
    by SHA-256 hash, so wide rows cost no more to shuffle than narrow ones.
    """
    compare_cols = [name for name in old_df.columns if name != "review_comment_title"]
    combined_df = stack(
        [
            old_df.withColumn("_is_new", lit(False)),
            new_df.withColumn("_is_new", lit(True)),
        ]
    )
    counts_df = combined_df.groupBy(
        _period(old_df).alias("period"), *_row_fingerprint(combined_df, compare_cols)
    ).agg(count_if(~col("_is_new")).alias("_old"), count_if("_is_new").alias("_new"))
    unchanged_count = least("_old", "_new")
    return counts_df.groupBy("period").agg(
        F.sum(unchanged_count).alias("rows_kept"),
        F.sum(col("_old") - unchanged_count).alias("rows_removed"),
        F.sum(col("_new") - unchanged_count).alias("rows_added"),
    )


def warehouse_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "export",
) -> DataFrame:
    """Publish the warehouse before and after applying order updates, and report the differences.

    Rerunning with the same `name` publishes only the releases that were not yet committed.
    """
    marketplace = Marketplace.open(spark, data_dir)
    releases = Releases(spark, resolve_output_path(spark, output_dir, "releases"))
    release_names = (name, f"{name} with updates")
    if release_names[-1] not in releases.numbers():
        _publish_releases(marketplace, releases, *release_names)
    return releases.compare(*map(releases.numbers().get, release_names))


def _publish_releases(
    marketplace: Marketplace, releases: Releases, base_name: str, updated_name: str
) -> None:
    dim_dfs = (marketplace.customers, marketplace.products, marketplace.sellers)
    customers, products, sellers = run_concurrently(releases.spark, pin, dim_dfs)
    summaries = (marketplace.payment_summary, marketplace.review_summary)
    facts = {
        "fact_orders": order_fact(marketplace.orders, customers, *summaries),
        "fact_order_items": line_fact(
            marketplace.lines, marketplace.order_headers, products, sellers
        ),
    }
    dimensions = {
        "dim_customers": customers,
        "dim_products": products,
        "dim_sellers": sellers,
    }
    base_version = releases.publish(base_name, facts | dimensions)
    releases.publish(
        updated_name,
        _updated_facts(marketplace, releases.read(base_version)),
        base_version,
    )


def _updated_facts(
    marketplace: Marketplace, base_tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Apply order updates to both fact tables. Unaffected rows are copied without a shuffle."""
    updates = marketplace.raw("raw_order_updates")
    updated_ids = filter_valid_versions(updates).select("order_id")
    affected = Marketplace(
        lambda table: split_by_bloom_filter(
            marketplace.raw(table), updated_ids, "order_id"
        )[0],
        marketplace.rules,
    )
    orders = pin(apply_order_updates(affected.orders, updates))
    old_orders, unchanged_orders = split_by_bloom_filter(
        base_tables["fact_orders"], updated_ids, "order_id"
    )
    _, unchanged_lines = split_by_bloom_filter(
        base_tables["fact_order_items"], updated_ids, "order_id"
    )
    customers, _ = split_by_bloom_filter(
        base_tables["dim_customers"], orders, "customer_id"
    )

    # Reuse stored totals so floating-point summation order cannot cause diffs between releases.
    total_col = "total_payment_value"
    stored_totals = old_orders.select("order_id", col(total_col).alias("_stored"))
    payments = add_summary(affected.payment_summary, stored_totals)
    payments = payments.withColumn(total_col, coalesce("_stored", total_col)).drop(
        "_stored"
    )
    new_orders = flatten_arrays(
        order_fact(orders, customers, payments, affected.review_summary)
    )
    new_lines = line_fact(
        affected.lines, orders, base_tables["dim_products"], base_tables["dim_sellers"]
    )
    return {
        "fact_orders": stack([unchanged_orders, new_orders]),
        "fact_order_items": stack([unchanged_lines, flatten_arrays(new_lines)]),
    }


def _unchanged_row_counts(df: DataFrame) -> DataFrame:
    counts_df = df.groupBy(_period(df).alias("period")).agg(
        count("*").alias("rows_kept")
    )
    return counts_df.selectExpr("*", "0L AS rows_removed", "0L AS rows_added")


def _row_fingerprint(df: DataFrame, columns: list[str]) -> list[Column]:
    """Return one hash of the columns that cast losslessly to string, plus the rest unhashed."""
    string_exprs, unhashed_exprs = [], []
    for name in columns:
        value = column(name)
        data_type = df.schema[name].dataType
        if data_type == StringType():
            string_exprs.append(
                concat(octet_length(value).cast("string"), lit(":"), value)
            )
        elif isinstance(data_type, NumericType):
            string_exprs.append(when(value == 0, "0").otherwise(value.cast("string")))
        elif isinstance(data_type, BooleanType | DateType | TimestampNTZType):
            string_exprs.append(value.cast("string"))
        else:
            unhashed_exprs.append(value.alias(f"_other_{len(unhashed_exprs)}"))
    serialized = concat_ws(",", *(coalesce(expr, lit("")) for expr in string_exprs))
    return [unhex(sha2(serialized, 256)).alias("_digest"), *unhashed_exprs]


def _period(df: DataFrame) -> Column:
    if not set(PERIOD_COLUMNS) <= set(df.columns):
        return lit(ALL)
    return coalesce_unknown(
        when(isnotnull(PERIOD_COLUMNS[0]), format_string("%04d-%02d", *PERIOD_COLUMNS))
    )
