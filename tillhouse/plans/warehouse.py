"""Full warehouse rebuild: load nine CSV exports into three dimension and two fact tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from tillhouse.functions.columns import quoted, total
from tillhouse.operators.rows import preview, stack
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.staging import DEFAULT_RULES, CleaningRules
from tillhouse.plans.star import add_summaries, complete_order_fact, line_fact
from tillhouse.scratch import pin
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.csv_files import SplitMode
from tillhouse.sources.parquet import replace_table
from tillhouse.sources.raw import read_exports

# Per output table: (key column for the distinct count, amount column to sum).
CONTROL_COLUMNS = {
    "fact_orders": ("order_id", "total_payment_value"),
    "fact_order_items": ("order_id", "item_total"),
    "dim_customers": ("customer_id", None),
    "dim_products": ("product_id", None),
    "dim_sellers": ("seller_id", None),
}


def build_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    file_names: Mapping[str, str] | None = None,
    partition_facts_by: Sequence[str] = (),
    splits: Mapping[str, SplitMode] | None = None,
) -> DataFrame:
    """Rebuild all five tables, show five rows of each fact table, and return the control totals.

    Nothing is written unless all nine exports can be opened. Writes are not atomic across tables:
    an interrupted run leaves a mix of old and new tables, which a rerun repairs.

    Args:
        input_dir: Directory containing the exports, each a CSV file or a directory of CSV files.
        output_dir: Directory in which the five Parquet tables are overwritten.
        rules: Cleaning rules to apply during staging.
        file_names: File name overrides by raw table.
        partition_facts_by: Partition columns for both fact tables, such as the purchase period.
        splits: How to split large files across tasks, by raw table. See `read_csv`.
    """
    marketplace = Marketplace(
        read_exports(spark, input_dir, file_names, splits).get, rules
    )
    fact_inputs = {
        # Join the summaries before materializing orders to avoid another shuffle.
        "orders": add_summaries(
            marketplace.orders, marketplace.payment_summary, marketplace.review_summary
        ),
        "dim_customers": marketplace.customers,
        "dim_products": marketplace.products,
        "dim_sellers": marketplace.sellers,
    }
    # Analyze the fact plans now so a missing column fails the run before anything is overwritten.
    _build_facts(marketplace, fact_inputs)

    def materialize(name: str, table: DataFrame) -> DataFrame:
        if name not in CONTROL_COLUMNS:
            return pin(table)
        partition_columns = partition_facts_by if name.startswith("fact_") else ()
        return replace_table(table, files.join(output_dir, name), partition_columns)

    def materialize_all(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return dict(
            zip(
                tables,
                run_concurrently(
                    spark, lambda item: materialize(*item), tables.items()
                ),
            )
        )

    # Build facts from materialized inputs so each export is parsed and deduplicated only once.
    fact_inputs = materialize_all(fact_inputs)
    facts = materialize_all(_build_facts(marketplace, fact_inputs))
    for fact in facts.values():
        preview(fact).show()
    return compute_control_totals(fact_inputs | facts)


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, distinct key and null counts and the total amount per table, to compare builds.

    Review titles are excluded from the null count because any of an order's titles is equally valid.
    """
    return stack(_table_control_totals(name, tables[name]) for name in CONTROL_COLUMNS)


def _build_facts(
    marketplace: Marketplace, fact_inputs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    orders = fact_inputs["orders"]
    products = fact_inputs["dim_products"]
    sellers = fact_inputs["dim_sellers"]
    return {
        "fact_orders": complete_order_fact(
            orders, fact_inputs["dim_customers"], marketplace.orders.columns
        ),
        "fact_order_items": line_fact(marketplace.lines, orders, products, sellers),
    }


def _table_control_totals(name: str, table: DataFrame) -> DataFrame:
    key_column, amount_column = CONTROL_COLUMNS[name]
    null_check_columns = [
        quoted(column) for column in table.columns if column != "review_comment_title"
    ]
    nulls_per_row = expr(
        " + ".join(f"int({column} IS NULL)" for column in null_check_columns)
    )
    return table.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(key_column).alias("key_count"),
        total(nulls_per_row).alias("null_cells"),
        (F.sum(amount_column) if amount_column else lit(None))
        .cast("double")
        .alias("amount"),
    )
