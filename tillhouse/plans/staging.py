"""Staging transformations for each raw table. Columns without a rule pass through unchanged."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, struct, try_add

from tillhouse.functions.parsing import (
    cents,
    fail_if_unparsed,
    read_money,
    read_score,
    read_time,
)
from tillhouse.functions.text import tidy_city, tidy_state
from tillhouse.functions.times import DELIVERED_AT, ESTIMATED_DELIVERY, PURCHASED_AT
from tillhouse.operators.rows import deduplicate_by_key, project, drop_null_keys
from tillhouse.sources.schemas import PRIMARY_KEYS, REQUIRED_IDS


@dataclass(frozen=True)
class CleaningRules:
    """User-configurable options for data cleaning.

    Attributes:
        money_type: The data type for amounts. 'decimal(18,2)' makes totals exact to the cent.
        strict: Fail on an unparseable timestamp or amount instead of returning null.
        keep_all_customer_ids: Keep every id of a person in the customer dimension. Otherwise one
            id is kept, and orders placed under the others are dropped from the order fact.
    """

    money_type: str = "float"
    strict: bool = False
    keep_all_customer_ids: bool = False


DEFAULT_RULES = CleaningRules()


def drop_missing_ids(raw_df: DataFrame, table: str) -> DataFrame:
    """Drop rows with a null in any of the id columns required for `table`."""
    return drop_null_keys(raw_df, REQUIRED_IDS[table])


def deduplicate_table(
    raw_df: DataFrame, table: str, only: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by primary key, first dropping rows with null ids so they never replace valid rows.

    If `only` is given, return just the key and those columns. Rows are compared in column order, so
    columns after the last selected one cannot affect the result and are neither read nor shuffled.
    """
    key = PRIMARY_KEYS[table]
    valid_df = drop_missing_ids(raw_df, table)
    if not only:
        return deduplicate_by_key(valid_df, [key])
    trailing_cols = raw_df.columns[max(map(raw_df.columns.index, [key, *only])) + 1 :]
    return deduplicate_by_key(valid_df.drop(*trailing_cols), [key]).selectExpr(
        key, *only
    )


def deduplicate_by_person(customers: DataFrame) -> DataFrame:
    """Keep the row with the lowest customer id per `customer_unique_id`. Nulls form one group."""
    return deduplicate_by_key(customers, ["customer_unique_id"])


def parse_order_timestamps(
    orders: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse the purchase, delivery and estimated delivery columns as timestamps."""
    return _read(
        orders,
        (PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY),
        read_time,
        "timestamp_ntz",
        rules.strict,
    )


def parse_amounts(
    df: DataFrame, columns: Iterable[str], rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse the given columns as monetary amounts."""
    parser = partial(read_money, money_type=rules.money_type)
    return _read(df, columns, parser, rules.money_type, rules.strict)


def stage_orders(
    raw_orders: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate orders that have both required ids, regardless of status, and parse timestamps."""
    return parse_order_timestamps(deduplicate_table(raw_orders, "raw_orders"), rules)


def stage_order_headers(
    raw_orders: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Stage orders with only customer id, status and purchase timestamp, which is much cheaper."""
    headers = deduplicate_table(
        raw_orders, "raw_orders", only=["customer_id", "order_status", PURCHASED_AT]
    )
    return _read(headers, [PURCHASED_AT], read_time, "timestamp_ntz", rules.strict)


def stage_customers(raw_customers: DataFrame, keep_all_ids: bool = False) -> DataFrame:
    """Deduplicate by person, or by customer id if `keep_all_ids`, and normalize city and state."""
    customers = deduplicate_table(raw_customers, "raw_customers")
    if not keep_all_ids:
        customers = deduplicate_by_person(customers)
    city = tidy_city("customer_city")
    state = tidy_state("customer_state")
    return customers.withColumns({"customer_city": city, "customer_state": state})


def stage_lines(
    raw_order_items: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop lines with missing ids, parse amounts and add `item_total`. Duplicates are kept."""
    amount_cols = ["price", "freight_value"]
    lines = parse_amounts(
        drop_missing_ids(raw_order_items, "raw_order_items"), amount_cols, rules
    )
    amount_exprs = {
        **{name: col(name) for name in amount_cols},
        "item_total": try_add(*amount_cols),
    }
    if rules.money_type == "float":
        amount_exprs = {
            name: amount.cast("double") for name, amount in amount_exprs.items()
        }
    return lines.withColumns(amount_exprs)


def add_cents_columns(lines: DataFrame) -> DataFrame:
    """Add `price_cents` and `freight_cents` to staged lines. Unlike floats, they sum exactly."""
    return lines.withColumns(
        {"price_cents": cents("price"), "freight_cents": cents("freight_value")}
    )


def stage_payments(
    raw_payments: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop payments without an order id and parse amounts. Duplicates are kept."""
    return parse_amounts(
        drop_missing_ids(raw_payments, "raw_payments"), ["payment_value"], rules
    )


def stage_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Drop reviews with missing ids and parse scores. Duplicates are kept."""
    return _read(
        drop_missing_ids(raw_reviews, "raw_reviews"),
        ["review_score"],
        read_score,
        "int",
        False,
    )


def summarize_payments(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate per order: total paid, sorted payment types, max installments and `extra_aggs`."""
    measures = {
        "total_payment_value": F.sum("payment_value"),
        "payment_types": sort_array(collect_set("payment_type")),
        "max_installments": F.max("payment_installments"),
    }
    return payments.groupBy("order_id").agg(
        *(m.alias(n) for n, m in measures.items()), *extra_aggs
    )


def summarize_reviews(reviews: DataFrame) -> DataFrame:
    """Aggregate per order: the highest score and the title of the review with the lowest id."""
    score_col = "review_score"
    title_col = "review_comment_title"
    first_review = F.min(struct("review_id", title_col))
    return reviews.groupBy("order_id").agg(
        F.max(score_col).alias(score_col), first_review[title_col].alias(title_col)
    )


def select_geolocation_points(raw_geolocation: DataFrame) -> DataFrame:
    """Select coordinates with a non-null zip prefix, renaming the prefix to the seller join key."""
    column_mapping = {
        "seller_zip_code_prefix": "geolocation_zip_code_prefix",
        "geolocation_lat": "geolocation_lat",
        "geolocation_lng": "geolocation_lng",
    }
    return project(drop_missing_ids(raw_geolocation, "raw_geolocation"), column_mapping)


def stage_zip_points(raw_geolocation: DataFrame) -> DataFrame:
    """Return the southernmost point per zip prefix, taking both coordinates from the same row."""
    return deduplicate_by_key(
        select_geolocation_points(raw_geolocation), ["seller_zip_code_prefix"]
    )


def _read(
    df: DataFrame,
    columns: Iterable[str],
    parser: Callable[[str], Column],
    data_type: str,
    strict: bool,
) -> DataFrame:
    """Apply `parser` to string columns and cast already typed columns to `data_type`."""
    dtypes = dict(df.dtypes)
    parsed = {
        n: parser(n) if dtypes[n] == "string" else col(n).try_cast(data_type)
        for n in columns
    }
    return df.withColumns(
        {n: fail_if_unparsed(v, n) if strict else v for n, v in parsed.items()}
    )
