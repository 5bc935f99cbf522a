"""Staged views over a set of raw tables, used as the input to all jobs."""

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillhouse.functions.columns import coalesce_unknown, total
from tillhouse.functions.parsing import cents, read_time
from tillhouse.functions.times import APPROVED_AT, SHIPPED_AT, PURCHASED_AT
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_null_keys
from tillhouse.plans import staging, star
from tillhouse.plans.staging import DEFAULT_RULES, CleaningRules
from tillhouse.sources.raw import read_table


class Marketplace:
    """Lazy, cleaned views of the raw tables. A table is loaded only when a view needs it.

    Args:
        raw: A callable that returns a raw table by name, such as `spark.table` or a dict's `get`.
        rules: The cleaning rules applied during staging.
    """

    def __init__(
        self, raw: Callable[[str], DataFrame], rules: CleaningRules = DEFAULT_RULES
    ) -> None:
        self.raw = cache(raw)
        self.rules = rules

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES
    ) -> "Marketplace":
        """Create a marketplace backed by the raw tables in `data_dir`."""
        return cls(partial(read_table, spark, data_dir), rules)

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order."""
        return staging.stage_orders(self.raw("raw_orders"), self.rules)

    @cached_property
    def order_headers(self) -> DataFrame:
        """All orders, with only their customer id, status and purchase timestamp."""
        return staging.stage_order_headers(self.raw("raw_orders"), self.rules)

    @cached_property
    def purchases(self) -> DataFrame:
        """Order headers with a non-null purchase timestamp."""
        return drop_null_keys(self.order_headers, [PURCHASED_AT])

    @cached_property
    def order_customer_ids(self) -> DataFrame:
        """Lookup table from order id to customer id."""
        return self._only("raw_orders", "customer_id")

    @cached_property
    def order_timelines(self) -> DataFrame:
        """Orders with their approval and shipping timestamps also parsed."""
        return self.orders.withColumns(
            {name: read_time(name) for name in (APPROVED_AT, SHIPPED_AT)}
        )

    @cached_property
    def lines(self) -> DataFrame:
        """One row per unit sold."""
        return staging.stage_lines(self.raw("raw_order_items"), self.rules)

    @cached_property
    def customers(self) -> DataFrame:
        """The customer dimension."""
        return staging.stage_customers(
            self.raw("raw_customers"), self.rules.keep_all_customer_ids
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """One row per customer id. A person often has a new customer id for each order."""
        return staging.stage_customers(self.raw("raw_customers"), keep_all_ids=True)

    @cached_property
    def account_persons(self) -> DataFrame:
        """Lookup table from customer id to person (`customer_unique_id`)."""
        return self._only("raw_customers", "customer_unique_id")

    @cached_property
    def account_prefixes(self) -> DataFrame:
        """Lookup table from customer id to zip prefix."""
        return self._only("raw_customers", "customer_zip_code_prefix")

    @cached_property
    def catalogue(self) -> DataFrame:
        """One row per product."""
        return staging.deduplicate_table(self.raw("raw_products"), "raw_products")

    @cached_property
    def product_categories(self) -> DataFrame:
        """Lookup table from product id to category."""
        return self._only("raw_products", "product_category_name")

    @cached_property
    def english_categories(self) -> DataFrame:
        """Lookup table from product id to category and its English translation."""
        translation = self.raw("raw_category_translation")
        return star.add_english_category(self.product_categories, translation)

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension: the catalogue with English categories."""
        return star.add_english_category(
            self.catalogue, self.raw("raw_category_translation")
        )

    @cached_property
    def seller_addresses(self) -> DataFrame:
        """One row per seller."""
        return staging.deduplicate_table(self.raw("raw_sellers"), "raw_sellers")

    @cached_property
    def zip_points(self) -> DataFrame:
        """One observed geolocation point per zip prefix."""
        return staging.stage_zip_points(self.raw("raw_geolocation"))

    @cached_property
    def sellers(self) -> DataFrame:
        """The seller dimension: seller addresses with coordinates."""
        return star.add_coordinates(self.seller_addresses, self.zip_points)

    @cached_property
    def payments(self) -> DataFrame:
        """One row per payment."""
        return staging.stage_payments(self.raw("raw_payments"), self.rules)

    @cached_property
    def payment_summary(self) -> DataFrame:
        """One row per order that has a payment."""
        return staging.summarize_payments(self.payments)

    @cached_property
    def order_payments(self) -> DataFrame:
        """The payment summary with the exact `paid_cents` and the `payment_count`."""
        return staging.summarize_payments(
            self.payments,
            total(cents("payment_value")).alias("paid_cents"),
            count("*").alias("payment_count"),
        )

    @cached_property
    def review_summary(self) -> DataFrame:
        """One row per order that has a review."""
        return staging.summarize_reviews(staging.stage_reviews(self.raw("raw_reviews")))

    @cached_property
    def sales(self) -> DataFrame:
        """Order lines with additional amount columns in cents."""
        return staging.add_cents_columns(self.lines)

    @cached_property
    def dated_sales(self) -> DataFrame:
        """Sales inner-joined to the order headers that have a purchase timestamp."""
        return lookup(self.sales, self.purchases, "order_id", "inner")

    @cached_property
    def customer_orders(self) -> DataFrame:
        """Orders inner-joined to customer accounts, with delivery measures added."""
        return star.add_order_measures(
            lookup(self.orders, self.accounts, "customer_id", "inner")
        )

    @cached_property
    def person_orders(self) -> DataFrame:
        """Purchases joined to their `customer_unique_id`, excluding those without one."""
        return self._with_person(self.purchases)

    @cached_property
    def person_payments(self) -> DataFrame:
        """`person_orders` with the `order_payments` columns, which are null if there is no payment."""
        return self._with_person(star.add_summary(self.purchases, self.order_payments))

    def with_category(self, df: DataFrame, english: bool = False) -> DataFrame:
        """Add each row's product `category`, defaulting to 'unknown' when it is missing."""
        products = self.english_categories if english else self.product_categories
        category = col(
            "product_category_name_english" if english else "product_category_name"
        )
        joined_df = lookup(
            df, products.select("product_id", category.alias("category")), "product_id"
        )
        return joined_df.withColumn("category", coalesce_unknown("category"))

    def _with_person(self, orders: DataFrame) -> DataFrame:
        persons = drop_null_keys(self.account_persons, ["customer_unique_id"])
        return lookup(orders, persons, "customer_id", "inner")

    def _only(self, table: str, column: str) -> DataFrame:
        return staging.deduplicate_table(self.raw(table), table, only=[column])
