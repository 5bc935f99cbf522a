"""A star schema with stable integer surrogate keys for products, sellers and customers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, zeroifnull

from tillhouse.intake.records import normalise_submissions, cast_numeric_fields
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_null_keys, stack
from tillhouse.operators.running import group_and_order, sum_before
from tillhouse.plans.marketplace import Marketplace
from tillhouse.scratch import resolve_output_path, pin, temporary_pins
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.journal import CommitLog
from tillhouse.sources.parquet import replace_table
from tillhouse.sources.schemas import REQUIRED_IDS

# Maps each dimension to its raw source table.
DIMENSIONS = {
    "product": "raw_products",
    "seller": "raw_sellers",
    "customer": "raw_customers",
}
AMOUNT_COLUMNS = ("price", "freight_value", "item_total")

_MEMBER_COLUMNS = ("member_key", "member_id", "first_load")


class SurrogateKeyStarSchema:
    """Dimensions and order lines built by incremental loads, numbered from 1. Single writer only.

    Each load writes only its additions to its own directory, and one commit log entry makes its
    members and lines visible atomically. Key 0 is each dimension's unknown member, used for null ids.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._journal = CommitLog(spark, path)

    def load_count(self) -> int:
        """Return the number of committed loads."""
        return len(self._journal.entries())

    def members(self, dimension: str) -> DataFrame:
        """Return each member's surrogate key, natural key, first load and placeholder flag."""
        return self._members(dimension, self.load_count())

    def lines(self) -> DataFrame:
        """Return every loaded line's order id, amounts and three surrogate keys."""
        return self._read("lines", self.load_count())

    def load(
        self,
        load_number: int,
        lines: DataFrame,
        dim_sources: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Apply the given load, skipping it if it is already committed.

        `dim_sources` maps each dimension to a source table of known ids. An id seen only in lines
        is a placeholder (inferred member) until it arrives in a dimension source, and keeps its key.
        """
        last_load = self.load_count()
        if load_number <= last_load:
            return
        if load_number > last_load + 1:
            raise ValueError(
                f"{self.path} expects load {last_load + 1}, not load {load_number}"
            )
        with temporary_pins(self.spark):
            lines = pin(
                lines.select(
                    "order_id", *AMOUNT_COLUMNS, *(f"{d}_id" for d in DIMENSIONS)
                )
            )

            def load_dimension(dimension: str) -> None:
                ids = _incoming_member_ids(
                    f"{dimension}_id", lines, (dim_sources or {}).get(dimension)
                )
                with temporary_pins(self.spark):
                    self._add_members(dimension, ids, load_number)

            run_concurrently(self.spark, load_dimension, DIMENSIONS)
            replace_table(
                self._with_keys(lines, load_number), self._folder("lines", load_number)
            )
        self._journal.add(load=load_number)

    def usage(self) -> DataFrame:
        """Return every dimension member with the number of loaded lines that reference it."""
        member_dfs = (
            self.members(d).select(lit(d).alias("dimension"), "*") for d in DIMENSIONS
        )
        foreign_keys = self.lines().select(
            *(col(f"{d}_key").alias(d) for d in DIMENSIONS)
        )
        join_keys = ["dimension", "member_key"]
        counts_df = (
            foreign_keys.unpivot([], list(DIMENSIONS), *join_keys)
            .groupBy(*join_keys)
            .count()
        )
        usage_df = stack(member_dfs).join(counts_df, join_keys, "left")
        return usage_df.withColumn("line_count", zeroifnull("count")).drop("count")

    def _add_members(self, dimension: str, ids: DataFrame, load_number: int) -> None:
        if load_number == 1:
            max_key, new_ids = 0, pin(ids)
            keyed_df = self.spark.sql(
                "SELECT 0L AS member_key, 1 AS first_load, true AS is_placeholder"
            )
        else:
            max_key = (
                self._read(dimension, load_number - 1)
                .agg(F.max("member_key"))
                .first()[0]
            )
            existing_df = self._members(dimension, load_number - 1).withColumnRenamed(
                "is_placeholder", "was"
            )
            ids = pin(ids.join(existing_df, "member_id", "left"))
            new_ids = ids.filter("member_key IS NULL")
            keyed_df = ids.filter("was AND NOT is_placeholder")
        ranked_df = (
            group_and_order(new_ids, [], ["member_id"])
            .add(earlier=sum_before(lit(1)))
            .rows
        )
        key_exprs = {
            "member_key": col("earlier") + (max_key + 1),
            "first_load": lit(load_number),
        }
        members = stack([ranked_df.withColumns(key_exprs), keyed_df]).select(
            *_MEMBER_COLUMNS, "is_placeholder"
        )
        replace_table(members, self._folder(dimension, load_number))

    def _with_keys(self, lines: DataFrame, num_loads: int) -> DataFrame:
        for dimension in DIMENSIONS:
            id_col = f"{dimension}_id"
            key_col = f"{dimension}_key"
            keys_df = (
                self._members(dimension, num_loads)
                .select("member_id", "member_key")
                .toDF(id_col, key_col)
            )
            lines = lookup(lines, keys_df, id_col).drop(id_col).fillna({key_col: 0})
        return lines

    def _members(self, dimension: str, num_loads: int) -> DataFrame:
        """Return one row per member. A late-arriving member's row supersedes its placeholder."""
        df = self._read(dimension, num_loads)
        flag_col = "is_placeholder"
        return (
            df
            if num_loads == 1
            else df.groupBy(*_MEMBER_COLUMNS).agg(bool_and(flag_col).alias(flag_col))
        )

    def _read(self, table: str, num_loads: int) -> DataFrame:
        if not num_loads:
            raise LookupError(f"{self.path} holds no complete load")
        return self.spark.read.parquet(
            *(self._folder(table, n + 1) for n in range(num_loads))
        )

    def _folder(self, table: str, load_number: int) -> str:
        return files.join(self.path, table, f"load-{load_number}")


def surrogate_key_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load exported, then manually entered sales into one star schema, and return member usage.

    Each load assigns keys to new ids in code point order, continuing from the highest existing key.
    """
    marketplace = Marketplace.open(spark, data_dir)
    star = SurrogateKeyStarSchema(
        spark, resolve_output_path(spark, output_dir, "keyed_star")
    )
    dim_sources = {
        dimension: marketplace.raw(table) for dimension, table in DIMENSIONS.items()
    }
    star.load(
        1,
        lookup(marketplace.lines, marketplace.order_customer_ids, "order_id"),
        dim_sources,
    )
    star.load(2, _submissions_to_lines(marketplace.raw("submissions")))
    return star.usage()


def _incoming_member_ids(
    id_col: str, lines: DataFrame, dim_source: DataFrame | None
) -> DataFrame:
    ids = lines.selectExpr(f"{id_col} AS member_id", "true AS is_placeholder")
    if dim_source is not None:
        ids = ids.union(dim_source.selectExpr(id_col, "false"))
    is_placeholder = bool_and("is_placeholder").alias("is_placeholder")
    return drop_null_keys(ids, ["member_id"]).groupBy("member_id").agg(is_placeholder)


def _submissions_to_lines(submissions: DataFrame) -> DataFrame:
    id_cols = REQUIRED_IDS["raw_order_items"]
    fields = [*id_cols, "price", "freight_value"]
    lines = drop_null_keys(
        cast_numeric_fields(normalise_submissions(submissions, fields), fields), id_cols
    )
    return lines.selectExpr(
        "*", "price + freight_value item_total", "string(NULL) customer_id"
    )
