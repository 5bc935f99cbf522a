"""Quarantine for raw rows dropped during cleaning, with their rejection reasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tillhouse.operators.rows import create_small_dataframe, repeat_rows, stack
from tillhouse.plans import staging
from tillhouse.scratch import resolve_output_path
from tillhouse.sources.parquet import replace_table
from tillhouse.sources.raw import read_tables
from tillhouse.sources.schemas import PRIMARY_KEYS, REQUIRED_IDS

REJECTION_REASONS = ("missing_key", "repeated_key", "repeated_person")


def find_rejected_rows(raw: DataFrame, table_name: str) -> DataFrame:
    """Return the rows dropped during cleaning as a `row` struct with `reason` and `copies`."""
    has_null_id = " OR ".join(f"{name} IS NULL" for name in REQUIRED_IDS[table_name])
    null_id_rows = _rows(
        raw.filter(has_null_id), "'missing_key' AS reason", "1L AS copies"
    )
    if table_name not in PRIMARY_KEYS:
        return null_id_rows

    stages = [
        staging.drop_missing_ids(raw, table_name),
        staging.deduplicate_table(raw, table_name),
    ]
    if table_name == "raw_customers":
        stages.append(staging.deduplicate_by_person(stages[-1]))
    # Compare each row's count before and after a stage to get the number of copies dropped.
    tagged = stack(_rows(stage, f"{n} AS stage") for n, stage in enumerate(stages))
    stage_counts = [count_if(col("stage") == n) for n in range(len(stages))]
    drop_counts = (
        struct(lit(reason).alias("reason"), (before - after).alias("copies"))
        for reason, before, after in zip(
            REJECTION_REASONS[1:], stage_counts, stage_counts[1:]
        )
    )
    dropped = tagged.groupBy("row").agg(array(*drop_counts).alias("losses"))
    return null_id_rows.unionByName(
        dropped.select("row", inline("losses")).filter("copies > 0")
    )


def read_quarantine(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read one raw table's quarantined rows with their original columns plus `reason`."""
    quarantine = spark.read.parquet(path)
    return quarantine.filter(col("table_name") == table_name).select(
        f"{table_name}.*", "reason"
    )


def rejected_rows_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table and return a row count reconciliation per raw table.

    Each quarantine record has a `table_name`, a `reason`, and the rejected row in a column named
    after its source table.
    """
    tables = read_tables(spark, data_dir, REQUIRED_IDS)
    rejected = stack(
        find_rejected_rows(raw, n).selectExpr(
            f"'{n}' AS table_name", "reason", "copies", f"row AS {n}"
        )
        for n, raw in tables.items()
    )
    rejected = repeat_rows(rejected, "copies", "copy").drop("copies", "copy")
    quarantine = replace_table(
        rejected, resolve_output_path(spark, output_dir, "quarantine")
    )
    audit_rows = stack(
        [
            create_small_dataframe(spark, [{"table_name": name} for name in tables]),
            quarantine.select("table_name", "reason"),
            *(
                raw.selectExpr(f"'{n}' AS table_name", "true AS read")
                for n, raw in tables.items()
            ),
        ]
    )
    return audit_rows.groupBy("table_name").agg(
        count("read").alias("rows_in"),
        *(
            count_if(col("reason") == reason).alias(reason)
            for reason in REJECTION_REASONS
        ),
        (count("read") - count("reason")).alias("rows_kept"),
    )


def _rows(df: DataFrame, *extra_exprs: str) -> DataFrame:
    return df.selectExpr("struct(*) AS row", *extra_exprs)
