"""Detection of duplicate submissions, such as those caused by a double click or page reload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_dt_interval, struct, when

from tillhouse.functions.columns import quoted
from tillhouse.intake.records import METADATA_COLUMNS, select_posted_fields
from tillhouse.operators.running import group_and_order, max_before, sum_before
from tillhouse.sources.raw import read_table


def find_duplicate_submissions(
    submissions: DataFrame, within_minutes: int = 10
) -> DataFrame:
    """Return submissions that repeat recently submitted content, each with the original's ID.

    `within_minutes` limits the gap between consecutive duplicates, so a chain can span longer.
    """
    # Hash the content with SHA-256 to avoid shuffling long messages.
    fields = (
        f"nvl(string({quoted(name)}), '')"
        for name in select_posted_fields(submissions).columns
    )
    content_hash = f"unhex(sha2(to_json(array({', '.join(fields)})), 256)) AS content"
    hashed = submissions.selectExpr(content_hash, *METADATA_COLUMNS)
    ordered = group_and_order(
        hashed, ["content"], ["submitted_at", "submission_id"]
    ).add(previous_at=max_before("submitted_at"), place=sum_before(lit(1)))
    gap = col("submitted_at") - col("previous_at")
    is_resend = (gap <= make_dt_interval(mins=lit(within_minutes))).eqNullSafe(True)
    linked = ordered.add(
        original=max_before(when(~is_resend, struct("place", "submission_id")))
    )
    return linked.rows.filter(is_resend).select(
        "submission_id",
        col("original.submission_id").alias("original_id"),
        (col("place") - col("original.place")).cast("int").alias("resend_no"),
    )


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records resubmitted within ten minutes, which intake would append as duplicates."""
    return find_duplicate_submissions(read_table(spark, data_dir, "submissions"))
