"""Standalone intake steps for previewing their effect on a batch without writing anything."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.intake import records
from tillhouse.intake.sellers import SELLER_FIELDS, deduplicate_sellers
from tillhouse.operators import rows
from tillhouse.sources.raw import read_table


def form_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the submission fields that the web form sends."""
    submissions, wide_df = _read_inputs(spark, data_dir)
    return records.select_form_fields(submissions, wide_df.columns)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty and whitespace-only submission fields with null."""
    submissions = read_table(spark, data_dir, "submissions")
    return records.normalise_submissions(
        submissions, records.select_posted_fields(submissions).columns
    )


def coerce_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each submitted field based on its name, listing the numbers that failed to parse."""
    submissions, wide_df = _read_inputs(spark, data_dir)
    return records.cast_numeric_fields(
        records.normalise_submissions(submissions, wide_df.columns), wide_df.columns
    )


def autofill_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the seller city and state that each submission would be stored with."""
    submissions, wide_df = _read_inputs(spark, data_dir)
    enriched = records.enrich_submissions(
        submissions, SELLER_FIELDS, deduplicate_sellers(wide_df)
    )
    return enriched.select("submission_id", *SELLER_FIELDS)


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the wide table with the posted records appended by column name."""
    submissions, wide_df = _read_inputs(spark, data_dir)
    return rows.append_by_name(wide_df, records.select_posted_fields(submissions))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    wide_df = read_table(spark, data_dir, "merged_records").drop("line_no")
    return read_table(spark, data_dir, "submissions"), wide_df
