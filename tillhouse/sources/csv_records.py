"""Parallel reader for CSV files with line breaks inside quoted fields.

Spark reads such a file in a single task, because a task starting mid-file cannot tell whether it is
inside quotes. However, lines with an odd number of quotes alternately open and close a multiline
record, so only those lines need to be sorted to find the record boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
)

from tillhouse.operators.rows import repeat_rows
from tillhouse.operators.running import group_and_order, max_before, sum_before
from tillhouse.scratch import pin


def read_multiline_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the `text`, source `file` and starting line `number` of each non-header record.

    An unbalanced quote breaks boundary detection and produces malformed records, so the caller
    must validate the text.
    """
    lines = _numbered(_read_lines(spark, paths))
    with_spans = lines.filter("NOT is_header").join(
        pin(_find_multiline_spans(lines)), "number", "left"
    )
    sorted_lines = sort_array(collect_list(struct("number", "value")))["value"]
    multiline = with_spans.filter("opens IS NOT NULL").groupBy("opens")
    multiline = multiline.agg(
        array_join(sorted_lines, "\n"), F.min("file"), F.min("number")
    ).drop("opens")
    records = (
        with_spans.filter("opens IS NULL")
        .select("value", "file", "number")
        .union(multiline)
    )
    return records.select(
        regexp_replace("value", r"\r\z", "").alias("text"), "file", "number"
    )


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.text(paths, lineSep="\n").selectExpr(
        "value",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS is_odd""",
    )


def _numbered(lines: DataFrame) -> DataFrame:
    """Materialize the lines and assign each a `number` that is consecutive across all files."""
    # Each block is read by a single task, so its lines get consecutive IDs.
    lines = pin(lines.withColumn("id", monotonically_increasing_id()))
    blocks = lines.groupBy("file", "block").agg(
        expr("min(id) start"), expr("count(*) lines")
    )
    blocks = pin(
        group_and_order(blocks, [], ["file", "block"])
        .add(earlier=sum_before("lines"))
        .rows
    )
    return lines.join(blocks, ["file", "block"]).selectExpr(
        "value",
        "file",
        "is_odd",
        "earlier + id - start AS number",
        "block = 0 AND id = start AS is_header",
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Map each line `number` of a multiline record to its first (`opens`) and last (`closes`) line."""
    boundaries = group_and_order(
        lines.filter("is_odd").selectExpr("number AS closes"), [], ["closes"]
    )
    boundaries = boundaries.add(
        opens=max_before("closes"), earlier=sum_before(lit(1))
    ).rows
    spans = repeat_rows(
        boundaries.filter("earlier % 2 = 1"), expr("closes - opens + 1"), "piece"
    )
    return spans.selectExpr("opens + piece - 1 AS number", "opens", "closes")
