"""Read and write UTF-8 CSV with headers, in the dialect used by spreadsheets and databases.

A record ends at LF or CRLF outside quotes, and a file may mix the two. A field with a comma or line
break is quoted, and embedded quotes are doubled. Backslashes are literal, as are quotes within an
unquoted field. Only an empty field is null. Spark's defaults differ on most of these points, and
its reader is permissive with malformed records, so this module validates each record's raw text.
"""

import csv
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    expr,
    from_csv,
    inline,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    struct,
)

from tillhouse.functions.columns import column, quoted
from tillhouse.operators.running import group_and_order, sum_before
from tillhouse.scratch import pin
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.csv_records import read_multiline_records

SplitMode = Literal["files", "lines", "records"]

# Cap the records per output file so that a single task can read it efficiently.
RECORDS_PER_FILE = 500_000

# Without the last option, the reader treats NUL as an escape character and drops it.
_CSV_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_UNQUOTED_FIELD_PATTERN = r'(?!")[^,\r\n]*+'
_FIELD_PATTERN = rf'(?:"(?:[^"]++|"")*+"|{_UNQUOTED_FIELD_PATTERN})'


def write_csv(
    frame: DataFrame, path: str, mode: str = "errorifexists", gzip: bool = False
) -> None:
    """Write `frame` as a directory of CSV files with headers, preserving strings exactly."""
    if mode == "overwrite":
        files.check_not_overwriting_input(frame, path)
    # Quote empty values in single-column output, or the record would be a blank line.
    empty_value = '""' if len(frame.columns) == 1 else ""
    frame.write.options(
        **_CSV_OPTIONS,
        **(_FAST_GZIP_OPTIONS if gzip else {}),
        lineSep="\n",
        emptyValue=empty_value,
        nullValue=empty_value,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path, mode=mode)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    types: Mapping[str, str] | None = None,
    split: SplitMode = "files",
) -> DataFrame:
    """Read CSV files or directories that share the same header. A missing path is an error.

    Column names come from the header. Columns in `types` are cast by name, not by position, and
    all others remain strings. Blank lines are skipped, and missing trailing fields are null. A
    record with too many fields or malformed quoting fails the job.

    `split` controls how input is split across tasks. Every mode returns the same rows or fails.
        files: One task per file. Handles any input, but is slow for a single large file.
        lines: Splits files with no overhead. Requires two or more columns and no multiline fields.
        records: Splits files with multiline fields, at the cost of materializing a copy.
            Quotes must be balanced.
    """
    paths = [path] if isinstance(path, str) else list(path)
    header = read_header(spark, paths)
    records = _read_records(spark, paths, len(header), split).filter(
        _record_filter_sql(len(header))
    )
    field_exprs = (
        f"{_field_sql(index)} AS {quoted(name)}" for index, name in enumerate(header)
    )
    return cast_columns(records.selectExpr(*field_exprs), types or {})


def read_numbered_csv(
    spark: SparkSession,
    paths: Sequence[str],
    split: SplitMode,
    file_col: str,
    number_col: str,
) -> DataFrame:
    """Read CSV like `read_csv`, adding each record's source file URL and row number in that file.

    Row numbers are consecutive within a file, regardless of how many tasks read it.
    """
    header = read_header(spark, paths)
    records = _read_records(spark, list(paths), len(header), split).filter(
        _record_filter_sql(len(header))
    )
    if split != "records":
        sort_key = struct(input_file_block_start(), monotonically_increasing_id())
        records = records.withColumns({"file": input_file_name(), "number": sort_key})
    field_exprs = (f"{_field_sql(index)} AS f{index}" for index in range(len(header)))
    ordered = group_and_order(
        pin(records.selectExpr(*field_exprs, "file", "number")), ["file"], ["number"]
    )
    numbered = ordered.add(earlier=sum_before(lit(1))).rows
    return numbered.drop("number").toDF(*header, file_col, number_col)


def cast_columns(frame: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns listed in `types`, where present. Values that fail to cast become null."""
    target_types = {
        name: types[name]
        for name in frame.columns
        if types.get(name, "string") != "string"
    }
    return frame.withColumns(
        {name: column(name).try_cast(dtype) for name, dtype in target_types.items()}
    )


def read_header(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the column names from the header, which must match across all non-empty files."""
    input_files = spark.read.text(list(paths)).inputFiles()
    first_lines = run_concurrently(
        spark, lambda uri: files.read_first_line(spark, uri), input_files
    )
    header_lines = {line.removeprefix("﻿") for line in first_lines if line is not None}
    headers = {tuple(next(csv.reader([text], strict=True))) for text in header_lines}
    if len(headers) != 1 or () in headers:
        raise ValueError(
            f"Expected one header in {', '.join(paths)}, but found {sorted(headers)}"
        )
    return [name or f"_c{index}" for index, name in enumerate(*headers)]


def _read_records(
    spark: SparkSession, paths: list[str], num_cols: int, split: SplitMode
) -> DataFrame:
    """Read each non-header record as raw `text` plus Spark's parsed fields `f0`, `f1`, ..."""
    schema = ", ".join(f"f{index} string" for index in range(num_cols + 1))
    if split == "records":
        fields = from_csv("text", schema, _CSV_OPTIONS).alias("fields")
        return read_multiline_records(spark, paths).select("*", inline(array(fields)))
    if split != "files" and (split != "lines" or num_cols == 1):
        raise ValueError(f"Cannot split a file of {num_cols} column(s) by {split!r}")
    # Spark exposes raw text only for records that don't match the schema. With one extra column,
    # the only records that match, and so have null text, are those with too many fields.
    reader = spark.read.schema(f"{schema}, text string").options(
        **_CSV_OPTIONS, lineSep="\n"
    )
    records = reader.csv(
        paths, multiLine=split == "files", columnNameOfCorruptRecord="text"
    )
    stripped_text = expr(
        r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    return records if split == "files" else records.withColumn("text", stripped_text)


def _record_filter_sql(num_cols: int) -> str:
    """Build a SQL predicate that drops blank lines and raises on malformed records.

    Most records take a fast path that skips the full regex.
    """
    non_blank_pattern = r"[^\x00-\x20]" if num_cols > 1 else r"[^\n]"
    # Reference every column to prevent pruning, which would make all records match the schema.
    record_text_sql = f"nvl(text, concat_ws(',', {', '.join(f'f{index}' for index in range(num_cols + 1))}))"
    return rf"""
        CASE
            WHEN NOT contains(text, '"') AND NOT contains(text, '\r')
                AND octet_length(text) - octet_length(replace(text, ',')) < {num_cols}
            THEN contains(text, ',') OR text RLIKE r'{non_blank_pattern}'
            WHEN text RLIKE r'\A\n*+{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{num_cols - 1}}}+\z' THEN true
            ELSE raise_error('Not a CSV record of up to {num_cols} fields: ' || left({record_text_sql}, 200))
        END
    """


def _field_sql(index: int) -> str:
    """Build SQL for one field, stripping the CRLF's CR that Spark leaves on an unquoted last field."""
    is_last = rf"text RLIKE r'\A\n*+(?:{_FIELD_PATTERN},){{{index}}}+{_UNQUOTED_FIELD_PATTERN}\z'"
    has_trailing_cr = (
        rf"endswith(f{index}, '\r') AND (NOT contains(text, '\r') OR {is_last})"
    )
    return rf"IF({has_trailing_cr}, nullif(replace(f{index}, '\r'), ''), f{index})"
