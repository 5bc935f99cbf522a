"""Transform submissions into wide table records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, nullif, when

from tillhouse.functions.columns import column
from tillhouse.functions.parsing import blank_to_null, parse_entered_number
from tillhouse.intake.sellers import SELLER_FIELDS, fill_seller_locations
from tillhouse.operators.rows import project
from tillhouse.sources.wide_table import select_string_fields, string_field_exprs

# Submission metadata columns, which are not part of the record.
METADATA_COLUMNS = ("submission_id", "submitted_at")

# Field name substrings used to infer numeric types. Decimal matches take precedence.
DECIMAL_NAME_PARTS = ("price", "value", "lat", "lng", "weight", "cm")
INTEGER_NAME_PARTS = (
    "qty",
    "installments",
    "prefix",
    "length",
    "height",
    "width",
    "sequential",
)


def infer_field_type(name: str) -> str:
    """Infer a field's type from its name, since the header is the wide table's only schema."""
    name_parts = {"double": DECIMAL_NAME_PARTS, "bigint": INTEGER_NAME_PARTS}
    return next(
        (dtype for dtype in name_parts for part in name_parts[dtype] if part in name),
        "string",
    )


def select_posted_fields(submissions: DataFrame) -> DataFrame:
    """Drop the metadata columns, leaving the posted fields unchanged."""
    return submissions.drop(*METADATA_COLUMNS)


def select_form_fields(submissions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select the web form fields: `seller_id` and the other table fields except seller location."""
    return select_string_fields(
        submissions, ["seller_id", *(f for f in fields if f not in SELLER_FIELDS)]
    )


def normalise_submissions(submissions: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select `submission_id` if present, then `fields` as strings, null where blank or missing."""
    normalised = {
        name: blank_to_null(text)
        for name, text in string_field_exprs(submissions, fields).items()
    }
    return project(submissions, _submission_id_projection(submissions) | normalised)


def enrich_submissions(
    submissions: DataFrame, fields: Sequence[str], sellers: DataFrame
) -> DataFrame:
    """Normalise submissions and fill in the locations of known `sellers`."""
    return fill_seller_locations(normalise_submissions(submissions, fields), sellers)


def cast_numeric_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Cast numeric fields to their inferred types.

    Unparseable values become null and are listed in `kept_as_text` as `field=text|field=text`.
    """
    parsed = _parse_numeric_fields(fields)
    parse_errors = (
        when(number.isNull(), concat(lit(f"{name}="), column(name)))
        for name, number in parsed.items()
    )
    values = {name: parsed.get(name, name) for name in fields}
    error_summary = {"kept_as_text": concat_ws("|", *parse_errors)}
    # A single projection lets Spark parse each number once for both the value and error summary.
    typed = project(
        records, _submission_id_projection(records) | values | error_summary
    )
    return typed.withColumn("kept_as_text", nullif("kept_as_text", lit("")))


def format_for_storage(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Format numeric fields as canonical strings, leaving unparseable values as entered."""
    parsed = _parse_numeric_fields(fields).items()
    formatted = {
        name: coalesce(number.cast("string"), column(name)) for name, number in parsed
    }
    return project(records, {name: formatted.get(name, name) for name in fields})


def _parse_numeric_fields(fields: Sequence[str]) -> dict[str, Column]:
    numeric_fields = (name for name in fields if infer_field_type(name) != "string")
    return {
        name: parse_entered_number(name, infer_field_type(name))
        for name in numeric_fields
    }


def _submission_id_projection(df: DataFrame) -> dict[str, str]:
    return {name: name for name in df.columns if name == "submission_id"}
