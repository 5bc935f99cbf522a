"""Append a batch of submissions to the wide table in form, raw or typed mode.

Each mode takes an optional `batch` name that makes retries idempotent. Records read by an earlier
append are not read again unless the table has to migrate to a new version.
"""

from pyspark.sql import DataFrame

from tillhouse.intake import records
from tillhouse.intake.seller_index import load_seller_entries
from tillhouse.intake.sellers import deduplicate_sellers
from tillhouse.sources.wide_table import WideTable


def append_form(
    table: WideTable, submissions: DataFrame, batch: str | None = None
) -> None:
    """Append the web form fields without validation."""
    table.append(records.select_form_fields(submissions, table.fields), batch)


def append_raw(
    table: WideTable, submissions: DataFrame, batch: str | None = None
) -> None:
    """Append all posted fields, adding any new ones to the table schema."""
    table.append(records.select_posted_fields(submissions), batch)


def append_typed(
    table: WideTable,
    submissions: DataFrame,
    batch: str | None = None,
    sellers: DataFrame | None = None,
) -> DataFrame:
    """Append and return records with blanks nulled, numbers parsed and seller locations filled in.

    Locations are looked up in `sellers`, which defaults to the table's sellers before this batch.
    """
    fields = table.fields
    sellers = (
        deduplicate_sellers(load_seller_entries(table)) if sellers is None else sellers
    )
    enriched = records.enrich_submissions(submissions, fields, sellers)
    table.append(records.format_for_storage(enriched, fields), batch)
    return records.cast_numeric_fields(enriched, fields)
