"""Parse timestamps and numbers from strings.

Spark's casts are lenient: they accept '1d' and '0x1p3' as numbers and a bare year as a timestamp.
These parsers validate the format first and return null for malformed input.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nanvl,
    raise_error,
    regexp_extract,
    signum,
    when,
)

from tillhouse.functions.columns import ColumnOrName, column

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_UNICODE_SPACE = r"\p{IsWhite_Space}"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches the regex pattern."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def read_time(text: ColumnOrName) -> Column:
    """Parse a string in exactly the format yyyy-MM-dd HH:mm:ss as `timestamp_ntz`."""
    return _null_unless_matches(text, rf"{DATE_PATTERN} \d\d:\d\d:\d\d").try_cast(
        "timestamp_ntz"
    )


def read_money(text: ColumnOrName, money_type: str = "float") -> Column:
    """Parse an exported amount as a finite number, allowing surrounding ASCII whitespace."""
    return _parse_finite(
        _null_unless_matches(text, rf"\s*+{DECIMAL_PATTERN}\s*+"), money_type
    )


def read_score(text: ColumnOrName) -> Column:
    """Parse a review score as any 32-bit integer, so '10' is accepted but '4.0' is not."""
    return _null_unless_matches(text, rf"\s*+{INTEGER_PATTERN}\s*+").try_cast("int")


def stars(score: ColumnOrName) -> Column:
    """Return the score if it is between 1 and 5 inclusive, otherwise null."""
    return when(column(score).between(1, 5), column(score))


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding half away from zero."""
    amount_double = column(amount).cast("double")
    return (amount_double * 100 + signum(amount_double) * 0.5).try_cast("bigint")


def blank_to_null(text: ColumnOrName) -> Column:
    """Return null for strings that are empty or all Unicode whitespace. Others are not trimmed."""
    text = column(text)
    return when(text.rlike(f"[^{_UNICODE_SPACE}]"), text)


def parse_entered_number(text: ColumnOrName, number_type: str) -> Column:
    """Parse user input as 'double' or 'bigint', allowing surrounding Unicode whitespace."""
    number_pattern = INTEGER_PATTERN if number_type == "bigint" else DECIMAL_PATTERN
    padded_pattern = rf"\A{_UNICODE_SPACE}*+({number_pattern}){_UNICODE_SPACE}*+\z"
    return _parse_finite(regexp_extract(column(text), padded_pattern, 1), number_type)


def fail_if_unparsed(value: Column, name: str) -> Column:
    """Return the parsed `value`, failing the job if it is null but source column `name` is not."""
    message = concat(lit(f"Unreadable {name}: "), column(name).cast("string"))
    parse_failed = value.isNull() & column(name).isNotNull()
    return when(parse_failed, raise_error(message)).otherwise(value)


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    text = column(text)
    return when(is_full_match(text, pattern), text)


def _parse_finite(text: Column, number_type: str) -> Column:
    number = text.try_cast(number_type)
    if number_type not in ("float", "double"):
        return number
    # x % infinity is x for finite x and NaN otherwise. A comparison would reference the
    # expression twice, causing Spark to parse the string twice.
    return nanvl(number % lit(math.inf).cast(number_type), lit(None).cast(number_type))
