"""Normalize location names and ids, and tokenize messages."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
)

from tillhouse.functions.columns import ColumnOrName


def tidy_city(city: ColumnOrName) -> Column:
    """Trim spaces and lowercase the city. Tabs and accents are preserved."""
    return lower(trim(city))


def tidy_state(state: ColumnOrName) -> Column:
    """Trim spaces and uppercase the state."""
    return upper(trim(state))


def normalise_id(raw_id: ColumnOrName) -> Column:
    """Lowercase an id and remove all whitespace."""
    return lower(regexp_replace(raw_id, r"\p{IsWhite_Space}", ""))


def city_key(spelling: ColumnOrName) -> Column:
    """Build a city matching key that ignores case, accents, punctuation and extra whitespace."""

    @pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    unaccented = lower(regexp_replace(decompose(spelling), r"\p{M}", ""))
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{Nd}]++", " "))


def words(message: ColumnOrName) -> Column:
    """Tokenize a message into runs of letters, preserving order."""
    return regexp_extract_all(message, lit(r"\p{L}++"), 0)


def terms(message: ColumnOrName) -> Column:
    """Return the distinct tokens plus an empty-string sentinel used to count all messages."""
    return array_append(array_distinct(words(message)), "")
