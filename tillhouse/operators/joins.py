"""Many-to-one joins against a table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import DataType, StringType

# The filter in `split_by_bloom_filter` has at most 2**_FILTER_POWER 64-bit words.
_FILTER_POWER = 18


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows`, whose join keys may be heavily skewed, to `table`.

    Spark broadcasts `table` if its measured size is small, and otherwise splits skewed partitions
    of `rows` across tasks. That optimization only applies when the join's shuffles are not shared,
    and an upstream deduplication or downstream aggregation on the same key would share them. Adding
    the key's hash to the join keys gives the join its own partitioning, so Spark can always split.

    Keys of different types match as in a plain join, because they are hashed in their common type.
    Joining a string key to a non-string key raises `TypeError`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(
        *(col(key).cast(_common_key_type(rows, table, key)) for key in keys)
    )
    rows, table = (side.withColumn("_key_hash", key_hash) for side in (rows, table))
    return rows.join(table, ["_key_hash", *keys], how).drop("_key_hash")


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling, into possible matches in `table` and definite non-matches.

    Only a Bloom filter of bounded size is broadcast, so false positives increase with the number of
    keys in `table`. Rows with the same key go to the same output, and null keys compare equal.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(
        *(col(key).cast(_common_key_type(rows, table, key)) for key in keys)
    )
    word_index = shiftrightunsigned(key_hash, 64 - _FILTER_POWER)
    mask = (
        _bit_mask(key_hash, 0)
        .bitwiseOR(_bit_mask(key_hash, 6))
        .bitwiseOR(_bit_mask(key_hash, 12))
    )
    bloom_filter = table.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def _bit_mask(key_hash: Column, shift: int) -> Column:
    """Return a 64-bit mask with one bit set, selected by the six bits of `key_hash` at `shift`."""
    bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def _common_key_type(rows: DataFrame, table: DataFrame, key: str) -> DataType:
    left_type = rows.schema[key].dataType
    right_type = table.schema[key].dataType
    if left_type == right_type:
        return left_type
    # How Spark compares strings with other types depends on the session's ANSI mode.
    if isinstance(left_type, StringType) != isinstance(right_type, StringType):
        mismatch = f"{left_type.simpleString()} on one side and {right_type.simpleString()} on the other"
        raise TypeError(f"The key {key} is {mismatch}. Cast one of them.")
    return rows.select(key).union(table.select(key)).schema[key].dataType
