"""Exact deduplication using only DataFrame operations."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    struct,
)

from tillhouse.functions.columns import column
from tillhouse.llm.frames import packed, materialise, text_or_empty, unpack_rows
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import project


def mark_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = md5,
    broadcast_hashes: int = 1_000_000,
) -> DataFrame:
    """Annotate each row with its duplicate group's `keep_id` and `group_size`, and a `kept` flag.

    Rows are counted by a 128-bit hash of the text. Only rows that share a hash are compared byte
    for byte, so hash collisions never merge different texts. Both steps use map-side aggregation,
    and the joins back support Spark's skew join handling, so a very large duplicate group is split
    across tasks. If at most `broadcast_hashes` hashes are duplicated, they are broadcast and texts
    with a unique hash are not shuffled.

    Null text equals empty text, and long texts are compared in full. Exactly one row per text is
    kept, even among identical rows: the one with the smallest or largest id, nulls last, with ties
    broken by the other columns. Input columns pass through unless a result column has the same
    name. Empty input produces empty output.
    """
    doc_id = col("row")[id_col]
    text_bytes = text_or_empty(col("row")[text_col]).cast("binary")
    hashed_df = packed(docs, hash=content_hash(text_or_empty(text_col).cast("binary")))
    duplicate_hashes = materialise(
        hashed_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    if duplicate_hashes.count() <= broadcast_hashes:
        duplicate_hashes = broadcast(duplicate_hashes)
    unique_df = hashed_df.join(duplicate_hashes, "hash", "left_anti")

    # Materialise to keep the generated row ids stable; nothing else distinguishes identical rows.
    candidates = hashed_df.join(duplicate_hashes, "hash", "left_semi")
    candidates = materialise(
        candidates.withColumn("number", monotonically_increasing_id())
    )
    candidates = candidates.withColumn("bytes", text_bytes)
    other_cols = struct(
        *(col("row")[name] for name in docs.columns if name != text_col)
    )
    survivor = _aggregate_survivor_value(
        struct(doc_id.alias("id"), "number"), keep, doc_id, other_cols, "number"
    )
    groups = candidates.groupBy("hash", "bytes").agg(survivor, count("*").alias("size"))
    marked_df = unpack_rows(
        lookup(candidates, groups, ["hash", "bytes"], "inner"),
        keep_id=col("keeper.id"),
        group_size="size",
        kept=col("number") == col("keeper.number"),
    )
    one = lit(1).cast("long")
    return unpack_rows(unique_df, keep_id=doc_id, group_size=one, kept=lit(True)).union(
        marked_df
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = md5,
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` would keep, with all input columns.

    Dropped rows need no annotation, so one aggregation both groups by hash and compares bytes.
    Each task shuffles one row per distinct text.
    """
    text = text_or_empty(text_col)
    other_cols = struct(*(column(name) for name in docs.columns if name != text_col))
    payload = struct(
        other_cols.alias("others"), column(text_col).isNotNull().alias("has_text")
    )
    groups = docs.groupBy(
        content_hash(text.cast("binary")), text.cast("binary").alias("bytes")
    )
    deduplicated_df = groups.agg(
        _aggregate_survivor_value(payload, keep, column(id_col), other_cols)
    )
    output_cols = {name: col("keeper.others")[name] for name in docs.columns}
    return project(
        deduplicated_df,
        output_cols | {text_col: expr("IF(keeper.has_text, string(bytes), NULL)")},
    )


def _aggregate_survivor_value(
    value: Column, keep: str, doc_id: Column, other_cols: Column, *tiebreakers: str
) -> Column:
    """Build an aggregate, aliased `keeper`, that selects `value` from each group's surviving row."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    agg_func, nulls_last_key = (
        (min_by, isnull) if keep == "smallest" else (max_by, isnotnull)
    )
    sort_key = struct(
        nulls_last_key(doc_id), doc_id, other_cols.cast("string"), *tiebreakers
    )
    return agg_func(value, sort_key).alias("keeper")
