"""Near-duplicate detection by SimHash (Charikar, "Similarity Estimation Techniques", 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct

from tillhouse.functions.columns import column
from tillhouse.llm.frames import (
    make_arrow_udf,
    document_key,
    packed,
    materialise,
    text_or_empty,
    unpack_rows,
)
from tillhouse.llm.pigeonhole import find_near_duplicate_edges
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import lookup

# The largest batch that cannot overflow the 16-bit counters.
_SHINGLES_PER_BATCH = (1 << 16) - 1


def compute_simhash(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Return the bitwise strict majority of a text's XXH64 shingle hashes, as a signed integer.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. Fewer than `shingle_words` words form a single shingle, and blank text gives 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(seed)
    )
    hashes = np.fromiter(hashes, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, the full text's `fingerprint` and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component
    is labelled with its smallest id. Only distinct fingerprints are searched, so exact duplicates
    add no search cost.

    Null or blank text has fingerprint 0, which is matched like any other. `component_id` is null
    only if all ids in the component are null. Sharing an id does not link rows. Duplicate rows are
    preserved. Other columns are ignored. Empty input gives empty output.
    """
    members, components = _find_components(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return lookup(members, components, "root", "inner").selectExpr(
        "key.id AS doc_id", "fingerprint", "keeper.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per component of `group_near_duplicates`, with all its columns.

    The row with the smallest id is kept. Ties are broken by row contents.
    """
    _, components = _find_components(
        docs, shingle_words, max_distance, id_col, text_col
    )
    canonical_keys = materialise(components.selectExpr("keeper AS key", "is_repeated"))
    rows = packed(docs, key=document_key(id_col, text_col))
    unique_rows = rows.join(
        canonical_keys.filter("NOT is_repeated"), "key", "left_semi"
    )
    # Only rows with the same id and text need an aggregation to deduplicate, and those are rare.
    duplicate_rows = rows.join(
        materialise(canonical_keys.filter("is_repeated")), "key", "left_semi"
    )
    deduplicated = duplicate_rows.groupBy("key").agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return unpack_rows(unique_rows.unionByName(deduplicated))


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key`, `fingerprint` and `root`, and each root's canonical key (`keeper`)."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance at least 0"
        )
    fingerprint = _fingerprint_column(
        docs.sparkSession, text_or_empty(text_col), shingle_words
    )
    key = document_key(column(id_col), text_col)
    rows = materialise(docs.select(key.alias("key"), fingerprint.alias("fingerprint")))
    edges = find_near_duplicate_edges(
        materialise(rows.select("fingerprint").distinct()), max_distance
    )
    roots = find_connected_components(edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    members = rows.join(roots, "fingerprint", "left")
    members = materialise(members.withColumn("root", coalesce("root", "fingerprint")))

    min_member = F.min(struct(col("key.id").isNull(), "key", "count")).alias("least")
    components = members.groupBy("root", "key").count().groupBy("root").agg(min_member)
    return members, components.selectExpr(
        "root", "least.key keeper", "least.count > 1 is_repeated"
    )


def _fingerprint_column(
    spark: SparkSession, text: Column, shingle_words: int
) -> Column:
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(t, shingle_words) for t in texts.to_pylist()], pa.int64()
        )

    return make_arrow_udf(spark, compute_fingerprints, "long")(text.cast("binary"))
