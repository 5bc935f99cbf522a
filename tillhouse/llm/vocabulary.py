"""Token counting, id assignment and lookup for a corpus, without a Spark row per token.

Each `batch` of texts is one dictionary-encoded row: its distinct tokens, and its token sequence as
codes into that dictionary. Only the distinct tokens are shuffled, hash-partitioned into packed
blocks, so a frequent word is shuffled at most once per batch. Each block returns one integer per
token to each batch.

A token's word id is `rank * num_blocks + block`, where `rank` is its position in the block's
sorted tokens. Ids are therefore independent of how the input is partitioned.
"""

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import (
    to_flat_bytes,
    from_flat_bytes,
    to_list_array,
    pack_integers,
    find_runs,
    to_struct_array,
    unpack_integers,
)
from tillhouse.llm.frames import map_batches

# `tokens` holds the concatenated distinct tokens; `figures` holds their byte lengths and counts.
ENCODED_BATCH_SCHEMA = "size long, codes binary, tokens binary, figures binary"

_LOOKUP_RESULTS_SCHEMA = "batch long, answers binary"
_PARTS_SCHEMA = "block long, batch long, tokens binary, entries binary"
_VOCABULARY_SCHEMA = f"block long, token array<string>, count array<long>, uses array<struct<{_LOOKUP_RESULTS_SCHEMA}>>"
_ENTRY_DTYPE = np.dtype([("code", "<i4"), ("size", "<i4"), ("count", "<i4")])
_LOOKUP_RESULT_DTYPE = np.dtype([("code", "<i4"), ("value", "<i8")])
# Matches Spark's `xxhash64` seed, so Python tasks and Spark assign a token to the same block.
_SEED = 42


def dictionary_encode_batch(tokens: pa.Array) -> dict:
    """Dictionary-encode a token sequence as one row of `ENCODED_BATCH_SCHEMA`."""
    encoded = tokens.dictionary_encode()
    codes, (data, sizes) = encoded.indices.to_numpy(), to_flat_bytes(encoded.dictionary)
    return {
        "size": [len(codes)],
        "codes": [pack_integers(codes)],
        "tokens": [data.tobytes()],
        "figures": [pack_integers(sizes, np.bincount(codes))],
    }


def get_distinct_tokens(row: dict) -> pa.Array:
    """Return the distinct tokens of an encoded batch, indexed by code."""
    sizes, _ = unpack_integers(row["figures"])
    return _to_string_array(np.frombuffer(row["tokens"], np.uint8), sizes)


def decoded(codes: bytes, values: np.ndarray) -> np.ndarray:
    """Decode a batch's sequence, given one value per distinct token."""
    return values.take(unpack_integers(codes)[0])


def count_total_tokens(encoded_df: DataFrame) -> int:
    """Return the total number of tokens across all batches."""
    return encoded_df.agg(F.sum("size")).first()[0] or 0


def build_vocabulary_blocks(encoded_df: DataFrame, num_blocks: int) -> DataFrame:
    """Build one row per block with its sorted tokens, their counts and the batches using them."""

    def rank_tokens(parts: pa.Table) -> pa.Table:
        tokens, entries = _deserialize_parts(parts)
        tokens = tokens.dictionary_encode()
        order = pc.sort_indices(tokens.dictionary).to_numpy()
        ranks = order.argsort()[tokens.indices.to_numpy()]
        num_distinct = np.array([len(order)])
        results = to_struct_array(
            **_serialize_lookup_results(
                parts, entries, ranks * num_blocks + parts["block"][0].as_py()
            )
        )
        return pa.table(
            {
                "block": parts["block"][:1],
                "token": to_list_array(tokens.dictionary.take(order), num_distinct),
                "count": to_list_array(
                    np.bincount(ranks, entries["count"]).astype(np.int64), num_distinct
                ),
                "uses": to_list_array(results, np.array([len(results)])),
            }
        )

    return (
        _parts(encoded_df, num_blocks)
        .groupBy("block")
        .applyInArrow(rank_tokens, _VOCABULARY_SCHEMA)
    )


def get_word_counts(vocabulary: DataFrame, num_blocks: int) -> DataFrame:
    """Return one row per `token` with its `count` and `word` id."""
    entries = posexplode(arrays_zip("token", "count")).alias("rank", "entry")
    word_id = col("rank").cast("long") * num_blocks + col("block")
    return vocabulary.select("block", entries).select("entry.*", word_id.alias("word"))


def get_word_ids(vocabulary: DataFrame) -> DataFrame:
    """Return lookup results that map each batch's codes to word ids."""
    return vocabulary.select(inline("uses"))


def look_up_tokens(
    encoded_df: DataFrame, lookup_df: DataFrame, num_blocks: int
) -> DataFrame:
    """Return per-batch results with the `value` of each `token` in `lookup_df`, or -1 if absent."""

    def look_up_block(parts: pa.Table, lookup: pa.Table) -> pa.Table:
        tokens, entries = _deserialize_parts(parts)
        values = lookup["value"].take(
            pc.index_in(tokens, lookup["token"].cast(pa.string()))
        )
        return pa.table(
            _serialize_lookup_results(parts, entries, values.fill_null(-1).to_numpy())
        )

    block = pmod(xxhash64("token"), lit(num_blocks)).alias("block")
    lookup_groups = lookup_df.select(block, "token", "value").groupBy("block")
    return (
        _parts(encoded_df, num_blocks)
        .groupBy("block")
        .cogroup(lookup_groups)
        .applyInArrow(look_up_block, _LOOKUP_RESULTS_SCHEMA)
    )


def apply_lookup_results(
    batches: DataFrame,
    lookup_results: DataFrame,
    transform: Callable[[pa.Table, np.ndarray], dict],
    schema: StructType | str,
) -> DataFrame:
    """Apply `transform` to each batch's single row and its lookup values, indexed by code."""

    def transform_batch(batch: pa.Table, parts: pa.Table) -> pa.Table:
        results = _concat_bytes(parts["answers"]).view(_LOOKUP_RESULT_DTYPE)
        values = np.empty(len(results), np.int64)
        values[results["code"]] = results["value"]
        return pa.table(transform(batch, values))

    groups = batches.groupBy("batch").cogroup(lookup_results.groupBy("batch"))
    return groups.applyInArrow(transform_batch, schema)


def _parts(encoded_df: DataFrame, num_blocks: int) -> DataFrame:
    """Hash-partition each batch's distinct tokens into one row per non-empty block."""

    def partition_tokens(rows: pa.RecordBatch) -> Iterator[dict]:
        for row in rows.to_pylist():
            tokens = get_distinct_tokens(row).view(pa.binary())
            hashes = map(
                xxh64_intdigest, tokens.to_numpy(zero_copy_only=False), repeat(_SEED)
            )
            block_ids = (
                np.fromiter(hashes, np.uint64, len(tokens)).view(np.int64) % num_blocks
            )
            order = block_ids.astype(np.min_scalar_type(num_blocks)).argsort(
                kind="stable"
            )
            entries = np.empty(len(order), _ENTRY_DTYPE)
            entries["code"] = order
            entries["size"], entries["count"] = unpack_integers(row["figures"]).take(
                order, axis=1
            )
            data, sizes = to_flat_bytes(tokens.take(order))
            starts, lengths = find_runs(block_ids[order])
            yield {
                "block": block_ids[order[starts]],
                "batch": np.full(len(starts), row["batch"]),
                "tokens": from_flat_bytes(data, np.add.reduceat(sizes, starts)),
                "entries": from_flat_bytes(
                    entries.view(np.uint8), lengths * _ENTRY_DTYPE.itemsize
                ),
            }

    rows = encoded_df.filter("size > 0").select("batch", "tokens", "figures")
    return map_batches(rows, partition_tokens, _PARTS_SCHEMA)


def _deserialize_parts(parts: pa.Table) -> tuple[pa.Array, np.ndarray]:
    entries = _concat_bytes(parts["entries"]).view(_ENTRY_DTYPE)
    return _to_string_array(_concat_bytes(parts["tokens"]), entries["size"]), entries


def _serialize_lookup_results(
    parts: pa.Table, entries: np.ndarray, values: np.ndarray
) -> dict:
    results = np.empty(len(entries), _LOOKUP_RESULT_DTYPE)
    results["code"], results["value"] = entries["code"], values
    lengths = pc.binary_length(parts["entries"]).to_numpy() // _ENTRY_DTYPE.itemsize
    return {
        "batch": parts["batch"].to_numpy(),
        "answers": from_flat_bytes(
            results.view(np.uint8), lengths * _LOOKUP_RESULT_DTYPE.itemsize
        ),
    }


def _concat_bytes(values: pa.ChunkedArray) -> np.ndarray:
    return (
        to_flat_bytes(values.combine_chunks())[0]
        if len(values)
        else np.empty(0, np.uint8)
    )


def _to_string_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return from_flat_bytes(data, sizes).view(pa.string())
