"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window is a substring of the minimum match length. Its anchor (or minimiser) is the minimum hash
of its shorter substrings, so identical windows always share an anchor and adjacent windows usually
do. Consecutive windows with the same anchor form a passage, and all passages with that anchor form
a shard. All occurrences of a window therefore fall in one shard, adjacent in its suffix array.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
)

from tillhouse.llm.arrays import (
    segment_offsets,
    runs_from_boundaries,
    to_flat_bytes,
    from_flat_bytes,
    segment_ids,
    segment_positions,
    slice_by_size,
    concat_ranges,
)
from tillhouse.llm.frames import (
    make_arrow_udf,
    document_key,
    map_batches,
    packed,
    materialise,
    text_or_empty,
    unpack_rows,
)
from tillhouse.llm.suffix_arrays import suffix_arrays
from tillhouse.operators.joins import lookup

_HASH_CHUNK_BYTES = 1 << 16
_SORT_CHUNK_BYTES = 1 << 19
# Factor by which the windows per passage are reduced each time an oversized shard is split.
_REFINEMENT = 12
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least `length` UTF-8 bytes that occurs more than once.

    Adds `removed`, the maximal removed spans as `start` and `stop` byte offsets, and `kept`, the
    remaining bytes, which may not be valid UTF-8. All occurrences are removed, including those
    that overlap or are in the same document. Matches never cross document boundaries.
    `shard_bytes` limits the size of each suffix array and does not affect the result.

    Null text is treated as empty, and texts shorter than `length` are unchanged. Duplicate rows
    count as repeats of each other. Ids may be null or non-unique. Other columns pass through
    unless they share a name with an output column. Empty input gives empty output.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    rows = packed(docs, key=document_key(id_col, text_col))
    data = text_or_empty(col("row")[text_col]).cast("binary")
    texts = rows.select("key", data.alias("data"), lit(1).alias("copies"))
    repeated_spans = _find_repeated_spans(
        texts, length, max(1, length * 4 // 5), shard_bytes
    )
    removed_spans = coalesce("spans", array())
    remaining_bytes = make_arrow_udf(docs.sparkSession, _remove_spans, "binary")(
        data, removed_spans
    )
    return unpack_rows(
        rows.join(repeated_spans, "key", "left"),
        removed=removed_spans,
        kept=remaining_bytes,
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, max_windows: int, shard_bytes: int
) -> DataFrame:
    """Return the maximal `spans` covered by repeated windows, for each `key`.

    `texts` has the columns `key`, `data` and `copies`. A passage holds at most `max_windows`
    windows. Identical passages are deduplicated and counted before sorting. If a shard is still
    too large, its passages are processed recursively as texts, with anchors from longer
    substrings. Recursion stops at the latest when an anchor is the hash of a whole window.
    """
    digest = unhex(sha2("data", 256))
    occurrences = materialise(_find_candidate_passages(texts, length, max_windows))
    passages = occurrences.groupBy("anchor", "data").agg(
        F.sum("copies").alias("copies")
    )
    passages = materialise(
        passages.withColumns({"key": digest, "size": F.length("data")})
    )
    shard_sizes = passages.groupBy("anchor").agg(F.sum("size").alias("size"))
    oversized_shards = materialise(
        shard_sizes.filter((col("size") > shard_bytes) & lit(max_windows > 1)).select(
            "anchor"
        )
    )

    spans = _search_shards(
        passages.join(oversized_shards, "anchor", "left_anti"), length
    )
    if not oversized_shards.isEmpty():
        passages_to_refine = materialise(
            passages.join(oversized_shards, "anchor", "left_semi").select(texts.columns)
        )
        refined_spans = _find_repeated_spans(
            passages_to_refine, length, max(1, max_windows // _REFINEMENT), shard_bytes
        )
        spans = spans.union(refined_spans.select("key", inline("spans")))
    occurrences = occurrences.select("key", "offset", digest.alias("passage"))
    joined = occurrences.join(spans.withColumnRenamed("key", "passage"), "passage")
    return materialise(
        _merged(joined.selectExpr("key", "offset + start start", "offset + stop stop"))
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each key.

    With starts and stops sorted separately, a gap occurs where a start exceeds the previous stop.
    """
    spans_by_key = spans.groupBy("key").agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    sort_exprs = (
        "sort_array(spans.start) AS starts",
        "sort_array(spans.stop) AS stops",
    )
    starts_expr = (
        "filter(starts, (start, i) -> nvl(start > get(stops, i - 1), true)) AS start"
    )
    stops_expr = (
        "filter(stops, (stop, i) -> nvl(get(starts, i + 1) > stop, true)) AS stop"
    )
    merged_bounds = spans_by_key.selectExpr("key", *sort_exprs).selectExpr(
        "key", starts_expr, stops_expr
    )
    return merged_bounds.select("key", arrays_zip("start", "stop").alias("spans"))


def _find_candidate_passages(
    texts: DataFrame, length: int, max_windows: int
) -> DataFrame:
    """Return the passages that may contain a repeated window.

    Only hashes and positions are shuffled until the candidates are known.
    """

    def compute_anchors(batch: pa.RecordBatch) -> Iterator[dict]:
        column_chunks = zip(*_iter_passage_chunks(batch["data"], length, max_windows))
        text_ids, anchors, offsets, sizes, anchor_counts = map(
            np.concatenate, column_chunks
        )
        yield {
            "key": batch["key"].take(text_ids),
            "anchor": anchors.view(np.int64),
            "offset": offsets,
            "size": sizes,
            "sightings": anchor_counts * batch["copies"].to_numpy()[text_ids],
        }

    key_field = f"key {texts.schema['key'].dataType.simpleString()}"
    schema = f"{key_field}, anchor long, offset long, size long, sightings long"
    passages = materialise(map_batches(texts, compute_anchors, schema))
    anchor_totals = passages.groupBy("anchor").agg(F.sum("sightings").alias("seen"))
    candidates = lookup(
        passages, anchor_totals.filter("seen > 1"), "anchor", "left_semi"
    )
    passage_ranges = collect_set(struct("offset", "size", "anchor")).alias("cuts")
    return (
        texts.join(materialise(candidates.groupBy("key").agg(passage_ranges)), "key")
        .select("key", "copies", "data", inline(sort_array("cuts")))
        .selectExpr(
            "key",
            "copies",
            "anchor",
            "offset",
            "substr(data, offset + 1, size) AS data",
        )
    )


def _iter_passage_chunks(
    texts: pa.Array, length: int, max_windows: int
) -> Iterator[tuple]:
    """Run `_extract_passages` in small batches, splitting long texts into overlapping chunks."""
    data, sizes = to_flat_bytes(texts)
    chunk_counts = sizes // _HASH_CHUNK_BYTES + 1
    text_ids = segment_ids(chunk_counts)
    chunk_offsets = _HASH_CHUNK_BYTES * segment_positions(chunk_counts)
    starts = segment_offsets(sizes)[text_ids] + chunk_offsets
    sizes = np.minimum(sizes[text_ids] - chunk_offsets, _HASH_CHUNK_BYTES + length - 1)
    for batch in slice_by_size(sizes, _HASH_CHUNK_BYTES):
        batch_data = np.concatenate(
            [data[start : start + n] for start, n in zip(starts[batch], sizes[batch])]
        )
        chunk_ids, anchors, offsets, *stats = _extract_passages(
            batch_data, sizes[batch], length, max_windows
        )
        yield text_ids[batch][chunk_ids], anchors, chunk_offsets[batch][
            chunk_ids
        ] + offsets, *stats


def _extract_passages(
    data: np.ndarray, sizes: np.ndarray, length: int, max_windows: int
) -> tuple:
    """Return each passage's text index, anchor, offset, size and anchor occurrence count."""
    hashes = _hash_substrings(np.pad(data, (0, length)), length - max_windows + 1)
    anchors, width = hashes, 1
    while width < max_windows:
        step = min(width, max_windows - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step

    bounds = segment_offsets(sizes)
    window_ends = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    run_bounds = np.unique(np.concatenate([anchor_changes, bounds, window_ends]))
    # Periodic text can keep the same anchor indefinitely, so split long runs.
    passage_counts = -(-np.diff(run_bounds) // max_windows)
    starts = np.repeat(
        run_bounds[:-1], passage_counts
    ) + max_windows * segment_positions(passage_counts)
    stops = np.minimum(starts + max_windows, np.repeat(run_bounds[1:], passage_counts))
    text_ids = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts < window_ends[text_ids]
    starts = starts[in_bounds]
    stops = stops[in_bounds]
    text_ids = text_ids[in_bounds]

    # A passage that contains its anchor twice may repeat a window internally.
    hash_counts = stops - starts + max_windows - 1
    is_anchor = hashes[concat_ranges(starts, hash_counts)] == np.repeat(
        anchors[starts], hash_counts
    )
    anchor_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_anchor), segment_offsets(hash_counts))
    )
    return (
        text_ids,
        anchors[starts],
        starts - bounds[text_ids],
        stops - starts + length - 1,
        anchor_counts,
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes at each position, doubling the covered width on each pass."""
    hashes, width = data.astype(np.uint64), 1
    while width < length:
        step = min(width, length - width)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    return hashes * _HASH_MULTIPLIER


def _search_shards(passages: DataFrame, length: int) -> DataFrame:
    """Find the repeated spans in each passage, using its shard's suffix array."""

    def search_shards(batch: pa.RecordBatch) -> Iterator[dict]:
        shard_sizes = batch["size"].to_numpy()
        for chunk in slice_by_size(shard_sizes, _SORT_CHUNK_BYTES):
            keys, texts, copies = batch["passages"][chunk].flatten().flatten()
            passage_ids, starts = _find_repeated_windows(
                texts, copies, shard_sizes[chunk], length
            )
            run_starts, run_lengths = runs_from_boundaries(
                (np.diff(starts) != 1) | (np.diff(passage_ids) != 0), len(starts)
            )
            stops = starts[run_starts] + run_lengths + length - 1
            yield {
                "key": keys.take(passage_ids[run_starts]),
                "start": starts[run_starts],
                "stop": stops,
            }

    shards = passages.groupBy("anchor").agg(
        F.sum("size").alias("size"),
        collect_list(struct("key", "data", "copies")).alias("passages"),
    )
    # Shards sorted in lockstep take as many steps as the largest, so batch similar sizes together.
    sorted_shards = shards.select("size", "passages").sortWithinPartitions("size")
    return map_batches(
        sorted_shards, search_shards, "key binary, start long, stop long"
    )


def _find_repeated_windows(
    passages: pa.Array, copies: pa.Array, shard_sizes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage index and offset of each window repeated within its shard, in order."""
    data, sizes = to_flat_bytes(passages)
    bounds = segment_offsets(sizes)
    passage_ids = segment_ids(sizes)
    is_window_start = np.arange(len(data)) + length <= np.repeat(bounds[1:], sizes)
    suffixes = suffix_arrays(data, shard_sizes)
    suffixes = suffixes[is_window_start[suffixes]]

    windows = sliding_window_view(data, length).view(f"S{length}")[:, 0]
    is_boundary = np.empty(len(suffixes) - 1, bool)
    step = max(1, _SORT_CHUNK_BYTES // length)
    for start in range(0, len(is_boundary), step):
        sorted_windows = windows[suffixes[start : start + step + 1]]
        is_boundary[start : start + step] = sorted_windows[1:] != sorted_windows[:-1]
    run_starts, run_lengths = runs_from_boundaries(is_boundary, len(suffixes))
    occurrences = np.add.reduceat(copies.to_numpy()[passage_ids[suffixes]], run_starts)
    repeat_starts = np.sort(suffixes[np.repeat(occurrences > 1, run_lengths)])
    return (
        passage_ids[repeat_starts],
        repeat_starts - bounds[passage_ids[repeat_starts]],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return the bytes of each text with its spans removed."""
    data, sizes = to_flat_bytes(texts)
    text_ids = segment_ids(spans.value_lengths().to_numpy())
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    span_bounds = (
        np.column_stack([starts, stops]) + segment_offsets(sizes)[text_ids, None]
    )
    run_lengths = np.diff(span_bounds.ravel(), prepend=0, append=len(data))
    remaining_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    removed_sizes = np.bincount(text_ids, stops - starts, len(sizes)).astype(np.int64)
    return from_flat_bytes(remaining_bytes, sizes - removed_sizes)
