"""Text scoring with a class bigram model (Brown et al., "Class-Based n-gram Models", 1992).

A token's probability is P(class | previous class) * P(token | class). Every training word is
assigned a class based on its own bigrams. The assignments are initialised by clustering units:
each frequent word is its own unit, and all other words are hashed into buckets by suffix. The
fitted model uses suffix buckets only for out-of-vocabulary words. Word and word bigram counts
cover the full vocabulary and stay distributed in Spark.

Tokenization lowercases A to Z, splits on ASCII whitespace and appends one end-of-text token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.columns import column
from tillhouse.llm.arrays import (
    segment_offsets,
    to_flat_bytes,
    from_flat_bytes,
    batch_by_size,
    to_list_array,
    pack_integers,
    unpack_integers,
)
from tillhouse.llm.exchange import exchange_classes
from tillhouse.llm.frames import (
    Shared,
    make_arrow_udf,
    map_batches,
    materialise,
    aggregate_array,
    text_or_empty,
)
from tillhouse.llm.vocabulary import (
    ENCODED_BATCH_SCHEMA,
    dictionary_encode_batch,
    decoded,
    get_distinct_tokens,
    look_up_tokens,
    count_total_tokens,
    build_vocabulary_blocks,
    apply_lookup_results,
    get_word_counts,
    get_word_ids,
)
from tillhouse.llm.word_exchange import (
    BIGRAM_BLOCKS_SCHEMA,
    build_bigram_blocks,
    run_exchange_clustering,
    aggregate_bigram_blocks,
)
from tillhouse.scratch import Relay, temporary_pins

_SUFFIX_BYTES = 3
# Longer words are never broadcast, which bounds the size of each task's lookup tables.
_MAX_LISTED_WORD_LENGTH = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BROADCAST_WORDS = 250_000
_TOKENS_PER_BLOCK = 250_000
_WORDS_PER_LOOKUP = 50_000
# Bigram counts are pre-aggregated over roughly this many tokens before the shuffle.
_TOKENS_PER_BATCH = 1_500_000


@dataclass(frozen=True)
class UnitIndexer:
    """Assigns unit ids: the end-of-text token, the other `words`, then `pools` suffix buckets."""

    words: pa.Array
    pools: int

    def __len__(self) -> int:
        return len(self.words) + self.pools

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the unit id of each token."""
        data, lengths = to_flat_bytes(tokens)
        data = np.append(data, np.uint8(0))
        ends = np.cumsum(lengths)
        hashes = np.uint32(0)
        for offset in range(1, _SUFFIX_BYTES + 1):
            hashes = (
                hashes + data[np.where(lengths >= offset, ends - offset, -1)]
            ) * _HASH_MULTIPLIER
        word_idx = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        return np.where(
            word_idx >= 0, word_idx, len(self.words) + (hashes >> 8) % self.pools
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted class bigram model.

    Attributes:
        counts: Every training `token` with its `count` and `word_class`. End-of-text is "".
        tokens: Total number of training tokens.
        distinct_tokens: Vocabulary size.
        units: Indexer that maps out-of-vocabulary words to suffix buckets.
        class_of: Class of each unit, chosen as the most common class among its distinct words.
        transitions: Class transition probabilities. Class 0 is the context at the start of a text.
        class_totals: Per-class denominator used to normalise smoothed token counts.
        smoothing: Pseudocount added for each token, and once per class for unseen words.
    """

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    units: UnitIndexer
    class_of: np.ndarray
    transitions: np.ndarray
    class_totals: np.ndarray
    smoothing: float


def fit_class_model(
    docs: DataFrame,
    classes: int = 48,
    frequent_words: int = 1024,
    ending_pools: int = 1024,
    smoothing: float = 0.1,
    text_col: str = "text",
) -> ClassModel:
    """Count tokens and bigrams over the full corpus and cluster all words into `classes` classes.

    `frequent_words` only affects initialisation; any word can be reassigned afterwards.

    Transitions use Witten-Bell smoothing towards the class frequencies. Null text is treated as
    empty and contributes only an end-of-text token. Duplicate rows are all counted. For empty
    input, all classes are equally likely.
    """

    def encode(batch: pa.RecordBatch) -> Iterator[dict]:
        yield dictionary_encode_batch(_tokenize(batch["text"]).values)

    def accumulate_bigrams(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for row in batch.to_pylist():
            unit_ids = decoded(row["codes"], units.of(get_distinct_tokens(row)))
            # Each text's end-of-text token also serves as the start context for the next text.
            np.add.at(acc.ravel(), np.roll(unit_ids, 1) * len(units) + unit_ids, 1.0)

    def accumulate_words(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(acc, (units.of(batch["token"]), batch["word_class"].to_numpy()), 1.0)

    spark, checkpointer = docs.sparkSession, Relay()
    texts = docs.select(text_or_empty(text_col).alias("text"))
    encoded_df = _materialise_batches(
        map_batches(texts, encode, ENCODED_BATCH_SCHEMA), checkpointer
    )
    n_blocks = count_total_tokens(encoded_df) // _TOKENS_PER_BLOCK + 1
    with temporary_pins(spark):
        vocabulary = materialise(build_vocabulary_blocks(encoded_df, n_blocks))
        counts = get_word_counts(vocabulary, n_blocks)
        top_words = _get_top_tokens(counts.filter("token != ''"), frequent_words)[
            "token"
        ]
        top_words = pa.concat_arrays(
            [pa.array([""]), *top_words.cast(pa.string()).chunks]
        )
        units = UnitIndexer(top_words, ending_pools)
        unit_bigrams = aggregate_array(
            encoded_df, accumulate_bigrams, len(units), len(units)
        )
        initial_classes = exchange_classes(unit_bigrams, classes).astype(np.int32)

        dtype = np.min_scalar_type(classes)
        word_classes = _build_class_lookup(
            vocabulary, n_blocks, units, initial_classes.astype(dtype)
        )
        indexed_df = materialise(_numbered(encoded_df, vocabulary), checkpointer)
        word_bigrams = materialise(
            _count_word_bigrams(indexed_df, n_blocks, len(word_classes)), checkpointer
        )
        word_classes, pair_counts = run_exchange_clustering(
            word_bigrams, n_blocks, word_classes, classes
        )
        counts = materialise(_with_classes(counts, word_classes), checkpointer)

    class_counts = pair_counts.sum(axis=1)
    n_successors = np.count_nonzero(pair_counts, axis=1).clip(1)
    priors = (class_counts + 1) / (class_counts + 1).sum()
    transitions = (pair_counts + np.outer(n_successors, priors)) / (
        class_counts + n_successors
    )[:, None]
    membership = aggregate_array(
        counts.select("token", "word_class"), accumulate_words, len(units), classes + 1
    )
    unit_classes = np.where(
        membership.any(axis=1), membership.argmax(axis=1), initial_classes
    )
    vocab_sizes = membership.sum(axis=0)
    # Reserve probability mass for unseen words, except in class 0, which only emits end-of-text.
    class_totals = class_counts + smoothing * np.append(1, vocab_sizes[1:] + 1)
    return ClassModel(
        counts,
        int(class_counts.sum()),
        int(vocab_sizes.sum()),
        units,
        unit_classes,
        transitions,
        class_totals,
        smoothing,
    )


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    broadcast_words: int = _BROADCAST_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `score` is the log10 probability of the full text under the model. `base_score` is the same
    under a unigram model with the same smoothing. The `broadcast_words` most frequent tokens are
    broadcast, so only the remaining tokens need a shuffle to look up their counts and classes.
    This setting does not affect the result.

    Null text is treated as empty and has one token. Ids may be null or non-unique, and duplicate
    rows are preserved. Other columns are ignored. Empty input produces empty output.
    """
    units = model.units
    unit_classes = model.class_of
    smoothing = model.smoothing
    log_steps = np.log10(model.transitions / model.class_totals)
    n_classes = len(log_steps)
    dtype = np.min_scalar_type(2 * len(log_steps))
    top_tokens = _get_top_tokens(model.counts, broadcast_words)
    # Append a sentinel entry for words missing from the broadcast table (index -1).
    top_log_counts = np.append(np.log10(top_tokens["count"].to_numpy() + smoothing), 0)
    top_classes = np.append(top_tokens["word_class"].to_numpy(), 0).astype(dtype)
    broadcast = Shared(
        docs.sparkSession,
        (top_tokens["token"].combine_chunks(), top_log_counts, top_classes),
    )

    def score_frequent_tokens(batch: pa.RecordBatch) -> Iterator[dict]:
        words, log_counts, word_classes = broadcast.value
        tokens = _tokenize(batch["text"])
        n_texts = np.array([len(batch)])
        word_idx = pc.index_in(tokens.values, words).fill_null(-1).to_numpy()
        is_rare = word_idx < 0
        lengths = tokens.value_lengths().to_numpy().astype(np.int64)
        rare_tokens = tokens.values.filter(is_rare)
        classes = word_classes.take(word_idx)
        # Rare words default to their suffix's class until looked up. Adding `n_classes` flags them.
        classes[is_rare] = unit_classes[units.of(rare_tokens)] + n_classes
        log_count_sums = np.add.reduceat(
            log_counts.take(word_idx), segment_offsets(lengths)[:-1]
        )
        yield dictionary_encode_batch(rare_tokens) | {
            "classes": [classes.tobytes()],
            "n_tokens": to_list_array(lengths, n_texts),
            "log_counts": to_list_array(log_count_sums, n_texts),
            "doc_id": to_list_array(batch["doc_id"], n_texts),
        }

    def add_rare_token_scores(batch: pa.Table, lookup_values: np.ndarray) -> dict:
        row = {name: batch[name][0] for name in batch.column_names}
        lengths = row["n_tokens"].values.to_numpy()
        values = decoded(row["codes"].as_py(), lookup_values)
        is_rare, classes = np.divmod(
            np.frombuffer(row["classes"].as_py(), dtype), n_classes
        )
        starts = segment_offsets(lengths)[:-1]
        rare_idx = np.flatnonzero(is_rare)
        doc_idx = starts.searchsorted(rare_idx, "right") - 1
        is_known = values >= 0
        classes[rare_idx[is_known]] = values[is_known] % n_classes
        log_counts = np.bincount(
            doc_idx, np.log10(values.clip(0) // n_classes + smoothing), len(lengths)
        )
        return {
            "n_tokens": lengths,
            "n_known": lengths
            - np.bincount(doc_idx[~is_known], minlength=len(lengths)),
            "log_counts": row["log_counts"].values.to_numpy() + log_counts,
            "log_steps": np.add.reduceat(
                log_steps[np.roll(classes, 1), classes], starts
            ),
            "doc_id": row["doc_id"].values,
        }

    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType
    partial_schema = f"{ENCODED_BATCH_SCHEMA}, classes binary, n_tokens array<long>, log_counts array<double>"
    partial_schema = StructType.fromDDL(partial_schema).add(
        "doc_id", ArrayType(id_type)
    )
    batches = _materialise_batches(
        map_batches(texts, score_frequent_tokens, partial_schema)
    )
    n_blocks = (
        count_total_tokens(batches) + model.distinct_tokens
    ) // _WORDS_PER_LOOKUP + 1
    lookup_df = model.counts.withColumn(
        "value", col("count") * n_classes + col("word_class")
    )
    lookup_results = look_up_tokens(batches, lookup_df, n_blocks)
    sums_schema = StructType.fromDDL(
        "n_tokens long, n_known long, log_counts double, log_steps double"
    )
    sums_schema = sums_schema.add(
        "doc_id", batches.schema["doc_id"].dataType.elementType
    )

    n_tokens = col("n_tokens")
    log_counts = col("log_counts")
    log_total = float(np.log10(model.tokens + smoothing * (model.distinct_tokens + 1)))
    score = log_counts + col("log_steps")
    return apply_lookup_results(
        batches.drop("tokens", "figures"),
        lookup_results,
        add_rare_token_scores,
        sums_schema,
    ).select(
        "doc_id",
        "n_tokens",
        "n_known",
        (log_counts - n_tokens * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _materialise_batches(df: DataFrame, checkpointer: Relay | None = None) -> DataFrame:
    """Add a unique `batch` id to each row and materialise the result to keep the ids stable."""
    return materialise(
        df.withColumn("batch", monotonically_increasing_id()), checkpointer
    )


def _numbered(encoded_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each batch's dictionary `codes` and the global word ids (`words`) they map to."""

    def attach_word_ids(batch: pa.Table, word_ids: np.ndarray) -> dict:
        return {"codes": batch["codes"], "words": [pack_integers(word_ids)]}

    batches = encoded_df.select("batch", "codes")
    return apply_lookup_results(
        batches, get_word_ids(vocabulary), attach_word_ids, "codes binary, words binary"
    )


def _build_class_lookup(
    vocabulary: DataFrame, n_blocks: int, units: UnitIndexer, unit_classes: np.ndarray
) -> np.ndarray:
    """Build an array mapping each word id to its unit's class. The few unused ids map to 0."""

    def pack_block_classes(tokens: pa.Array) -> pa.Array:
        byte_lengths = tokens.value_lengths().to_numpy() * unit_classes.itemsize
        return from_flat_bytes(unit_classes[units.of(tokens.flatten())], byte_lengths)

    classes = make_arrow_udf(vocabulary.sparkSession, pack_block_classes, "binary")(
        "token"
    )
    classes_df = vocabulary.select("block", classes)
    dtype = unit_classes.dtype
    classes_by_block = {
        block: np.frombuffer(packed, dtype) for block, packed in classes_df.collect()
    }
    lookup = np.zeros(
        (max(map(len, classes_by_block.values()), default=0), n_blocks), dtype
    )
    for block, block_classes in classes_by_block.items():
        lookup[: len(block_classes), block] = block_classes
    return lookup.ravel()


def _with_classes(counts: DataFrame, word_classes: np.ndarray) -> DataFrame:
    broadcast = Shared(counts.sparkSession, word_classes)

    def look_up_classes(word_ids: pa.Array) -> pa.Array:
        return pa.array(broadcast.value[word_ids.to_numpy()].astype(np.int32))

    word_class = make_arrow_udf(counts.sparkSession, look_up_classes, "int")("word")
    return counts.select("token", "count", word_class.alias("word_class"))


def _count_word_bigrams(
    indexed_df: DataFrame, n_blocks: int, n_word_ids: int
) -> DataFrame:
    """Count all word bigrams, returning one row per block."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        sequences = (
            decoded(row["codes"], unpack_integers(row["words"])[0]) for row in rows
        )
        for chunk in batch_by_size(sequences, len, _TOKENS_PER_BATCH):
            word_ids = np.concatenate(chunk, dtype=np.int64)
            yield pa.record_batch(build_bigram_blocks(word_ids, n_blocks, n_word_ids))

    return aggregate_bigram_blocks(
        indexed_df.mapInArrow(count_bigrams, BIGRAM_BLOCKS_SCHEMA), n_blocks, n_word_ids
    )


def _tokenize(texts: pa.Array) -> pa.Array:
    """Tokenize each text. Appending a space makes the split emit the empty end-of-text token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _get_top_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent short tokens, prefiltered by a count histogram."""
    candidates = counts.filter(octet_length("token") <= _MAX_LISTED_WORD_LENGTH)
    bucket = floor(4 * log2("count"))
    histogram = sorted(
        candidates.groupBy(bucket).agg(count("*")).collect(), reverse=True
    )
    running_totals = accumulate(n_tokens for _, n_tokens in histogram)
    min_bucket = next(
        (row[0] for row, total in zip(histogram, running_totals) if total >= limit), 0
    )
    return (
        candidates.filter(bucket >= min_bucket)
        .orderBy(desc("count"), "token")
        .limit(limit)
        .toArrow()
    )
