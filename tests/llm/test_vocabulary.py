"""Tests for packed token and bigram counts against a Python reference, using synthetic texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_text, create_df
from tillhouse.llm.arrays import bytes_needed, to_narrow_bytes, from_narrow_bytes
from tillhouse.llm.vocabulary import (
    dictionary_encode_batch,
    decoded,
    look_up_tokens,
    build_vocabulary_blocks,
    apply_lookup_results,
    get_word_counts,
    get_word_ids,
)
from tillhouse.llm.word_exchange import (
    build_bigram_blocks,
    run_exchange_clustering,
    aggregate_bigram_blocks,
)

BATCHES = [
    generate_text(1, 900).split(),
    [""],
    [],
    ["é", "", "w" * 300, "a", "語\x00", "é"],
]


@pytest.fixture
def coded(spark):
    rows = (
        dictionary_encode_batch(pa.array(tokens, pa.string())) for tokens in BATCHES
    )
    tables = [
        pa.table(row | {"batch": [batch_id]}) for batch_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.concat_tables(tables))


def collect_sequences(encoded_df, lookup_results):
    def decode_batch(batch, values):
        sequence = decoded(batch["codes"][0].as_py(), values)
        return {
            "batch": batch["batch"],
            "found": pa.array([sequence], pa.list_(pa.int64())),
        }

    sequences_df = apply_lookup_results(
        encoded_df, lookup_results, decode_batch, "batch long, found array<long>"
    )
    return [sequence for _, sequence in sorted(sequences_df.collect())]


@pytest.mark.parametrize("blocks", [1, 300])
def test_tokens_have_exact_counts_and_consistent_ids_across_batches(coded, blocks):
    vocabulary = build_vocabulary_blocks(coded, blocks)
    rows = get_word_counts(vocabulary, blocks).collect()
    expected_counts = Counter(token for tokens in BATCHES for token in tokens)
    assert sorted((token, count) for token, count, _ in rows) == sorted(
        expected_counts.items()
    )
    tokens_by_id = {word_id: token for token, _, word_id in rows}
    id_sequences = collect_sequences(coded, get_word_ids(vocabulary))
    assert [
        [tokens_by_id[word_id] for word_id in word_ids] for word_ids in id_sequences
    ] == BATCHES


@pytest.mark.parametrize("blocks", [1, 300])
def test_lookup_returns_values_for_known_tokens_and_sentinel_for_unknown(
    spark, coded, blocks
):
    known_tokens = {*generate_text(2, 300).split(), "", "é", "w" * 300, "語\x00"}
    values_by_token = {token: i * 2**33 for i, token in enumerate(sorted(known_tokens))}
    lookup_df = create_df(spark, values_by_token.items(), "token string, value long")
    actual = collect_sequences(coded, look_up_tokens(coded, lookup_df, blocks))
    assert actual == [
        [values_by_token.get(token, -1) for token in tokens] for tokens in BATCHES
    ]


def test_bigram_counts_stay_exact_beyond_8_and_16_bit_ranges(spark):
    rng = np.random.default_rng(4)
    num_blocks = 3
    vocabulary_size = 90_000
    sequences = [
        rng.zipf(1.2, 5000) % vocabulary_size,
        np.tile([vocabulary_size - 1, 7, 7], 70_000),
    ]
    word_classes = rng.integers(1, 9, vocabulary_size).astype(np.uint8)
    expected = np.zeros((9, 9))
    for sequence in sequences:
        np.add.at(
            expected, (word_classes[np.roll(sequence, 1)], word_classes[sequence]), 1
        )
    partial_counts = pa.concat_tables(
        pa.table(build_bigram_blocks(sequence, num_blocks, vocabulary_size))
        for sequence in sequences
    )
    bigrams = aggregate_bigram_blocks(
        spark.createDataFrame(partial_counts), num_blocks, vocabulary_size
    )
    _, class_bigram_counts = run_exchange_clustering(
        bigrams, num_blocks, word_classes, 8, tolerance=np.inf
    )
    assert (class_bigram_counts == expected).all()


@pytest.mark.parametrize("limit", [1, 256, 257, 2**24, 2**40 + 1, 2**63])
def test_narrow_byte_encoding_round_trips(limit):
    values = np.array([0, limit - 1, limit // 2, 0])
    byte_width = bytes_needed(limit)
    encoded = to_narrow_bytes(values, byte_width)
    assert (
        len(encoded) == 4 * byte_width
        and (from_narrow_bytes(encoded, byte_width) == values).all()
    )
