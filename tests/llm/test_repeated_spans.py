"""Tests for suffix arrays and repeated span removal against brute force, using synthetic texts."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    create_df,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillhouse.llm.arrays import to_flat_bytes
from tillhouse.llm.jobs import repeated_bytes
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.suffix_arrays import suffix_arrays


def brute_force_remove_spans(texts, min_length):
    """Yield the removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    windows = [
        [text[i : i + min_length] for i in range(len(text) - min_length + 1)]
        for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    for text, text_windows in zip(texts, windows):
        mask = bytearray(len(text))
        for start, window in enumerate(text_windows):
            if counts[window] > 1:
                mask[start : start + min_length] = b"\1" * min_length
        spans = [
            list(run)
            for is_removed, run in groupby(range(len(text)), mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        yield [(span[0], span[-1] + 1) for span in spans], kept_bytes


def assert_spans_removed(rows, min_length):
    actual = [([tuple(span) for span in row.removed], row.kept) for row in rows]
    assert actual == list(
        brute_force_remove_spans([row.text for row in rows], min_length)
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0aab\xff"), max_size=50).map(bytes), min_size=1
    )
)
def test_suffix_arrays_sort_each_text_independently(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + start
            for _, start in sorted((text[i:], i) for i in range(len(text)))
        ]
        offset += len(text)
    assert (
        suffix_arrays(*to_flat_bytes(pa.array(texts, pa.binary()))).tolist() == expected
    )


def test_report_matches_brute_force(spark, tiny):
    rows = read_parquet_rows(tiny, "documents")
    expected = []
    for row, (spans, kept_bytes) in zip(
        rows, brute_force_remove_spans([row["text"] for row in rows], 200)
    ):
        size = len(row["text"].encode())
        digest = sha256(kept_bytes).hexdigest()
        expected.append(
            (row["doc_id"], size, size - len(kept_bytes), len(spans), digest)
        )
    assert_rows_equal(repeated_bytes(spark, tiny), expected)


def test_handles_edge_cases_and_200_byte_boundary(spark):
    span_a, span_b, span_c = (generate_text(seed, 100)[:200] for seed in range(3))
    texts = [
        None,
        "",
        f"<{span_a}>",
        f"[{span_a}]",
        f"<{span_b[1:]}>",
        f"[{span_b[1:]}]",
        "x" * 200,
        "y" * 201,
    ]
    texts += [
        span_c[:100],
        span_c[100:],
        span_c,
        "é😀\0" * 3000,
        generate_text(9, 150_000) + span_a + span_a,
    ]
    rows = [(i % 3 or None, text) for i, text in enumerate(texts)]
    rows += [(7, generate_text(7, 90))] * 2
    result_rows = remove_repeated_spans(
        with_conflicting_columns(create_df(spark, rows))
    ).collect()
    assert len(result_rows) == len(rows)
    assert_spans_removed(result_rows, 200)
    assert_extra_columns_preserved(result_rows, but=["removed", "kept"])


@pytest.mark.parametrize(("length", "shard_bytes"), [(1, 8192), (9, 30), (40, 100)])
def test_splitting_oversized_shards_does_not_change_result(
    spark, as_if_large, length, shard_bytes
):
    rng = random.Random(1)
    shared_text = generate_text(1, 30)

    def generate_noise():
        return "".join(rng.choices("ab\0", k=rng.randint(0, 40)))

    texts = [
        generate_noise() + shared_text[rng.randint(0, 60) :] + generate_noise()
        for _ in range(200)
    ]
    result_rows = remove_repeated_spans(
        create_df(spark, enumerate(texts)), length, shard_bytes
    ).collect()
    assert len(result_rows) == len(texts)
    assert_spans_removed(result_rows, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_df(spark, [])).collect() == []
