"""Tests for byte-level BPE, with tiktoken as the reference. Edge-case texts are synthetic."""

import os
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    create_df,
    get_executed_plan,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillhouse.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    read_ranks,
    build_tokenizer,
)
from tillhouse.llm.jobs import RANK_FILE, load_standard_tokenizer, token_round_trip


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_rank_file(name):
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_report_digests_match_tiktoken(spark, tiny):
    reference = build_tiktoken_encoding(load_rank_file(RANK_FILE))
    expected = []
    for row in read_parquet_rows(tiny, "documents"):
        ids = reference.encode_ordinary(row["text"])
        texts = " ".join(map(str, ids)), row["text"]
        digests = (sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    report_df = token_round_trip(spark, tiny)
    assert_rows_equal(report_df, expected)
    assert get_executed_plan(report_df).count("encode(") == 1


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_arbitrary_text_matches_tiktoken_and_round_trips(name):
    tokenizer = build_tokenizer(load_rank_file(name))
    reference = build_tiktoken_encoding(load_rank_file(name))
    alphabet = st.sampled_from("aaes '1!\0\t\n\r\x1c\x85\xa0▁ĀȀ漢😀")
    alphabet |= st.characters(max_codepoint=0x4FF)

    @settings(database=None, deadline=None, derandomize=True)
    @given(st.lists(st.text(alphabet, max_size=60), min_size=1))
    def check_round_trip(texts):
        ids = tokenizer.encode(pa.array(texts))
        assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
        assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]

    check_round_trip()


def test_ranks_allow_gaps_and_tokens_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 300, b"xyz": 400}
    ids = build_tokenizer(ranks).encode(pa.array(["aaa", "xyz", "xyzz"]))
    assert ids.to_pylist() == [[300, 97], [400], list(b"xyzz")]
    with pytest.raises(ValueError, match="256 bytes"):
        build_tokenizer({b"a": 0})


def test_edge_case_rows_round_trip(spark):
    tokenizer = load_standard_tokenizer()
    reference = build_tiktoken_encoding(load_rank_file(RANK_FILE))
    texts = [
        None,
        "",
        "<|endoftext|><unk>",
        "a" * 5001,
        generate_text(1, 700_000),
        "same",
        "same",
    ]
    docs = with_conflicting_columns(create_df(spark, [(None, text) for text in texts]))
    rows = decode_ids(encode_texts(docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    assert_extra_columns_preserved(rows, but=["token_ids"])
    for row in rows:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_decode_handles_null_and_unknown_ids(spark):
    df = create_df(
        spark, [(1, None), (2, [64, None, -5, 10**6])], "n int, token_ids array<int>"
    )
    decoded_df = decode_ids(df, load_standard_tokenizer()).select("n", "decoded")
    assert_rows_equal(decoded_df, [(1, b""), (2, "a���".encode())])


def test_empty_input_returns_no_rows(spark):
    tokenizer = load_standard_tokenizer()
    assert (
        decode_ids(encode_texts(create_df(spark, []), tokenizer), tokenizer).collect()
        == []
    )
