"""Tests for the corpus pipeline stages. The texts and the toxic term are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm.corpus import generate_text, create_df, with_conflicting_columns
from tillhouse.llm.jobs import load_standard_tokenizer

STAGES = dict(corpus_pipeline.STAGES)
CLEAN_DOCS = [(n, generate_text(n, 40), "en", "web", 1) for n in range(60)]
TOXIC_DOCS = [
    (n, generate_text(n, 40) + " zorkwit", "en", "web", 1) for n in range(100, 130)
]
LONG_TEXT = generate_text(0, 200_000)
EDGE_CASE_DOCS = [
    (201, None),
    (202, ""),
    (203, LONG_TEXT),
    (204, LONG_TEXT + " x"),
    (None, "a b"),
    (None, "a b"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    duplicates = [
        (300, *CLEAN_DOCS[0][1:]),
        (301, CLEAN_DOCS[1][1].upper(), "en", "web", 1),
    ]
    create_df(spark, CLEAN_DOCS + TOXIC_DOCS + duplicates).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [(row[0], int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS[:-3]]
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages_end_to_end(spark, data_dir, tmp_path):
    corpus_pipeline.main([data_dir, str(tmp_path / "tokens")])
    rows = spark.read.parquet(str(tmp_path / "tokens")).collect()
    copies_by_id = Counter(row.doc_id for row in rows)
    assert set(copies_by_id) == {300, *range(1, 60)}
    assert Counter(copies_by_id.values()) == {1: 30, 2: 30}
    decoded = load_standard_tokenizer().decode(
        pa.array([row.token_ids for row in rows])
    )
    assert decoded.to_pylist() == [
        CLEAN_DOCS[row.doc_id % 300][1].encode() for row in rows
    ]


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        ("toxicity", [201, 202, 203, 204, None, None]),
        ("exact_dedup", [202, 203, 204, None]),
        ("simhash_near_dedup", [201, 203, None]),
        ("byte_bpe", [201, 202, 203, 204, None, None]),
    ],
)
def test_stages_handle_edge_cases_and_extra_columns(spark, data_dir, stage, ids):
    result_df = STAGES[stage](
        spark, with_conflicting_columns(create_df(spark, EDGE_CASE_DOCS)), data_dir
    )
    assert_rows_equal(result_df.select("doc_id"), zip(ids))
    assert stage == "byte_bpe" or result_df.dtypes == create_df(spark, []).dtypes


def test_mixing_keeps_edge_case_rows_and_upsamples_one_long_document(spark, data_dir):
    result_df = STAGES["mixing"](
        spark, with_conflicting_columns(create_df(spark, EDGE_CASE_DOCS)), data_dir
    )
    copies_by_id = Counter(row.doc_id for row in result_df.select("doc_id").collect())
    assert result_df.dtypes == create_df(spark, []).dtypes
    assert set(copies_by_id) == {201, 202, 203, 204, None}
    assert copies_by_id[203] + copies_by_id[204] == 3 and copies_by_id[None] in (2, 4)


@pytest.mark.parametrize("stage", ["toxicity", "byte_bpe"])
def test_text_decoding_stages_handle_invalid_utf8(spark, data_dir, stage):
    # The text is deliberately invalid UTF-8.
    docs = create_df(spark, CLEAN_DOCS[:1]).withColumn(
        "text", expr("string(unhex('61FF2062'))")
    )
    assert STAGES[stage](spark, docs, data_dir).drop("text").first().doc_id == 0


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, stage):
    assert STAGES[stage](spark, create_df(spark, []), data_dir).collect() == []
