"""Tests for language identification. The two toy languages are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    create_df,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillhouse.llm.jobs import document_languages
from tillhouse.llm.language_id import fit_language_model, identify_languages

ALPHABETS = {"aa": "abcde", "zz": "deéyz"}
LABELLED_DOCS = [
    (n, generate_text(n, 6, ALPHABETS[lang]), lang)
    for n in range(12)
    for lang in ALPHABETS
]


def compute_cosine_kernel(left_texts, right_texts):
    def extract_ngrams(text):
        padded = f" {text} ".encode().lower()
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    left_ngrams, right_ngrams = [
        list(map(extract_ngrams, texts)) for texts in (left_texts, right_texts)
    ]
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
            for a in left_ngrams
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "aa"), (2, "123", "nn"), (3, "abc", None)]
    return fit_language_model(
        with_conflicting_columns(create_df(spark, LABELLED_DOCS * 2 + invalid_rows))
    )


def test_identifies_language_of_held_out_documents(spark, small):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(small, "documents")
    }
    rows = document_languages(spark, small).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    train_texts = [text for _, text, _ in LABELLED_DOCS]
    test_texts = ["Abc de", "é", "d e", "yz ab"]
    targets = np.array(
        [[lang == name for name in ALPHABETS] for *_, lang in LABELLED_DOCS]
    )
    dual_coefs = np.linalg.solve(
        compute_cosine_kernel(train_texts, train_texts)
        + 0.01 * np.eye(len(train_texts)),
        targets,
    )
    assert model.languages == list(ALPHABETS)
    assert model.scores(pa.array(test_texts)) == pytest.approx(
        compute_cosine_kernel(test_texts, train_texts) @ dual_coefs, abs=0.01
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = "a " * 500_000 + generate_text(99, 2000, ALPHABETS["zz"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (4, long_text),
        (None, "abc cab"),
        (None, "abc cab"),
    ]
    predictions = identify_languages(
        with_conflicting_columns(create_df(spark, rows)), model
    ).collect()
    expected = [
        *((n, "und", False) for n in (1, 2, 3)),
        (4, "zz", True),
        *[(None, "aa", True)] * 2,
    ]
    assert_rows_equal(
        [(row.doc_id, row.lang_pred, row.score > 0) for row in predictions], expected
    )
    assert_extra_columns_preserved(predictions, but=["lang_pred", "score"])


def test_ties_resolve_to_first_language(spark):
    docs = create_df(spark, [(1, "same", "zz"), (2, "same", "aa")])
    predictions_df = identify_languages(docs, fit_language_model(docs))
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("aa", 0.5)] * 2)


def test_empty_input_returns_no_rows_and_empty_model_predicts_undetermined(
    spark, model
):
    assert identify_languages(create_df(spark, []), model).collect() == []
    predictions_df = identify_languages(
        create_df(spark, [(1, "abc")]), fit_language_model(create_df(spark, []))
    )
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("und", 0.0)])
