"""Tests for toxicity scoring. Nonsense words stand in for toxic terms."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    create_df,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillhouse.llm.block_max import BlockMaxIndex
from tillhouse.llm.jobs import document_toxicity
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity, tf_idf_vectors
from tillhouse.llm.word_index import WordIndex, build_broadcast_word_index

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 30) + " zorkwit" * (n % 4 == 0)) for n in range(120)
    ] + [(120, None)]
    labels = [(n, int(n % 4 == 0)) for n in range(120)]
    labels += [(120, 0), (None, 1), (1, None), (999, 1), (0, 0)]
    docs_df = with_conflicting_columns(create_df(spark, rows + rows[:9]))
    return fit_toxicity_model(docs_df, create_df(spark, labels, LABEL_SCHEMA))


@pytest.mark.parametrize("k", [1, 7, 2000])
def test_block_max_index_matches_brute_force(k):
    rng = np.random.default_rng(1)
    # Weights with few significant bits produce many exact ties.
    vectors = rng.integers(1, 4, (1060, 40)) * (rng.random((1060, 40)) < 0.08) / 4
    examples, queries = vectors[:1000], vectors[1000:]
    index = BlockMaxIndex(
        *examples.nonzero(), examples[examples > 0], len(examples), block_size=8
    )
    for query in queries:
        dot_products = examples @ query
        expected = [
            n
            for n in np.argsort(-dot_products, kind="stable")[:k]
            if dot_products[n] > 0
        ]
        neighbours, similarities = index.nearest(
            query.nonzero()[0], query[query > 0], k
        )
        assert (neighbours.tolist(), similarities.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


@pytest.mark.parametrize("k", [1, 15, 2000])
def test_word_index_returns_top_k_only_if_any_neighbour_is_marked(k):
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 4, (1100, 40)) * (rng.random((1100, 40)) < 0.2) / 4
    examples, queries = vectors[:1000], vectors[1000:]
    rows = [{"terms": row.nonzero()[0], "weights": row[row > 0]} for row in examples]
    index = WordIndex(pa.Table.from_pylist(rows), np.arange(1000), marked=30)
    for query in queries:
        dot_products = examples @ query
        expected = [
            n
            for n in np.argsort(-dot_products, kind="stable")[:k]
            if dot_products[n] > 0
        ]
        expected = expected if any(n < 30 for n in expected) else []
        neighbours, similarities = index.nearest(
            query.nonzero()[0], query[query > 0], k
        )
        assert (neighbours.tolist(), similarities.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_broadcast_word_index_built_in_batches_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.word_index._FIRST_WAVE", 8)
    monkeypatch.setattr("tillhouse.llm.word_index._LARGEST_WAVE", 20)
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 4, (260, 40)) * (rng.random((260, 40)) < 0.2) / 4
    examples, queries = vectors[:200], vectors[200:]
    rows = [
        (str(n), n < 30, n, row.nonzero()[0].tolist(), row[row > 0].tolist())
        for n, row in enumerate(examples)
    ]
    schema = (
        "id string, marked boolean, draw long, terms array<int>, weights array<float>"
    )
    index = build_broadcast_word_index(
        create_df(spark, rows[::-1], schema), np.arange(30), np.arange(30, 200)
    )
    for query in queries:
        dot_products = examples @ query
        expected = [
            n
            for n in np.argsort(-dot_products, kind="stable")[:5]
            if dot_products[n] > 0
        ]
        expected = expected if any(n < 30 for n in expected) else []
        neighbours, similarities = index.nearest(
            query.nonzero()[0], query[query > 0], 5
        )
        assert (neighbours.tolist(), similarities.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_serialised_model_excludes_example_word_vectors(spark):
    rows = [
        (n, " ".join(f"w{n}x{position}" for position in range(2000))) for n in range(40)
    ]
    labels = [(n, int(n == 0)) for n in range(40)]
    model = fit_toxicity_model(
        create_df(spark, rows), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert len(model.others.toxic) == 40
    # The pickled model takes less than one byte per word, even including its code.
    assert len(cloudpickle.dumps(model)) < 40 * 2000
    neighbour = score_toxicity(create_df(spark, rows[:1]), model).first().evidence[0]
    assert tuple(neighbour) == ("0", True, pytest.approx(1))


def test_flags_duplicates_of_toxic_example_without_discriminative_terms(spark):
    rows = [(n, generate_text(n, 30) + " zorkwit" * (n % 4 == 0)) for n in range(120)]
    labels = [(n, int(n % 4 == 0 or n == 1)) for n in range(120)]
    model = fit_toxicity_model(
        create_df(spark, rows), create_df(spark, labels, LABEL_SCHEMA)
    )
    duplicates = [(200, rows[1][1]), (201, rows[1][1].upper() + " unheard")]
    docs_df = create_df(spark, rows + duplicates)
    scored_by_id = {row.doc_id: row for row in score_toxicity(docs_df, model).collect()}
    assert {n for n in scored_by_id if scored_by_id[n].score >= 0.5} == {
        1,
        200,
        201,
        *range(0, 120, 4),
    }
    assert tuple(scored_by_id[200].evidence[0]) == ("1", True, pytest.approx(1))
    assert 0.9 < scored_by_id[201].evidence[0].similarity < 0.999
    assert len(model.toxic) + len(model.others.toxic) == len(rows)


def test_tf_idf_vectors_weight_words_stems_and_length():
    texts = pa.array(["Bad, “BAD” badly x", "", "ba d"])
    sizes, terms, weights = tf_idf_vectors(
        texts, pa.array(["bad", "bad-"]), np.array([2.0, 3.0])
    )
    assert (sizes.tolist(), terms.tolist()) == ([3, 0, 0], [0, 1, 2])
    assert weights**2 == pytest.approx(np.array([2 * 4, 3 * 9, 4]) / 39)


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark, medium):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(medium, "labels")
    }
    rows = document_toxicity(spark, medium).collect()
    assert len(rows) == len(read_parquet_rows(medium, "documents"))
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    labels, predictions, scores = np.array(
        [(labels_by_id[r.doc_id], r.predicted, r.score) for r in held_out_rows]
    ).T
    assert predictions[labels == 1].mean() > 0.88
    assert predictions[labels == 0].mean() < 0.01
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_edge_case_texts_get_expected_scores_and_evidence(spark, model):
    texts = [
        None,
        "",
        generate_text(500, 300_000),
        generate_text(501, 300_000) + " Zorkwits!" * 20_000,
    ]
    rows = [*enumerate(texts), *[(None, generate_text(502, 20) + " zorkwit")] * 2]
    scored_rows = (
        score_toxicity(with_conflicting_columns(create_df(spark, rows)), model)
        .drop("text")
        .collect()
    )
    assert len(scored_rows) == len(rows)
    assert_extra_columns_preserved(scored_rows, but=["score", "evidence"])
    for row in scored_rows:
        if row.doc_id in (0, 1, 2):
            assert row.score < 0.05 and row.evidence == []
        else:
            assert row.score > 0.9 and len(row.evidence) == model.neighbours
            assert all(
                int(neighbour.example_id) % 4 == 0 and neighbour.toxic
                for neighbour in row.evidence
            )


def test_max_examples_limits_training_set_size(spark):
    docs_df = create_df(
        spark,
        [(n // 2, generate_text(n, 9) + " zorkwit" * (n % 4 < 2)) for n in range(400)],
    )
    labels_df = create_df(spark, [(n, 1 - n % 2) for n in range(200)], LABEL_SCHEMA)
    assert 10 < len(fit_toxicity_model(docs_df, labels_df, max_examples=60).toxic) < 45


def test_empty_input_returns_no_rows_and_empty_model_scores_low(spark, model):
    assert score_toxicity(create_df(spark, []), model).collect() == []
    empty_model = fit_toxicity_model(
        create_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    assert (
        0
        < score_toxicity(create_df(spark, [(1, "zorkwit")]), empty_model).first().score
        < 0.5
    )
