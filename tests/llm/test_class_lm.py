"""Tests for the class bigram model against a pure-Python reference, using synthetic texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    generate_text,
    create_df,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillhouse.llm.class_lm import fit_class_model, score_texts
from tillhouse.llm.exchange import (
    find_best_moves,
    count_class_bigrams,
    exchange_classes,
    may_move,
)
from tillhouse.llm.jobs import document_likelihoods


def tokenize(text):
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


def compute_baseline_columns(text, counts):
    tokens = tokenize(text)
    total = counts.total() + 0.1 * (len(counts) + 1)
    base_score = sum(math.log10((counts[token] + 0.1) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), base_score


def get_token_classes(model, tokens):
    known_classes = dict(model.counts.select("token", "word_class").collect())
    suffix_classes = model.class_of[model.units.of(pa.array(tokens))]
    return np.array(
        [
            known_classes.get(token, fallback)
            for token, fallback in zip(tokens, suffix_classes)
        ]
    )


def reference_log_likelihood(bigrams, assignments):
    class_bigrams = count_class_bigrams(bigrams, assignments, 5)
    pair_counts, class_totals = (
        counts[counts > 0] for counts in (class_bigrams, class_bigrams.sum(axis=1))
    )
    return pair_counts @ np.log(pair_counts) - 2 * class_totals @ np.log(class_totals)


def test_report_has_exact_counts_and_beats_unigram_baseline_on_held_out_docs(
    spark, small
):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(small, "documents")
    }
    rows = document_likelihoods(spark, small).collect()
    counts = Counter(
        t for row in rows if not row.held_out for t in tokenize(texts[row.doc_id])
    )
    assert_rows_equal(
        [(r.doc_id, r.train_tokens, r.n_tokens, r.n_known, r.base_score) for r in rows],
        [
            (doc_id, counts.total(), *compute_baseline_columns(text, counts))
            for doc_id, text in texts.items()
        ],
    )
    gains = [
        (row.score - row.base_score) / row.n_tokens for row in rows if row.held_out
    ]
    assert np.mean(gains) > 0.2


def test_exchange_converges_to_local_optimum():
    units = np.random.default_rng(1).integers(0, 14, 400)
    bigrams = np.zeros((15, 15))
    np.add.at(bigrams, (np.roll(units, 1), units), 1)
    assignments = exchange_classes(bigrams, 4, tolerance=1e-12)
    assert assignments[0] == 0 and assignments[1:].all()
    for unit in range(1, 15):
        for target in range(1, 5):
            reassigned = np.where(np.arange(15) == unit, target, assignments)
            assert (
                reference_log_likelihood(bigrams, reassigned)
                <= reference_log_likelihood(bigrams, assignments) + 1e-9
            )


def test_best_move_gains_match_recomputed_log_likelihood():
    rng = np.random.default_rng(2)
    words = rng.zipf(1.3, 500) % 40
    bigrams = np.zeros((40, 40))
    np.add.at(bigrams, (np.roll(words, 1), words), 1)
    assignments = np.append(0, rng.integers(1, 5, 39))
    self_counts = bigrams.diagonal()
    off_diagonal = bigrams - np.diag(self_counts)
    one_hot = np.eye(5)[assignments]
    class_bigrams = count_class_bigrams(bigrams, assignments, 5)
    best_classes, gains = find_best_moves(
        class_bigrams,
        assignments,
        off_diagonal @ one_hot,
        off_diagonal.T @ one_hot,
        self_counts,
    )
    assert best_classes[0] == 0 and best_classes[1:].all()
    for word in range(1, 40):
        scores = [
            reference_log_likelihood(
                bigrams, np.where(np.arange(40) == word, target, assignments)
            )
            for target in range(5)
        ]
        assert scores[best_classes[word]] == pytest.approx(max(scores[1:]), abs=1e-9)
        assert gains[word] == pytest.approx(
            max(scores[1:]) - reference_log_likelihood(bigrams, assignments), abs=1e-9
        )


@pytest.mark.parametrize("tokens", [2000, 50_000])
def test_bound_prunes_converged_words_without_missing_moves(tokens):
    rng = np.random.default_rng(3)
    true_classes = (np.arange(tokens) + (rng.random(tokens) < 0.2)) % 4
    words = rng.zipf(1.5, tokens) % 75 * 4 + true_classes
    bigrams = np.zeros((300, 300))
    words = words[words != np.roll(words, 1)]
    np.add.at(bigrams, (np.roll(words, 1), words), 1)
    for assignments in (
        np.append(0, rng.integers(1, 5, 299)),
        exchange_classes(bigrams, 4),
    ):
        next_counts = bigrams @ np.eye(5)[assignments]
        prev_counts = bigrams.T @ np.eye(5)[assignments]
        class_bigrams = count_class_bigrams(bigrams, assignments, 5)
        best_classes, _ = find_best_moves(
            class_bigrams, assignments, next_counts, prev_counts, np.zeros(300)
        )
        is_candidate = may_move(
            class_bigrams,
            assignments,
            np.hstack([next_counts, prev_counts]).astype(np.float32),
        )
        assert is_candidate[best_classes != assignments].all()
    assert is_candidate.mean() < 0.75


def test_rare_words_with_same_suffix_are_clustered_by_context(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.class_lm._TOKENS_PER_BLOCK", 4000, raising=False)
    monkeypatch.setattr("tillhouse.llm.class_lm._BROADCAST_WORDS", 100, raising=False)
    texts = [f"the n{n}ing is v{n}ing" for n in range(1500)] * 2
    docs = create_df(spark, enumerate(texts))
    model = fit_class_model(docs, classes=4)
    # Two of each text's five tokens are choices among 1,500 words, so perplexity is 1500^(2/5).
    perplexities = [row.perplexity for row in score_texts(docs, model, 100).collect()]
    assert perplexities == pytest.approx([1500**0.4] * len(texts), rel=0.01)
    classes = get_token_classes(
        model, [token for text in texts for token in tokenize(text)]
    )
    class_bigrams = np.zeros((5, 5))
    np.add.at(class_bigrams, (np.roll(classes, 1), classes), 1)
    assert model.transitions == pytest.approx((class_bigrams + 0.2) / 3001, rel=1e-9)


def test_model_learns_parts_of_speech_and_word_order(spark):
    rng = random.Random(1)
    parts_of_speech = [["the", "a"], ["cat", "dog", "hen"], ["sat", "ran"]]
    docs = create_df(
        spark, [(n, " ".join(map(rng.choice, parts_of_speech))) for n in range(300)]
    )
    model = fit_class_model(docs, classes=3, frequent_words=10, ending_pools=2)
    classes = [set(get_token_classes(model, words)) for words in parts_of_speech]
    assert sorted(map(sorted, classes)) == [[1], [2], [3]]
    scored_df = score_texts(
        create_df(spark, [(1, "the cat sat"), (2, "sat cat the")]), model
    )
    fluent, scrambled = scored_df.orderBy("doc_id").collect()
    assert (
        fluent.perplexity == pytest.approx(12**0.25, rel=0.05)
        and scrambled.perplexity > 100
    )


@pytest.mark.parametrize("broadcast_words", [0, 5, 10**6])
def test_edge_case_scores_match_reference_for_any_broadcast_limit(
    spark, broadcast_words
):
    texts = [
        None,
        "",
        " \n",
        "A a\tÉ\x0bé\xa0x\x1c ",
        "w" * 99,
        "b c",
        "b c",
        generate_text(1, 200_000),
    ]
    counts = Counter(token for text in texts for token in tokenize(text))
    rows = [(None, text) for text in texts]
    model = fit_class_model(with_conflicting_columns(create_df(spark, rows)), 4, 20, 8)
    assert model.transitions.sum(axis=1) == pytest.approx(1)
    smoothed_counts = np.array([count + 0.1 for count in counts.values()])
    totals = np.bincount(get_token_classes(model, list(counts)), smoothed_counts, 5)
    assert model.class_totals == pytest.approx(totals + [0, 0.1, 0.1, 0.1, 0.1])

    def compute_expected_row(doc_id, text):
        classes = get_token_classes(model, tokenize(text))
        emissions = [
            counts[token] + 0.1 for token in tokenize(text)
        ] / model.class_totals[classes]
        score = np.log10(
            model.transitions[[0, *classes[:-1]], classes] * emissions
        ).sum()
        return doc_id, *compute_baseline_columns(text, counts), float(score)

    rows.append((7, "never seen"))
    scored_df = score_texts(
        with_conflicting_columns(create_df(spark, rows)), model, broadcast_words
    )
    assert_rows_equal(
        scored_df.drop("perplexity"), [compute_expected_row(*row) for row in rows]
    )


def test_empty_input_returns_no_rows_and_fits_uniform_model(spark):
    model = fit_class_model(
        create_df(spark, []), classes=9, frequent_words=4, ending_pools=4
    )
    assert score_texts(create_df(spark, []), model).collect() == []
    assert_rows_equal(
        score_texts(create_df(spark, [(1, "a b")]), model), [(1, 3, 0, 0.0, -3.0, 10.0)]
    )


def test_fitting_reads_each_text_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = create_df(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(30)]
    )
    model = fit_class_model(docs.mapInArrow(count_rows, docs.schema), 3, 10, 4)
    assert (rows_read.value, model.tokens) == (30, 30 * 21)


def test_fits_blank_only_corpus_and_preserves_string_ids(spark):
    docs = create_df(
        spark, [("a", None), ("a", ""), (None, " ")], "doc_id string, text string"
    )
    scored_df = score_texts(docs, fit_class_model(docs, 3, 4, 4), broadcast_words=0)
    expected = [(doc_id, 1, 1, math.log10(3.1 / 3.2)) for doc_id in ("a", "a", None)]
    assert_rows_equal(scored_df.drop("score", "perplexity"), expected)
