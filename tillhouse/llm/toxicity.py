"""Toxicity scoring with k-nearest-neighbour (kNN) voting on TF-IDF cosine similarity.

Toxicity depends on a few words, so similarity over the full vocabulary would measure topic and
language instead. Vectors are therefore restricted to terms strongly associated with toxic examples.
A term is a lower-case word or a word prefix; prefixes also match forms not seen in training.
An extra feature holds the total word count, so that an isolated match in a long text is not
similar to a text with a high density of toxic terms.

Examples with no selected term go into a fallback index, which serves texts with no selected term
using cosine similarity over all words. This ensures that every example votes on its duplicates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    make_valid_utf8,
    when,
    xxhash64,
)

from tillhouse.functions.columns import column
from tillhouse.llm.arrays import (
    segment_offsets,
    to_flat_bytes,
    from_flat_bytes,
    to_list_array,
    segment_ids,
    find_runs,
    to_struct_array,
)
from tillhouse.llm.block_max import BlockMaxIndex
from tillhouse.llm.frames import (
    Shared,
    make_arrow_udf,
    map_batches,
    materialise,
    aggregate_array,
    text_or_empty,
)
from tillhouse.llm.word_index import (
    Vocabulary,
    WordIndex,
    build_broadcast_word_index,
    compute_term_frequencies,
    word_hashes,
)
from tillhouse.operators.rows import repartition_evenly
from tillhouse.scratch import temporary_pins

_STEM_LENGTHS = range(3, 9)
_MIN_LIFT = 20
# Smoothing added to each distance, so that an exact match has a large but finite weight.
_NEARNESS = 0.05
_WORD_BYTES = np.array(
    [b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8
)
_EVIDENCE_SCHEMA = (
    "array<struct<example_id: string, toxic: boolean, similarity: double>>"
)


@dataclass(frozen=True)
class KnnClassifier:
    """A kNN classifier backed by an inverted index of labelled examples.

    Attributes:
        index: Inverted index of the example vectors.
        example_ids: Example ids, as strings.
        toxic: Example labels.
        neighbours: Number of nearest neighbours that vote.
    """

    index: BlockMaxIndex | WordIndex
    example_ids: pa.Array
    toxic: np.ndarray
    neighbours: int

    def vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the toxic vote share, weighted by similarity / distance, with one clean prior vote."""
        weights = similarities / (1 + _NEARNESS - similarities)
        return weights[self.toxic[indices]].sum() / (weights.sum() + 1)

    def poll(self, *flat_vectors: np.ndarray) -> pa.Array:
        """Return the `vote` for each vector, with its nearest neighbours as `evidence`."""
        vectors = _iter_vectors(*flat_vectors)
        empty = np.zeros(0, np.int64), np.zeros(0)
        matches = [
            self.index.nearest(*v, self.neighbours) if len(v[0]) else empty
            for v in vectors
        ]
        votes = np.array([self.vote(*nearest) for nearest in matches])
        indices, similarities = map(np.concatenate, zip(empty, *matches))
        evidence = to_struct_array(
            example_id=self.example_ids.take(indices),
            toxic=self.toxic[indices],
            similarity=similarities,
        )
        sizes = np.array([len(nearest) for nearest, _ in matches], np.int64)
        return to_struct_array(vote=votes, evidence=to_list_array(evidence, sizes))


@dataclass(frozen=True)
class ToxicityModel(KnnClassifier):
    """A kNN classifier over examples with a selected term, plus a fallback for the rest.

    Attributes:
        terms: Selected terms. Stems end in a hyphen.
        idf: Inverse document frequency of each term.
        others: Fallback classifier over the examples with no selected term.
        vocabulary: All words in the fallback examples. Broadcast within the session, like
            the fallback index.
        calibration: Slope and intercept that convert a vote to log odds.
    """

    terms: pa.Array
    idf: np.ndarray
    others: KnnClassifier
    vocabulary: Shared[Vocabulary]
    calibration: tuple[float, float]

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the calibrated `score` and the `evidence` for each text."""
        words = _tokenize(texts)
        sizes, term_ids, weights = _build_term_vectors(words, self.terms, self.idf)
        term_results = self.poll(sizes[sizes > 0], term_ids, weights)
        word_results = self.others.poll(
            *self.vocabulary.value.vectors(words.filter(sizes == 0))
        )
        input_order = (sizes == 0).argsort(kind="stable").argsort()
        votes, evidence = (
            pa.concat_arrays([term_results, word_results]).take(input_order).flatten()
        )
        slope, intercept = self.calibration
        score = 1 / (1 + np.exp(-slope * votes.to_numpy() - intercept))
        return to_struct_array(score=score, evidence=evidence)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 4096,
    neighbours: int = 15,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on the full text of up to `max_examples` labelled documents, sampled by hash.

    Up to `max_terms` terms are selected from the examples, and their document frequencies are
    computed over all of `docs`. Scores are calibrated by Platt scaling on leave-one-out votes.

    Labels with a null id, a null value or no matching document are ignored. Identical texts are
    deduplicated into one example, which is toxic if any of its labels is. If there are no toxic
    examples, every text gets the same score, which is below 0.5.
    """
    texts = docs.select(column(id_col).alias("id"), _valid_text(text_col).alias("text"))
    label_df = labels.select(column(id_col), column(label_col).cast("boolean")).toDF(
        "id", "toxic"
    )

    def vectorize_terms(batch: pa.RecordBatch) -> Iterator[dict]:
        sizes, term_ids, weights = tf_idf_vectors(batch["text"], terms, idf)
        yield _to_vector_rows(
            batch.filter(sizes > 0), sizes[sizes > 0], term_ids, weights
        )

    def vectorize_words(batch: pa.RecordBatch) -> Iterator[dict]:
        batch, words = _filter_rows_without_terms(batch, terms)
        yield _to_vector_rows(batch, *vocabulary.value.vectors(words))

    def build_vectors(vectorize: Callable, dtype: str) -> DataFrame:
        schema = f"id string, toxic boolean, draw long, terms array<int>, weights array<{dtype}>"
        return materialise(map_batches(examples, vectorize, schema))

    def build_knn(
        vectors: DataFrame, index: BlockMaxIndex | WordIndex, table: pa.Table
    ) -> tuple:
        ids = table["id"].combine_chunks()
        is_toxic = table["toxic"].to_numpy().astype(bool)
        classifier = KnnClassifier(index, ids, is_toxic, neighbours)
        return classifier, _compute_leave_one_out_votes(
            vectors, classifier, table["draw"].to_numpy()
        )

    with temporary_pins(docs.sparkSession):
        examples = _sample_examples(texts, label_df, max_examples)
        num_toxic, num_clean = examples.agg(
            count_if("toxic"), count_if(~col("toxic"))
        ).first()
        terms = _select_discriminative_terms(examples, num_toxic, num_clean, max_terms)
        hashes = _collect_fallback_word_hashes(examples, terms)
        idf, word_idf = _compute_idf(texts.select("text"), terms, hashes)
        vocabulary = Shared(docs.sparkSession, Vocabulary(hashes, word_idf))
        term_vectors = build_vectors(vectorize_terms, "double")
        word_vectors = build_vectors(vectorize_words, "float")
        term_knn, term_loo = build_knn(
            repartition_evenly(term_vectors, "draw"),
            *_build_term_index(term_vectors.toArrow()),
        )
        fallback_knn, fallback_loo = build_knn(
            word_vectors, *_build_word_index(word_vectors)
        )
    calibration = _fit_platt_scaling(*map(np.concatenate, zip(term_loo, fallback_loo)))
    return ToxicityModel(
        *vars(term_knn).values(), terms, idf, fallback_knn, vocabulary, calibration
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add the toxicity probability (`score`) and nearest examples (`evidence`) of each full text.

    For a text with no selected term, neighbours are listed only if at least one is toxic, since
    the vote is otherwise always 0. Null and empty texts have no neighbours. Similarity ties are
    broken deterministically. Rows are scored independently, including duplicates. Existing `score`
    and `evidence` columns are overwritten and all others are preserved. Empty input returns an
    empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return model.assess(texts)

    schema = f"score double, evidence {_EVIDENCE_SCHEMA}"
    result = make_arrow_udf(docs.sparkSession, score_batch, schema)(
        _valid_text(text_col)
    )
    return docs.withColumns({"score": result["score"], "evidence": result["evidence"]})


def tf_idf_vectors(
    texts: pa.Array, terms: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return L2-normalised sqrt(TF) * IDF vectors as flat arrays of sizes, term ids and weights.

    The word count feature comes last, with an IDF of 1. Texts with no term get an empty vector.
    """
    return _build_term_vectors(_tokenize(texts), terms, idf)


def _build_term_vectors(
    words: pa.Array, terms: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    row_ids, term_ids, counts, _ = _count_terms(words, terms)
    starts, sizes = find_runs(row_ids)
    ends = starts + sizes
    matched_rows = row_ids[starts]
    word_counts = words.value_lengths().to_numpy()[matched_rows]
    weights = np.insert(np.sqrt(counts) * idf[term_ids], ends, np.sqrt(word_counts))
    row_ids = np.insert(row_ids, ends, matched_rows)
    term_ids = np.insert(term_ids, ends, len(terms))
    norms = np.sqrt(np.bincount(row_ids, weights**2, len(words)))
    return (
        np.bincount(row_ids, minlength=len(words)),
        term_ids,
        weights / norms[row_ids],
    )


def _valid_text(text_col: str) -> Column:
    return make_valid_utf8(text_or_empty(text_col))


def _tokenize(texts: pa.Array) -> pa.Array:
    """Split each text into lower-case alphanumeric tokens, or one empty token if it has none."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    data, sizes = to_flat_bytes(lowered)
    cleaned = from_flat_bytes(_WORD_BYTES[data], sizes).view(pa.string())
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(cleaned))


def _count_terms(tokens: pa.Array, vocabulary: pa.Array | None = None) -> tuple:
    """Return parallel arrays of row ids, term ids and counts, followed by the vocabulary.

    The vocabulary defaults to all terms in the input.
    """
    words = tokens.values.dictionary_encode()
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()
    forms = [pc.if_else(word_lengths > 0, words.dictionary, None)]
    for length in _STEM_LENGTHS:
        eligible_words = pc.if_else(word_lengths >= length, words.dictionary, None)
        forms.append(pc.utf8_replace_slice(eligible_words, length, 1 << 31, "-"))
    all_forms = pa.concat_arrays(forms)
    vocabulary = all_forms.drop_null().unique() if vocabulary is None else vocabulary

    term_ids = (
        pc.index_in(all_forms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(forms), -1)
    )
    matched = np.flatnonzero((term_ids >= 0).any(axis=0)[words.indices.to_numpy()])
    term_ids = term_ids.take(words.indices.to_numpy()[matched], axis=1)
    pairs = np.sort(
        (tokens.value_parent_indices().to_numpy()[matched] << 32 | term_ids)[
            term_ids >= 0
        ]
    )
    starts, counts = find_runs(pairs)
    return pairs[starts] >> 32, pairs[starts] & 0xFFFFFFFF, counts, vocabulary


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` distinct texts, each with its label, an id and its hash as `draw`."""
    valid_labels = labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    valid_labels = valid_labels.join(texts.select("id"), "id", "left_semi")
    sampled_labels = broadcast(valid_labels.orderBy(xxhash64("id"), "id").limit(limit))
    examples = texts.join(sampled_labels, "id").groupBy("text")
    examples = examples.agg(
        F.min("id").cast("string").alias("id"), F.max("toxic").alias("toxic")
    )
    examples = materialise(examples.withColumn("draw", xxhash64("text")))
    # Multiple texts can share an id, so apply the limit again after the join.
    max_hash = (
        examples.select("draw")
        .orderBy("draw")
        .limit(limit)
        .agg(F.max("draw"))
        .first()[0]
    )
    return examples.filter(col("draw") <= lit(max_hash))


def _select_discriminative_terms(
    examples: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> pa.Array:
    """Select terms with high lift in toxic examples, ordered by descending G-statistic."""

    def count_terms(batch: pa.RecordBatch) -> Iterator[dict]:
        row_ids, term_ids, _, vocabulary = _count_terms(_tokenize(batch["text"]))
        is_toxic = batch["toxic"].to_numpy(False)[row_ids]
        yield {
            "term": vocabulary,
            "toxic": np.bincount(term_ids[is_toxic], minlength=len(vocabulary)),
            "clean": np.bincount(term_ids[~is_toxic], minlength=len(vocabulary)),
        }

    counts = map_batches(examples, count_terms, "term string, toxic long, clean long")
    counts = counts.groupBy("term").sum("toxic", "clean").toDF(*counts.columns)
    counts = materialise(counts.filter("toxic > 1"))
    toxic_freq = col("toxic")
    clean_freq = col("clean")
    total = num_toxic + num_clean
    doc_freq = toxic_freq + clean_freq
    cells = [
        (toxic_freq, doc_freq * num_toxic),
        (clean_freq, doc_freq * num_clean),
        (num_toxic - toxic_freq, (total - doc_freq) * num_toxic),
        (num_clean - clean_freq, (total - doc_freq) * num_clean),
    ]
    g = 2 * sum(
        when(n > 0, n * log(n * total / margins)).otherwise(0) for n, margins in cells
    )
    # Correct for multiple comparisons: the best of n terms reaches about G = 2 * ln(n) by chance.
    significant = counts.withColumn("g", g).filter(
        col("g") > 2 * math.log(counts.count() + 1)
    )
    significant = significant.filter(
        toxic_freq * num_clean >= _MIN_LIFT * clean_freq * num_toxic
    )
    selected = significant.orderBy(desc("g"), "term").select("term").take(limit)
    return pa.array([row.term for row in selected], pa.string())


def _filter_rows_without_terms(
    batch: pa.RecordBatch, terms: pa.Array
) -> tuple[pa.RecordBatch, pa.Array]:
    """Return the rows whose text contains none of `terms`, along with their tokens."""
    words = _tokenize(batch["text"])
    has_no_terms = np.bincount(_count_terms(words, terms)[0], minlength=len(batch)) == 0
    return batch.filter(has_no_terms), words.filter(has_no_terms)


def _collect_fallback_word_hashes(examples: DataFrame, terms: pa.Array) -> np.ndarray:
    """Collect the sorted, distinct word hashes of the examples with no selected term."""

    def hash_words(batch: pa.RecordBatch) -> Iterator[dict]:
        yield {
            "word": word_hashes(
                _filter_rows_without_terms(batch, terms)[1].flatten().unique()
            )
        }

    words = map_batches(examples, hash_words, "word long").distinct()
    return np.sort(words.toArrow()["word"].to_numpy())


def _compute_idf(
    texts: DataFrame, terms: pa.Array, hashes: np.ndarray
) -> list[np.ndarray]:
    """Compute one IDF array for the terms and one for the hashed words.

    The word array ends with an extra entry for a word with a document frequency of 1.
    """
    broadcast_hashes = Shared(texts.sparkSession, hashes)
    size = len(terms) + len(hashes) + 1

    def add_frequencies(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        words = _tokenize(batch["text"])
        totals[: len(terms)] += np.bincount(
            _count_terms(words, terms)[1], minlength=len(terms)
        )
        word_ids = compute_term_frequencies(words, broadcast_hashes.value)[1]
        np.add.at(totals, len(terms) + word_ids[word_ids >= 0], 1.0)
        totals[-1] += len(batch)

    totals = aggregate_array(texts, add_frequencies, size)
    return np.split(
        1 + np.log((1 + totals[-1]) / (1 + np.append(totals[:-1], 1))), [len(terms)]
    )


def _to_vector_rows(
    batch: pa.RecordBatch, sizes: np.ndarray, term_ids: np.ndarray, weights: np.ndarray
) -> dict:
    terms = to_list_array(term_ids.astype(np.int32), sizes)
    vectors = {"terms": terms, "weights": to_list_array(weights, sizes)}
    return {name: batch[name] for name in ("id", "toxic", "draw")} | vectors


def _build_term_index(table: pa.Table) -> tuple[BlockMaxIndex, pa.Table]:
    """Build a block-max index of the vectors and return it with the rows in index order."""
    sizes, term_ids, weights = _flatten_vectors(table)
    # Sort by first term and term density so similar examples share blocks, tightening the bounds.
    first_terms = term_ids[segment_offsets(sizes)[:-1]]
    length_weights = weights[segment_offsets(sizes)[1:] - 1]
    table = table.take(
        np.lexsort((table["draw"].to_numpy(), length_weights, first_terms))
    )
    sizes, term_ids, weights = _flatten_vectors(table)
    return (
        BlockMaxIndex(
            segment_ids(sizes), term_ids.astype(np.int64), weights, len(table)
        ),
        table,
    )


def _build_word_index(vectors: DataFrame) -> tuple[WordIndex, pa.Table]:
    """Build a word index with toxic examples marked and return it with labels in index order."""
    table = vectors.select("id", "toxic", "draw").toArrow()
    table = table.sort_by(
        [("toxic", "descending"), ("draw", "ascending"), ("id", "ascending")]
    )
    text_hashes = np.split(
        table["draw"].to_numpy(), [int(table["toxic"].to_numpy().sum())]
    )
    return (
        build_broadcast_word_index(
            vectors.withColumnRenamed("toxic", "marked"), *text_hashes
        ),
        table,
    )


def _compute_leave_one_out_votes(
    vectors: DataFrame, model: KnnClassifier, text_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leave-one-out vote and the label of each indexed example."""

    def compute_votes(batch: pa.RecordBatch) -> Iterator[dict]:
        votes = []
        for text_hash, vector in zip(
            batch["draw"].to_numpy(), _iter_vectors(*_flatten_vectors(batch))
        ):
            indices, similarities = model.index.nearest(*vector, model.neighbours + 1)
            non_self = np.flatnonzero(text_hashes[indices] != text_hash)[
                : model.neighbours
            ]
            votes.append(model.vote(indices[non_self], similarities[non_self]))
        yield {"draw": batch["draw"], "vote": np.array(votes), "toxic": batch["toxic"]}

    schema = "draw long, vote double, toxic boolean"
    results = map_batches(vectors, compute_votes, schema).toArrow().sort_by("draw")
    return results["vote"].to_numpy(), results["toxic"].to_numpy().astype(bool)


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method and return the slope and intercept.

    Soft-labelled pseudo-observations at votes 0 and 1 keep the coefficients finite.
    """
    design = np.column_stack([np.append(votes, [0, 1]), np.ones(len(votes) + 2)])
    targets, coefs = np.append(labels, [0.1, 0.9]), np.zeros(2)

    def loss(coefs: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    while True:
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T @ (design * (probs * (1 - probs))[:, None])
        step = np.linalg.solve(hessian, design.T @ (targets - probs))
        while loss(coefs + step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs + step) < 1e-10:
            return float(coefs[0]), float(coefs[1])
        coefs += step


def _flatten_vectors(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    terms, weights = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "weights")
    )
    return pc.list_value_length(rows["terms"]).to_numpy(), terms, weights


def _iter_vectors(
    sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> Iterator[tuple]:
    offsets = segment_offsets(sizes).tolist()
    return (
        (terms[start:stop], weights[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    )
