"""Language identification by kernel ridge regression on a string kernel.

The kernel counts the distinct byte n-grams, up to a maximum length, that two texts share, and is
normalised so that self-similarity is 1 (Ionescu, Popescu and Cahill, "String Kernels for Native
Language Identification", 2016). The Nystroem approximation restricts the regression to the span of
a few landmark texts, so fitting needs only sums over the training examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, pmod, row_number, when, xxhash64

from tillhouse.functions.columns import column
from tillhouse.llm.arrays import (
    segment_offsets,
    to_flat_bytes,
    to_list_array,
    segment_ids,
    slice_by_size,
    to_struct_array,
)
from tillhouse.llm.frames import (
    Shared,
    make_arrow_udf,
    map_batches,
    materialise,
    aggregate_array,
    text_or_empty,
)
from tillhouse.operators.rows import repartition_evenly

UNDETERMINED = "und"

_SLOT_BITS = 18
_TEXTS_PER_PRODUCT = 16
_BYTES_PER_PRODUCT = 1 << 16
_SAMPLE_SALT_BUCKETS = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NORMALISED_BYTES = np.frombuffer(
    bytes.maketrans(b"\t\n\v\f\r", b"     ").lower(), np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest language classifier.

    Attributes:
        languages: The class labels.
        longest_gram: The maximum n-gram length, in bytes.
        slots: The hash slots of the n-grams present in at least one landmark.
        weights: The summed coefficients of the landmarks containing each n-gram, with shape
            (slots, languages). One product with a text's presence vector therefore gives the
            weighted sum of its kernel values over all landmarks.
    """

    languages: list[str]
    longest_gram: int
    slots: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score per text and language: near 1 for a match, near 0 otherwise."""
        blocks = iter_presence_blocks(texts, self.slots, self.longest_gram)
        return np.concatenate(
            [presence @ self.weights[slot_indices] for presence, slot_indices in blocks]
        )


def fit_language_model(
    labelled_docs: DataFrame,
    examples_per_language: int = 4000,
    max_landmarks: int = 512,
    longest_gram: int = 4,
    reg_param: float = 0.01,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on the full texts that have a label and contain at least one letter.

    Rows are deduplicated, then up to `examples_per_language` texts per language are sampled by
    hash. `max_landmarks` is split equally between the languages, so it must be at least the number
    of languages. With no usable examples, the model has no languages.
    """
    texts = labelled_docs.select(
        column(lang_col).cast("string").alias("lang"), text_or_empty(text_col)
    )
    texts = texts.toDF("lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    texts = texts.withColumn("draw", xxhash64("text"))
    text_hashes = materialise(texts.select("lang", "draw").distinct())
    languages = sorted(
        row.lang
        for row in text_hashes.select("lang").distinct().take(max_landmarks + 1)
    )
    if len(languages) > max_landmarks:
        raise ValueError(f"There are more languages than the {max_landmarks} landmarks")
    if not languages:
        return LanguageModel(
            [], longest_gram, np.zeros(0, int), np.zeros((0, 0), np.float32)
        )

    # At most `max_landmarks` times `examples_per_language` hashes are broadcast.
    sampled_hashes = broadcast(
        materialise(_sample_per_language(text_hashes, examples_per_language))
    )
    examples = materialise(
        repartition_evenly(
            texts.join(sampled_hashes, ["lang", "draw"]).distinct(), "draw"
        )
    )
    landmarks = examples.filter(col("place") <= max_landmarks // len(languages))
    slots, bitmaps, scales = _index_landmark_ngrams(landmarks, longest_gram)
    broadcast_index = Shared(labelled_docs.sparkSession, (slots, bitmaps))
    num_landmarks = len(scales)

    def accumulate_products(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        slots, bitmaps = broadcast_index.value
        blocks = iter_presence_blocks(batch["text"], slots, longest_gram)
        kernel = np.concatenate(
            [
                block @ _unpack_landmark_bits(bitmaps[slot_indices], num_landmarks)
                for block, slot_indices in blocks
            ]
        )
        kernel = kernel * scales
        targets = batch["lang"].to_numpy(False)[:, None] == np.array(languages, object)
        totals += kernel.T @ np.hstack([kernel, targets])

    products = aggregate_array(
        examples.select("text", "lang"),
        accumulate_products,
        num_landmarks,
        num_landmarks + len(languages),
    )
    chunks = np.array_split(bitmaps, len(bitmaps) // 4096 + 1)
    landmark_kernel = sum(
        _unpack_landmark_bits(chunk, num_landmarks).T
        @ _unpack_landmark_bits(chunk, num_landmarks)
        for chunk in chunks
    )
    penalty = reg_param * landmark_kernel * np.outer(scales, scales)
    coefficients = np.linalg.lstsq(
        products[:, :num_landmarks] + penalty, products[:, num_landmarks:], 1e-12
    )[0]
    weights = [
        _unpack_landmark_bits(chunk, num_landmarks) @ (coefficients * scales[:, None])
        for chunk in chunks
    ]
    return LanguageModel(
        languages, longest_gram, slots, np.vstack(weights).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add each full text's language, `lang_pred`, and its share of the positive scores, `score`.

    Texts that are null, empty or have no letters get 'und' with score 0, as do all texts if the
    model has no languages. Ties are broken by language name. Rows are scored independently,
    including duplicates. Other columns pass through unless they share a name with an output
    column. Empty input gives empty output.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    broadcast_model = Shared(docs.sparkSession, model)

    def classify(texts: pa.Array) -> pa.Array:
        scores = broadcast_model.value.scores(texts).astype(np.float64)
        clipped = scores.clip(1e-9)
        labels = pa.array(broadcast_model.value.languages).take(scores.argmax(axis=1))
        return to_struct_array(
            lang=labels, score=clipped.max(axis=1) / clipped.sum(axis=1)
        )

    text = text_or_empty(text_col)
    prediction = make_arrow_udf(
        docs.sparkSession, classify, "lang string, score double"
    )(text)
    has_letter = text.rlike(r"\p{L}")
    return docs.withColumns(
        {
            "lang_pred": when(has_letter, prediction["lang"]).otherwise(UNDETERMINED),
            "score": when(has_letter, prediction["score"]).otherwise(0.0),
        }
    )


def iter_ngram_presence(texts: pa.Array, longest_gram: int) -> Iterator[np.ndarray]:
    """Yield hashed n-gram presence matrices in batches, padding texts with a space on each side."""
    min_size = _BYTES_PER_PRODUCT // _TEXTS_PER_PRODUCT
    for chunk in slice_by_size(
        to_flat_bytes(texts)[1].clip(min_size), _BYTES_PER_PRODUCT
    ):
        data, sizes = to_flat_bytes(texts[chunk])
        padded = np.insert(
            _NORMALISED_BYTES[data], segment_offsets(sizes).repeat(2)[1:-1], ord(" ")
        )
        ends = np.cumsum(sizes + 2)
        row_offsets = segment_ids(sizes + 2) << _SLOT_BITS
        # N-grams that cross a text boundary are written to an extra last row, which is dropped.
        presence = np.zeros((len(sizes) + 1) << _SLOT_BITS, bool)
        hashes = np.ones(len(padded), np.uint32)
        for shift in range(min(longest_gram, len(padded))):
            hashes = (hashes[: len(padded) - shift] + padded[shift:]) * _HASH_MULTIPLIER
            presence[
                row_offsets[: len(hashes)] + (hashes >> np.uint32(32 - _SLOT_BITS))
            ] = True
            row_offsets[(ends - shift - 1).clip(0)] = len(sizes) << _SLOT_BITS
        yield presence.reshape(-1, 1 << _SLOT_BITS)[:-1]


def iter_presence_blocks(
    texts: pa.Array, slots: np.ndarray, longest_gram: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of L2-normalised presence vectors, with their columns' indices in `slots`."""
    for presence in iter_ngram_presence(texts, longest_gram):
        slot_indices = np.flatnonzero(presence.any(axis=0)[slots])
        scales = np.array([np.count_nonzero(row) for row in presence]) ** -0.5
        yield presence.take(slots[slot_indices], axis=1) * scales[:, None], slot_indices


def _sample_per_language(text_hashes: DataFrame, sample_size: int) -> DataFrame:
    """Sample each language's lowest hashes, ranked in `place`. Salting handles language skew."""
    salted_window = Window.partitionBy(
        "lang", pmod("draw", lit(_SAMPLE_SALT_BUCKETS))
    ).orderBy("draw")
    candidates = text_hashes.withColumn("place", row_number().over(salted_window))
    candidates = candidates.filter(
        col("place") <= -(-sample_size // _SAMPLE_SALT_BUCKETS)
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("place", rank).filter(col("place") <= sample_size)


def _index_landmark_ngrams(
    landmarks: DataFrame, longest_gram: int
) -> tuple[np.ndarray, ...]:
    """Return the slots in use, a landmark bitmap per slot, and each landmark's inverse norm."""

    def extract_ngrams(batch: pa.RecordBatch) -> Iterator[dict]:
        blocks = iter_ngram_presence(batch["text"], longest_gram)
        ngrams = [
            to_list_array(block.nonzero()[1], block.sum(axis=1)) for block in blocks
        ]
        yield {
            "draw": batch["draw"],
            "grams": pa.concat_arrays(ngrams).cast(pa.list_(pa.int32())),
        }

    ngram_table = map_batches(
        landmarks, extract_ngrams, "draw long, grams array<int>"
    ).toArrow()
    ngrams = [row.values.to_numpy() for row in ngram_table.sort_by("draw")["grams"]]
    bitmaps = np.zeros((1 << _SLOT_BITS, -(-len(ngrams) // 8)), np.uint8)
    for landmark, landmark_slots in enumerate(ngrams):
        bitmaps[landmark_slots, landmark // 8] |= 128 >> landmark % 8
    slots = np.flatnonzero(bitmaps.any(axis=1))
    return (
        slots,
        bitmaps[slots],
        np.array([len(landmark_slots) for landmark_slots in ngrams]) ** -0.5,
    )


def _unpack_landmark_bits(bitmaps: np.ndarray, num_landmarks: int) -> np.ndarray:
    return np.unpackbits(bitmaps, axis=1, count=num_landmarks).astype(np.float32)
