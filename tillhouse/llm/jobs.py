"""Jobs that run the corpus operators on the tables in a data directory to build auditable reports.

Large outputs, such as token ids and deduplicated texts, are reported by size and SHA-256. Jobs that
train a model hold out a fixed fold of the documents, so the report also evaluates the model.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tillhouse.llm.byte_bpe import (
    Tokenizer,
    decode_ids,
    encode_texts,
    read_ranks,
    build_tokenizer,
)
from tillhouse.llm.chat import (
    format_reply_trees,
    extract_loss_texts,
    parse_turns,
    turns_to_messages,
)
from tillhouse.llm.class_lm import fit_class_model, score_texts
from tillhouse.llm.exact_copies import mark_exact_duplicates
from tillhouse.llm.frames import text_or_empty
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.mixing import assign_cyclic_weights, mix_sources, prose_ratio
from tillhouse.llm.repeated_spans import remove_repeated_spans
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.llm.vector_search import quantize, top_k
from tillhouse.sources.raw import read_table

TOXICITY_THRESHOLD = 0.5
RANK_FILE = "byte_bpe_50k.tiktoken"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document by the standard mix, with its source's size and target."""
    mixed_df = standard_mix(read_table(spark, data_dir, "documents"))
    return mixed_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on a 75% training split."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = load_standard_tokenizer(tokenizer_dir)
    encoded_df = encode_texts(read_table(spark, data_dir, "documents"), tokenizer)
    return decode_ids(encoded_df, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = 100
) -> DataFrame:
    """Find the top 10 neighbours by dot product for each vector id divisible by `query_stride`."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize("embedding")
    )
    return top_k(vectors, vectors.filter(col("vec_id") % query_stride == 0), k=10)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with a model fitted on a 90% training split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=10)
    model = fit_class_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest record (largest id) in its exact duplicate group."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hashed_df = docs.withColumn("text_sha256", _sha256(text_or_empty("text")))
    marked_df = mark_exact_duplicates(hashed_df, keep="largest")
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training labels."""
    docs = read_table(spark, data_dir, "documents")
    return standard_toxicity(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 200+ bytes and summarise each document's removed and kept bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = octet_length(text_or_empty("text")).cast("long")
    return remove_repeated_spans(docs, length=200).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 2.
    """
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format numbered turns as conversations, parse them back, and hash the turns and loss text."""
    parsed_df = format_reply_trees(turns_to_messages(turns)).select(
        "conv_id",
        parse_turns("formatted").alias("turns"),
        array_join(extract_loss_texts("formatted", "loss_spans"), "").alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = expr(r"transform(turns, turn -> turn.role || '\n' || turn.text || '\n')")
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _sha256(array_join(lines, "")).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        _sha256("loss").alias("loss_sha256"),
        "formatted_chars",
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 3, 1, 2, a budget of 150% of all words and a two-epoch cap."""
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    return mix_sources(
        docs, weights, budget=1.5, max_epochs=2, quality=prose_ratio("text")
    )


def standard_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a toxicity `score` to each document, using a model fitted on an 80% split of `labels`."""
    return score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~_in_fold(0, of=5)))
    )


def load_standard_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 50k-vocabulary tokenizer from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return build_tokenizer(read_ranks(os.path.join(directory, RANK_FILE)))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of `doc_id` modulo `of` equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
