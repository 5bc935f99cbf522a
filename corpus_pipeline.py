"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last return the documents schema, and extra columns are dropped. Null text is treated as
empty, other nulls pass through, texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillhouse.llm.byte_bpe import encode_texts
from tillhouse.llm.exact_copies import drop_exact_duplicates
from tillhouse.llm.frames import materialise
from tillhouse.llm.jobs import (
    TOXICITY_THRESHOLD,
    standard_mix,
    load_standard_tokenizer,
    standard_toxicity,
)
from tillhouse.llm.mixing import explode_copies
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.scratch import Relay, cleanup_working_dir, temporary_pins
from tillhouse.session import build_session
from tillhouse.sources.raw import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely toxic than not, based on the labels table.

    Duplicate rows are kept or dropped together. If there are no toxic labels, all rows are kept.
    """
    scored_df = standard_toxicity(
        docs.select(COLUMNS), read_table(spark, sf_dir, "labels")
    )
    return scored_df.filter(col("score") < TOXICITY_THRESHOLD).select(COLUMNS)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row per text: the one with the largest id."""
    return drop_exact_duplicates(docs.select(COLUMNS), keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping exactly one row per group: the one with the smallest id."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=2)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the standard source mix.

    Duplicate rows are sampled together.
    """
    return explode_copies(standard_mix(docs.select(COLUMNS))).select(COLUMNS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, replacing `text` with `token_ids` and `n_tokens`."""
    encoded_df = encode_texts(docs.select(COLUMNS), load_standard_tokenizer()).drop(
        "text"
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("mixing", mixed),
    ("byte_bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = Relay()
    for _, stage in STAGES:
        with temporary_pins(spark):
            docs = materialise(stage(spark, docs, sf_dir), checkpointer)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline. Cluster settings come from the launcher, such as `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="an unused path for the table of token ids")
    args = parser.parse_args(argv)
    spark = build_session()
    try:
        run(spark, args.data_dir).write.parquet(args.output_dir)
    finally:
        cleanup_working_dir(spark)


if __name__ == "__main__":
    main()
