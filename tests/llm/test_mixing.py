"""Tests for source mixing, using synthetic documents."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_df,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillhouse.llm.jobs import source_mix, standard_mix
from tillhouse.llm.mixing import mix_sources, explode_copies


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(mixed_rows, documents):
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in documents
    }
    source_by_id = {doc_id: source for doc_id, _, source in documents}
    sizes, sampled_sizes = Counter(), Counter()
    for row in mixed_rows:
        sizes[source_by_id[row.doc_id]] += word_counts[row.doc_id]
        sampled_sizes[source_by_id[row.doc_id]] += row.taken
    targets = compute_expected_targets(sizes)
    assert len(mixed_rows) == len(documents)
    for row in mixed_rows:
        source = source_by_id[row.doc_id]
        assert (row["size"], row.source_size) == (
            word_counts[row.doc_id],
            sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        epochs = row.target / max(row.source_size, 1)
        assert math.floor(epochs) <= row.copies <= math.ceil(epochs) <= 2
    for source, target in targets.items():
        max_doc_size = max(
            count
            for doc_id, count in word_counts.items()
            if source_by_id[doc_id] == source
        )
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2


def test_report_meets_redistributed_targets(spark, small):
    documents = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_parquet_rows(small, "documents")
    ]
    assert_meets_targets(source_mix(spark, small).collect(), documents)


def test_mix_is_order_independent_with_edge_cases_and_skewed_source(spark, as_if_large):
    rng = random.Random(1)
    sources = ["hot"] * 9 + [None, "", "é", "Z", "😀", "￿"]
    documents = [
        (n, "w\t" * rng.randint(0, 30), rng.choice(sources)) for n in range(900)
    ]
    documents += [
        (-1, None, "blank"),
        (None, "a\xa0b c", "hot"),
        (-2, "w " * 300_000, "long"),
    ]
    documents += [(-3, "twice", "hot")] * 2
    rows = [(doc_id, text, None, source) for doc_id, text, source in documents]
    mixed_rows = (
        standard_mix(with_conflicting_columns(create_df(spark, rows)))
        .drop("text")
        .collect()
    )
    assert_meets_targets(mixed_rows, documents)
    assert_extra_columns_preserved(
        mixed_rows, but=["size", "target", "taken", "copies"]
    )

    reversed_mix_df = explode_copies(standard_mix(create_df(spark, rows[::-1]))).select(
        "doc_id", "epoch"
    )
    assert_rows_equal(
        reversed_mix_df,
        [(row.doc_id, n + 1) for row in mixed_rows for n in range(row.copies)],
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'w' AS text", "IF(id < 3, 'unweighted', 's') AS source"
    )
    docs = docs.withColumn("quality", lit([None, 1, 4])[col("doc_id") % 3])
    weights_df = create_df(
        spark, [("s", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    mixed_df = mix_sources(docs, weights_df, budget=0.05, quality="quality")
    copies_by_quality = dict(mixed_df.groupBy("quality").sum("copies").collect())
    assert (
        copies_by_quality[None] == 0
        and copies_by_quality[1] + copies_by_quality[4] == 1500
    )
    assert copies_by_quality[4] / copies_by_quality[1] == pytest.approx(3.8, abs=0.6)


def test_empty_input_returns_no_rows(spark):
    assert standard_mix(create_df(spark, [])).collect() == []
