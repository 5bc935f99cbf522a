"""Tests for exact deduplication, using synthetic texts."""

import pytest
from pyspark.sql.functions import length, md5

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_df,
    get_executed_plan,
    with_conflicting_columns,
)
from tillhouse.llm.exact_copies import drop_exact_duplicates, mark_exact_duplicates
from tillhouse.llm.jobs import exact_copy_groups
from tillhouse.statements import get_statement

LONG_TEXT = "x" * 2_000_000
RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_report_matches_sql_without_python_udfs(spark, small):
    report_df = exact_copy_groups(spark, small)
    assert_matches_sql(report_df, small, get_statement("exact_copy_groups"))
    assert "Python" not in get_executed_plan(
        report_df
    ) and "Arrow" not in get_executed_plan(report_df)


@pytest.mark.parametrize("content_hash", [md5, lambda text: length(text) % 2])
@pytest.mark.parametrize("broadcast_hashes", [0, 100])
def test_groups_only_byte_identical_texts_despite_hash_collisions(
    spark, as_if_large, content_hash, broadcast_hashes
):
    texts = [
        "a",
        "A",
        "a ",
        "a",
        None,
        "",
        LONG_TEXT + "y",
        LONG_TEXT + "z",
        LONG_TEXT + "y",
    ]
    docs = create_df(spark, enumerate(texts))
    marked_df = mark_exact_duplicates(
        docs, content_hash=content_hash, broadcast_hashes=broadcast_hashes
    )
    keep_ids = [0, 1, 2, 0, 4, 4, 6, 7, 6]
    group_sizes = [2, 1, 1, 2, 2, 2, 2, 1, 2]
    assert_rows_equal(
        marked_df.select(RESULT_COLUMNS),
        [(n, k, group_sizes[n], n == k) for n, k in enumerate(keep_ids)],
    )
    deduped_df = drop_exact_duplicates(docs, content_hash=content_hash).select(
        "doc_id", "text"
    )
    assert_rows_equal(deduped_df, [(n, texts[n]) for n in set(keep_ids)])


@pytest.mark.parametrize(
    ("keep", "keeper"), [("smallest", (1, "de")), ("largest", (2, "fr"))]
)
def test_keeps_one_row_per_group_with_ties_duplicate_rows_and_null_ids(
    spark, keep, keeper
):
    rows = [
        (1, "a", "en"),
        (1, "a", "de"),
        (2, "a", "fr"),
        (None, "a"),
        (None, "b"),
    ] * 2
    docs = with_conflicting_columns(create_df(spark, rows))
    marked_rows = mark_exact_duplicates(docs, keep).collect()
    deduped_rows = drop_exact_duplicates(docs, keep).collect()
    canonical_rows = [
        (row.keep_id, row.lang, row.group_size) for row in marked_rows if row.kept
    ]
    assert_rows_equal(canonical_rows, [(*keeper, 8), (None, None, 2)])
    assert len(marked_rows) == 10
    assert_extra_columns_preserved(marked_rows, but=RESULT_COLUMNS)
    assert_rows_equal(
        [(row.doc_id, row.lang) for row in deduped_rows], [keeper, (None, None)]
    )
    assert_extra_columns_preserved(deduped_rows, but=[])


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(create_df(spark, [])).collect() == []
    assert drop_exact_duplicates(create_df(spark, [])).collect() == []
