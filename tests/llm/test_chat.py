"""Tests for reply tree formatting. All chat turns here are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit, repeat, spark_partition_id

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import create_df, get_executed_plan, with_conflicting_columns
from tillhouse.llm.chat import (
    format_reply_trees,
    extract_loss_texts,
    parse_turns,
    turns_to_messages,
)
from tillhouse.llm.jobs import chat_round_trip
from tillhouse.sources.raw import read_table
from tillhouse.statements import get_statement

MESSAGE_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def test_report_matches_sql_without_python_udfs(spark, small):
    report_df = chat_round_trip(read_table(spark, small, "conversations"))
    assert_matches_sql(report_df, small, get_statement("chat_round_trip"))
    assert "Python" not in get_executed_plan(
        report_df
    ) and "Arrow" not in get_executed_plan(report_df)


def test_formats_best_branch_with_chat_template_and_loss_mask(spark):
    rows = [(1, 1, None, "user", "hi 😀")]
    rows += [(1, 2, 1, "assistant", "no", 1), (1, 3, 1, "assistant", "<|", 2)]
    formatted = (
        "<|im_start|>user\nhi 😀<|im_end|>\n<|im_start|>assistant\n<\\|<|im_end|>\n"
    )
    [row] = format_reply_trees(create_df(spark, rows, MESSAGE_SCHEMA)).collect()
    assert row == (1, 1, 3, 2.0, formatted, [(formatted.index("<\\|"), 3)])


@pytest.mark.parametrize("branches", [2, None])
def test_ranked_paths_match_reference_tree_traversal(spark, as_if_large, branches):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in (None, 1, 2):
        paths, scores = {-1: []}, {}
        for n in range(40):
            parent, scores[n] = rng.randint(max(n - 3, -1), n - 1), float(
                rng.randint(0, 1)
            )
            paths[n] = [*paths[parent], n]
            rows.append((conv_id, n, parent, "user", str(n), scores[n]))
        mean_scores = {
            n: sum(map(scores.get, paths[n])) / len(paths[n]) for n in scores
        }
        leaves = scores.keys() - {n for path in paths.values() for n in path[:-1]}
        ranked = sorted((-mean_scores[n], -len(paths[n]), n) for n in leaves)[:branches]
        for branch, (*_, leaf) in enumerate(ranked, 1):
            expected.append(
                (conv_id, branch, mean_scores[leaf], list(map(str, paths[leaf])))
            )
    cycles = [
        (1, 50, 51),
        (1, 51, 52),
        (1, 52, 50),
        (1, 53, 52),
        (3, 1, 1),
        (1, None, 5),
    ]
    messages_df = with_conflicting_columns(
        create_df(spark, rows + rows[:5] + cycles, MESSAGE_SCHEMA)
    )
    result_df = format_reply_trees(messages_df, branches).withColumn(
        "turns", parse_turns("formatted")
    )
    assert_rows_equal(
        result_df.select("conv_id", "branch", "score", "turns.text"), expected
    )


def test_arbitrary_turns_round_trip_and_loss_covers_only_assistant_text(spark):
    rng = random.Random(2)
    fragments = [
        *"<|\\>\n\r $1😀\ufeff",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "<|n|>",
        "<\\|",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    numbered = [
        (
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(300)
    ]
    numbered += [(None, None), ("assistant", "long " * 300_000)]
    rows = [(1, 2 * turn, *pair) for turn, pair in enumerate(numbered)]
    unnumbered = [("user", "a"), ("user", "a"), ("user", "b")]
    turns_df = with_conflicting_columns(
        create_df(spark, [(1, None, *p) for p in unnumbered] + rows, TURN_SCHEMA)
    )
    formatted_df = format_reply_trees(turns_to_messages(turns_df))
    parsed_columns = parse_turns("formatted"), extract_loss_texts(
        "formatted", "loss_spans"
    )
    [(parsed_turns, loss_texts)] = formatted_df.select(*parsed_columns).collect()
    assert parsed_turns == [
        (role or "", text or "") for role, text in numbered + unnumbered
    ]
    assert loss_texts == [text for role, text in numbered if role == "assistant"]


def test_long_conversation_numbering_is_distributed_across_partitions(
    spark, as_if_large
):
    turns_df = spark.range(6000).selectExpr(
        "1L conv_id", "-id turn", "'user' role", "string(id) text"
    )
    rows = (
        turns_to_messages(turns_df).withColumn("task", spark_partition_id()).collect()
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3
    links = sorted((int(row.text), row.message_id, row.parent_id) for row in rows)
    assert links == [(n, 5999 - n, 5998 - n) for n in range(6000)]


def test_extract_loss_texts_handles_many_spans(spark):
    turn = "<|im_start|>assistant\n\ufeff😀<|im_end|>\n"
    count = 200_000
    span = f"struct(n * {len(turn)} + {turn.index(chr(0xFEFF))} AS start, 2 AS length)"
    spans = expr(f"transform(sequence(id, {count - 1}), n -> {span})")
    texts = extract_loss_texts(repeat(lit(turn), expr(f"int(id + {count})")), spans)
    assert spark.range(1).select(texts).first()[0] == ["\ufeff😀"] * count


def test_message_id_deduplication_is_order_independent(spark):
    rows = [(1, 1, None, "user", "hi")] + [
        (1, 2, 1, "assistant", "a" * n) for n in (1, 2, 2, 3)
    ]
    [result], [reversed_result] = (
        format_reply_trees(create_df(spark, input_rows, MESSAGE_SCHEMA)).collect()
        for input_rows in (rows, rows[::-1])
    )
    [(start, length)] = result.loss_spans
    assert (
        result == reversed_result
        and result.formatted[start:] == "a" * length + "<|im_end|>\n"
    )


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(create_df(spark, [], TURN_SCHEMA)).collect() == []
