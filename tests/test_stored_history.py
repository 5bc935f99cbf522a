"""Tests for recovery and idempotency of releases, surrogate key loads and erasure. All data is synthetic."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.comparing import assert_rows_equal
from tillhouse.plans.erasure import inactive_buyer_erasure
from tillhouse.plans.keyed_star import SurrogateKeyStarSchema
from tillhouse.plans.releases import Releases, count_row_changes, warehouse_release
from tillhouse.plans.star import line_fact
from tillhouse.sources import rewriting
from tillhouse.sources.journal import CommitLog


@contextmanager
def stopped_before_the_commit(monkeypatch):
    def fail_commit(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "add", fail_commit)
        yield


def sizes(tables):
    return {name: df.count() for name, df in tables.items()}


def test_commit_log_ignores_truncated_entry(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.add(step=1)
    (tmp_path / "_journal" / "2.json").write_text('{"ste')
    assert commit_log.entries() == [{"step": 1}]
    commit_log.add(step=2)
    assert commit_log.entries() == [{"step": 1}, {"step": 2}]


def test_publish_is_atomic_and_idempotent_and_supports_rollback(
    spark, tmp_path, monkeypatch
):
    releases = Releases(spark, str(tmp_path))
    with pytest.raises(LookupError):
        releases.read()
    releases.publish("monday", {"facts": spark.range(1), "members": spark.range(2)})
    with stopped_before_the_commit(monkeypatch):
        releases.publish("tuesday", {"facts": spark.range(9)}, base=1)
    assert sizes(releases.read()) == {"facts": 1, "members": 2}
    with pytest.raises(LookupError):
        releases.make_current(2)

    for _ in range(2):
        assert releases.publish("tuesday", {"facts": spark.range(3)}, base=1) == 2
    assert sizes(releases.read()) == {"facts": 3, "members": 2}

    files_before = set(tmp_path.rglob("*.parquet"))
    releases.make_current(1)
    assert sizes(releases.read()) == {"facts": 1, "members": 2}
    assert_rows_equal(
        releases.compare(1, 2), [("facts", "all", 1, 0, 2), ("members", "all", 2, 0, 0)]
    )
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_row_diff_counts_duplicates_with_null_and_nan_safe_equality(spark):
    schema = "purchase_year int, purchase_month int, price double, review_comment_title string"
    undated = (None, None, float("nan"))
    old_df = spark.createDataFrame(
        [(2023, 1, 1.0, "a")] * 3 + [(*undated, "a")], schema
    )
    new_df = spark.createDataFrame(
        [(2023, 1, 1.0, "b"), (2023, 1, 2.0, "a"), (*undated, "b")], schema
    )
    assert_rows_equal(
        count_row_changes(old_df, new_df), [("2023-01", 1, 2, 1), ("unknown", 1, 0, 0)]
    )


def test_row_diff_is_exact_without_shuffling_full_rows(spark, capsys):
    schema = "city string, state string, price double, tags array<string>"
    old_rows = [("a,1:b", "c", 1.0, []), (None, "x", 1.0, []), ("", "", 1.0, [])]
    new_rows = [("a", "b,1:c", 1.0, []), ("x", None, 1.0, []), ("", None, 1.0, [])]
    old_rows += [("", "", 2.0, ["a, b"]), ("z", "z", 0.0, None)]
    new_rows += [("", "", 2.0, ["a", "b"]), ("z", "z", -0.0, None)]
    changes_df = count_row_changes(
        spark.createDataFrame(old_rows, schema), spark.createDataFrame(new_rows, schema)
    )
    changes_df.explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert shuffles and not any("city" in line for line in shuffles)
    assert_rows_equal(changes_df, [("all", 1, 4, 4)])


def test_second_release_joins_only_lines_of_updated_orders(
    spark, tmp_path, monkeypatch
):
    def spy_line_fact(lines_df, *args):
        line_counts.append(lines_df.count())
        return line_fact(lines_df, *args)

    line_counts = []
    purchased_at = "2023-01-15 10:00:00"
    order_ids = [f"o{i}" for i in range(30)]
    data_dir = made_up.write_tables(
        tmp_path / "data",
        raw_customers=[("c", "person")],
        raw_orders=[(order_id, "c", "shipped", purchased_at) for order_id in order_ids],
        raw_order_items=[(order_id, 1, "p", "s") for order_id in order_ids],
        raw_order_updates=[
            ("o7", "c", "delivered", purchased_at, *[None] * 4, datetime(2024, 1, 1))
        ],
    )
    monkeypatch.setattr("tillhouse.plans.releases.line_fact", spy_line_fact)
    fact_changes = [
        (table, "2023-01", 29, 1, 1) for table in ("fact_orders", "fact_order_items")
    ]
    assert_rows_equal(
        warehouse_release(spark, data_dir),
        [*fact_changes, ("dim_customers", "all", 1, 0, 0)],
    )
    assert line_counts == [30, 1]


def test_surrogate_keys_are_stable_across_loads_failures_and_retries(
    spark, tmp_path, monkeypatch
):
    def create_lines_df(*product_ids):
        ids_df = spark.createDataFrame(
            [(product_id,) for product_id in product_ids], "product_id string"
        )
        key_exprs = ("'o' order_id", "'s' seller_id", "string(NULL) customer_id")
        return ids_df.selectExpr(
            "*", *key_exprs, "1d price", "2d freight_value", "3d item_total"
        )

    star = SurrogateKeyStarSchema(spark, str(tmp_path))
    with pytest.raises(ValueError, match="expects load 1"):
        star.load(2, create_lines_df("a"))
    star.load(
        1, create_lines_df("m", "m", "😀"), {"product": create_lines_df("\uffff", None)}
    )
    with stopped_before_the_commit(monkeypatch):
        star.load(2, create_lines_df("lost"))
    assert star.lines().count() == 3
    for _ in range(2):
        star.load(2, create_lines_df("a", "m"), {"product": create_lines_df("m")})

    members = [
        (0, None, 1, True),
        (1, "m", 1, False),
        (2, "\uffff", 1, False),
        (3, "😀", 1, True),
    ]
    assert_rows_equal(star.members("product"), [*members, (4, "a", 2, True)])
    assert_rows_equal(
        star.lines(), [("o", 1.0, 2.0, 3.0, key, 1, 0) for key in (1, 1, 3, 4, 1)]
    )


@pytest.fixture
def buyers(tmp_path):
    """Write two buyers with 2021 orders: Ann is inactive; Bo reorders at the cutoff via a linked account."""
    customers = [("a", "ann", 1, "Annton", "AA")] * 2 + [
        (None, "ann", 4, "Nowhere", "AA")
    ]
    customers += [("b1", "bo", 2, "Boville", "BB"), ("b2", "bo", None, "", "BB")]
    orders = [
        (f"o{customer_id}", customer_id, None, "2021-05-01 00:00:00")
        for customer_id in ("a", "b1")
    ]
    updates = [
        ("ob2", "b2", None, "2023-01-01 00:00:00", *[None] * 4, datetime(2024, 1, 2))
    ]
    reviews = [("r1", "oa", "5", "From Ann", ""), ("r2", "ob1", "1", None, "From Bo")]
    return made_up.write_tables(
        tmp_path / "data",
        raw_customers=customers,
        raw_orders=orders,
        raw_order_updates=updates,
        raw_reviews=reviews,
    )


def collect_cell_values(directory):
    tables = (
        pq.read_table(path).to_pydict() for path in Path(directory).rglob("*.parquet")
    )
    return {value for table in tables for column in table.values() for value in column}


def test_erasure_recovers_from_failure_after_table_truncation(
    spark, buyers, tmp_path, monkeypatch
):
    def truncate_and_fail(_, path):
        spark.range(0).write.parquet(path, mode="overwrite")
        raise InterruptedError

    output_dir = str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(rewriting, "finish_rewrite", truncate_and_fail)
        inactive_buyer_erasure(spark, buyers, output_dir)
    ann = ("a", datetime(2021, 5, 1), True, 6, 2, 1, 0)
    bo = ("b1", datetime(2023, 1, 1), False, 4, 2, 1, 4)
    for _ in range(2):
        assert_rows_equal(inactive_buyer_erasure(spark, buyers, output_dir), [ann, bo])
    assert {"Annton", "From Ann"} <= collect_cell_values(buyers) - collect_cell_values(
        output_dir
    )
    assert {"Nowhere", "Boville", "From Bo"} <= collect_cell_values(output_dir)

    inactive_buyer_erasure(spark, buyers, output_dir, cutoff="2024-01-01")
    assert not {"Boville", "From Bo"} & collect_cell_values(output_dir)
