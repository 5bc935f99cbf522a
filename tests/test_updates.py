"""Tests for merging updates into stored tables: partition moves, idempotency and key filtering."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from tests import made_up
from tests.comparing import assert_rows_equal
from tillhouse.operators.joins import lookup
from tillhouse.plans import updates
from tillhouse.sources.partitioned import PartitionedTable


def order(order_id, month, customer="c1"):
    return order_id, customer, "shipped", month and f"2023-{month:02}-15 10:00:00"


def update(*fields):
    return *order(*fields), None, None, None, None, datetime(2024, 1, 1)


@pytest.fixture
def moving_orders(tmp_path):
    """Write orders and updates that leave February unchanged, empty March and April, and fill a null date."""
    return made_up.write_tables(
        tmp_path / "data",
        raw_customers=[("c1", "person")],
        raw_payments=[("new", 1, "card", 2, "5.00")],
        raw_order_items=[
            (o, 1, "p", "s") for o in ("stays", "untouched", "moves", "moves", "new")
        ],
        raw_orders=[
            *(order("stays", 1), order("neighbour", 1), order("untouched", 2)),
            *(order("moves", 3), order("vanishes", 4), order("undated", None)),
        ],
        raw_order_updates=[
            *(update("stays", 1), update("moves", 5), update("vanishes", 4, "nobody")),
            *(update("undated", 1), update("new", 6)),
        ],
    )


def get_data_file_mtimes(table_dir):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(table_dir).glob("purchase_*/*/*.parquet")
    }


def test_lines_move_to_order_partition_and_second_refresh_is_noop(
    spark, moving_orders, tmp_path
):
    lines_df = updates.fact_order_items_incremental(spark, moving_orders, str(tmp_path))
    expected = [("stays", 1), ("untouched", 2), ("moves", 5), ("moves", 5), ("new", 6)]
    assert_rows_equal(lines_df.select("order_id", "purchase_month"), expected)
    mtimes_before = get_data_file_mtimes(tmp_path / "fact_order_items_by_month")
    updates.fact_order_items_incremental(spark, moving_orders, str(tmp_path))
    assert get_data_file_mtimes(tmp_path / "fact_order_items_by_month") == mtimes_before


def test_joins_only_lines_of_updated_orders(spark, moving_orders, monkeypatch):
    def spy_lookup(lines_df, *args):
        joined_order_ids.extend(line.order_id for line in lines_df.collect())
        return lookup(lines_df, *args)

    joined_order_ids = []
    monkeypatch.setattr(updates, "lookup", spy_lookup)
    updates.fact_order_items_incremental(spark, moving_orders)
    assert sorted(joined_order_ids) == ["moves", "moves", "new", "stays"]


def test_merge_is_exact_despite_key_filter_false_positives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.joins._FILTER_POWER", 1)
    df = spark.range(400).selectExpr(
        "nullif(id, 0) AS key", "id % 2 AS part", "'old' AS state"
    )
    table = PartitionedTable(spark, str(tmp_path), ["key"], ["part"])
    table.create(df)
    table.merge(df.filter("key IS NULL OR key < 50").replace("old", "new"))
    assert_rows_equal(
        table.read(),
        [(n or None, n % 2, "new" if n < 50 else "old") for n in range(400)],
    )
