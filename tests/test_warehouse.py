"""Tests for the full warehouse build from CSV exports and for configurable cleaning rules."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests import made_up
from tests.comparing import assert_rows_equal
from tillhouse.plans import staging, warehouse
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.staging import CleaningRules
from tillhouse.plans.tables import fact_order_items, fact_orders, fact_orders_all_ids
from tillhouse.plans.warehouse import build_warehouse
from tillhouse.reports.sales import monthly_sales
from tillhouse.sources.csv_files import read_csv, write_csv


@pytest.fixture
def exports(tiny, tmp_path):
    return made_up.write_exports(tmp_path / "exports", made_up.read_tables(tiny))


def test_stored_orders_are_not_reshuffled_for_summary_joins(
    spark, exports, tmp_path, as_if_large, monkeypatch, capsys
):
    def explain_and_write(df, path, layout):
        if path.endswith("fact_orders"):
            df.explain()
        return replace_table(df, path, layout)

    replace_table = warehouse.replace_table
    monkeypatch.setattr(warehouse, "replace_table", explain_and_write)
    build_warehouse(spark, exports, str(tmp_path / "out"))
    assert capsys.readouterr().out.count("Exchange") == 2
    assert all(".zstd." in file.name for file in (tmp_path / "out").rglob("*.parquet"))


def test_gzip_export_round_trips(spark, tmp_path):
    rows = [("a", 'two\r\nlines, "quoted"'), (" b ", None)]
    path = tmp_path / "export"
    write_csv(
        spark.createDataFrame(rows, "id string, text string"), str(path), gzip=True
    )
    assert {file.suffix for file in path.glob("part-*")} == {".gz"}
    assert_rows_equal(read_csv(spark, str(path)), rows)


def test_control_totals_count_nulls_and_sum_amounts(spark, tmp_path):
    tables = dict.fromkeys(made_up.TABLE_SCHEMAS, []) | {
        "raw_orders": [("paid", "c"), ("unpaid", "c")],
        "raw_customers": [("c", "person", 1, "town", None)],
        "raw_payments": [("paid", 1, "card", 1, "2.5"), ("paid", 2, "card", 1, "4")],
        "raw_order_items": [
            ("paid", 1, "p", "s", None, "1.5", freight) for freight in ("2", None)
        ],
    }
    tables = made_up.read_tables(made_up.write_tables(tmp_path / "raw", **tables))
    exports = made_up.write_exports(tmp_path / "exports", tables)
    expected = [
        # Nulls per row: status, five time fields, state, score, five measures; one row also has two payment nulls.
        ("fact_orders", 2, 2, 2 * 13 + 2, 6.5),
        # Nulls per row: deadline, four order, nine product, four seller fields; one row also has two null amounts.
        ("fact_order_items", 2, 1, 2 * 18 + 2, 3.5),
        ("dim_customers", 1, 1, 1, None),
        ("dim_products", 0, 0, 0, None),
        ("dim_sellers", 0, 0, 0, None),
    ]
    assert_rows_equal(build_warehouse(spark, exports, str(tmp_path / "out")), expected)


def test_build_writes_nothing_when_export_is_missing(spark, exports, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        build_warehouse(
            spark, exports, str(tmp_path / "out"), file_names={"raw_reviews": "no.csv"}
        )
    assert not (tmp_path / "out").exists()


def test_build_writes_nothing_when_required_column_is_missing(spark, exports, tmp_path):
    made_up.write_csv_file(Path(exports, "payments.csv"), ["order_id"], [("o1",)])
    with pytest.raises(Exception, match="payment_value"):
        build_warehouse(spark, exports, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_rerun_recovers_from_interrupted_build(spark, exports, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "out")
    expected = build_warehouse(spark, exports, output_dir).collect()
    replace_table = warehouse.replace_table

    def fail_after_partial_fact_write(df, path, layout):
        if "fact_" not in path:
            return replace_table(df, path, layout)
        replace_table(df.limit(3), path, layout)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "replace_table", fail_after_partial_fact_write)
        build_warehouse(spark, exports, output_dir)
    assert_rows_equal(build_warehouse(spark, exports, output_dir), expected)


def test_repeat_customer_order_is_dropped_unless_all_ids_are_kept(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        raw_customers=[("c1", "person"), ("c2", "person")],
        raw_orders=[("o1", None), ("o1", "c1"), ("o2", "c2"), ("o3", "nobody")],
        raw_order_items=[(order_id, 1, "p", "s") for order_id in ("o1", "o2", "o4")],
    )
    assert_rows_equal(
        fact_orders(spark, data_dir).select("order_id", "payment_types"), [("o1", "")]
    )
    assert_rows_equal(
        fact_orders_all_ids(spark, data_dir).select("order_id"), [("o1",), ("o2",)]
    )
    lines_df = fact_order_items(spark, data_dir).select("order_id", "customer_id")
    assert_rows_equal(lines_df, [("o1", "c1"), ("o2", "c2"), ("o4", None)])


def test_decimal_money_type_sums_exactly(spark):
    raw_df = made_up.create_raw_df(
        spark, "raw_order_items", [("o", 1, "p", "s", None, "58.90", "13.29")]
    )
    assert staging.stage_lines(raw_df).first().item_total == 72.19000244140625
    marketplace = Marketplace(
        {"raw_order_items": raw_df}.get, CleaningRules(money_type="decimal(18,2)")
    )
    assert_rows_equal(
        marketplace.sales.select("item_total", "price_cents"),
        [(Decimal("72.19"), 5890)],
    )


def test_strict_cleaning_reports_unparseable_value(spark):
    payments = [("o1", 1, "card", 1, None), ("o2", 1, "card", 1, "12,50")]
    raw_df = made_up.create_raw_df(spark, "raw_payments", payments)
    valid_df = raw_df.filter("order_id = 'o1'")
    assert (
        len(staging.stage_payments(valid_df, CleaningRules(strict=True)).collect()) == 1
    )
    with pytest.raises(Exception, match="Unreadable payment_value: 12,50"):
        staging.stage_payments(raw_df, CleaningRules(strict=True)).collect()


def test_typed_columns_and_unknown_columns_pass_through_cleaning(spark):
    orders_df = spark.sql("""SELECT 1 AS order_id, 2 AS customer_id, 'web' AS channel,
           TIMESTAMP_NTZ '2023-01-01 10:00:00.5' AS order_purchase_timestamp,
           DATE '2023-01-05' AS order_estimated_delivery_date,
           'soon' AS order_delivered_customer_date""")
    staged_values = list(map(str, staging.stage_orders(orders_df).first()))
    assert staged_values == [
        "1",
        "2",
        "web",
        "2023-01-01 10:00:00.500000",
        "2023-01-05 00:00:00",
        "None",
    ]
