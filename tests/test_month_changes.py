"""Test the revenue bridge and drift metrics on synthetic order lines with hand-computed results."""

from datetime import date, datetime

import pytest

from tests.comparing import assert_rows_equal
from tillhouse.functions.times import PURCHASED_AT
from tillhouse.quality.drift import drift_by_month
from tillhouse.reports.bridge import compute_revenue_bridge


def lines(spark, rows):
    dated_rows = [(datetime(2023, month, 1), "s", *rest) for month, *rest in rows]
    columns_ddl = (
        "seller_id string, category string, product_id string, price_cents bigint"
    )
    return spark.createDataFrame(
        dated_rows, f"{PURCHASED_AT} timestamp_ntz, {columns_ddl}"
    )


def test_revenue_bridge_rounds_half_away_from_zero_and_includes_month_without_sales(
    spark,
):
    january = [
        (1, "toys", "ball", 100),
        (1, "toys", "ball", 101),
        (1, "toys", "kite", 50),
    ]
    february = [
        (2, "toys", "ball", 120),
        (2, "toys", "doll", 70),
        (2, "toys", "kite", None),
    ]
    later_months = [(4, "tools", "saw", 0), (6, "tools", "saw", None)]
    expected = [
        ("toys", date(2023, 1, 1), 0, 251, 0, 0, 0, 251),
        ("toys", date(2023, 2, 1), 251, 70, 50, -101, 20, 190),
        ("toys", date(2023, 3, 1), 190, 0, 190, 0, 0, 0),
        ("tools", date(2023, 4, 1), 0, 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(
        compute_revenue_bridge(lines(spark, january + february + later_months)),
        expected,
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_drift_includes_baseline_only_values(spark, as_if_large, copies):
    baseline = [(6, label, "p", price) for label, price in zip("aabc", (1, 2, 3, 10))]
    later_months = [
        (7, "a", "p", 10),
        (7, "d", "p", 10),
        (7, None, "p", None),
        (8, None, "p", None),
    ]
    sales_df = lines(spark, (baseline + later_months) * copies)
    drift_df = drift_by_month(
        sales_df, "2023-07-01", {"price": "price_cents"}, {"mix": "category"}
    )
    expected = [
        (2023, 7, "price", copies, 2 * copies, 4 * copies, 0.75),
        (2023, 7, "mix", copies, 2 * copies, 4 * copies, 0.5),
        (2023, 8, "price", copies, 0, 4 * copies, None),
        (2023, 8, "mix", copies, 0, 4 * copies, None),
    ]
    assert_rows_equal(drift_df, expected)


def test_drift_is_null_without_baseline(spark):
    sales_df = lines(spark, [(12, "a", "p", 1)])
    drift_df = drift_by_month(
        sales_df, "2023-07-01", {"price": "price_cents"}, {"mix": "category"}
    )
    assert_rows_equal(
        drift_df, [(2023, 12, measure, 0, 1, 0, None) for measure in ("price", "mix")]
    )
