"""Tests for finance reports, using synthetic orders whose results can be verified by hand."""

from datetime import date, datetime

from tests import made_up
from tests.comparing import assert_rows_equal
from tillhouse.reports import finance

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))


def order(order_id, month, status="delivered"):
    return order_id, "c", status, f"{month:%Y-%m}-28 10:00:00"


def update(*fields):
    return *order(*fields), None, None, None, None, datetime(2024, 1, 1)


def make_order_line(order_id, seller_id, price):
    return order_id, 1, "p", seller_id, None, price, "0"


def make_payment(order_id, amount, instalments=1):
    return order_id, 1, "card", instalments, amount


def test_payment_allocation_preserves_totals_to_the_cent(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        raw_order_items=[
            *(make_order_line("thirds", seller_id, "5") for seller_id in "abc"),
            *(
                make_order_line("credit", "a", "-2"),
                make_order_line("credit", "b", "9"),
            ),
            *(
                make_order_line("unpriced", "a", "n/a"),
                make_order_line("unpriced", "b", "0"),
            ),
            make_order_line("unpaid", "a", "4"),
        ],
        raw_payments=[
            *(make_payment("thirds", "10"), make_payment("credit", "7")),
            *(make_payment("unpriced", "0.03"), make_payment("no lines", "6")),
        ],
    )
    expected = [
        *(
            ("thirds", "a", 500, 333),
            ("thirds", "b", 500, 333),
            ("thirds", "c", 500, 334),
        ),
        *(("credit", "a", -200, 0), ("credit", "b", 900, 700)),
        *(("unpriced", "a", 0, 1), ("unpriced", "b", 0, 2)),
        ("unpaid", "a", 400, 0),
        ("no lines", None, 0, 600),
    ]
    assert_rows_equal(finance.payment_allocation(spark, data_dir), expected)


def test_instalments_are_due_monthly_with_remainder_in_first(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        raw_orders=[
            order("plan", JANUARY),
            order("typo", MARCH),
            order("off", MARCH, "canceled"),
        ],
        raw_payments=[
            make_payment("plan", "1", 3),
            make_payment("typo", "5", 10**9),
            make_payment("off", "9"),
        ],
    )
    expected = [(JANUARY, 1, 34, 0), (FEBRUARY, 1, 33, 33), (MARCH, 1, 33, 33)]
    assert_rows_equal(
        finance.instalment_cash_flow(spark, data_dir),
        [*expected, (None, 10**9, 500, 0)],
    )


def test_121_month_instalment_plan_is_not_truncated(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        raw_orders=[order("long", JANUARY)],
        raw_payments=[make_payment("long", "1210", 121)],
    )
    later_instalments = [
        (date(2023 + n // 12, n % 12 + 1, 1), 1, 1000, 1000) for n in range(1, 121)
    ]
    assert_rows_equal(
        finance.instalment_cash_flow(spark, data_dir),
        [(JANUARY, 1, 1000, 0), *later_instalments],
    )


def test_sales_restatements_are_classified_by_cause(spark, tmp_path):
    prices = {"same": "1", "moves": "2", "ends": "3", "returns": "4", "new": "5"}
    data_dir = made_up.write_tables(
        tmp_path,
        raw_order_items=[
            make_order_line(order_id, "s", price) for order_id, price in prices.items()
        ],
        raw_orders=[
            *(order(order_id, JANUARY) for order_id in ("same", "moves", "ends")),
            order("returns", JANUARY, "unavailable"),
        ],
        raw_order_updates=[
            *(
                update("same", JANUARY, None),
                update("moves", FEBRUARY),
                update("new", MARCH),
            ),
            *(update("ends", JANUARY, "canceled"), update("returns", JANUARY)),
        ],
    )
    expected = [
        (JANUARY, "redated", 0, 1, -200),
        (FEBRUARY, "redated", 1, 0, 200),
        (JANUARY, "called_off", 0, 1, -300),
        (JANUARY, "reinstated", 1, 0, 400),
        (MARCH, "new_order", 1, 0, 500),
    ]
    assert_rows_equal(finance.sales_restatements(spark, data_dir), expected)
