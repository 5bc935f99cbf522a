"""Test report boundary conditions on small synthetic inputs with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tests import made_up
from tests.comparing import assert_rows_equal
from tillhouse.jobs import get_all_jobs


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        return get_all_jobs()[name](spark, made_up.write_tables(tmp_path, **tables))

    return run_job


def make_timestamp(day, seconds=0):
    return datetime(2023, 1, 1) + timedelta(days=day - 1, seconds=seconds)


def at(day, seconds=0):
    """Return a timestamp string for the given day, where day 1 is 2023-01-01."""
    return str(make_timestamp(day, seconds))


def order(
    order_id,
    purchased_at,
    delivered_at=None,
    estimated_delivery=None,
    handed=None,
    status=None,
    customer="c",
):
    return (
        order_id,
        customer,
        status,
        purchased_at,
        None,
        handed,
        delivered_at,
        estimated_delivery,
    )


def make_order_line(
    order_id, seller="s", price="1", product="p", deadline=None, freight=None
):
    return order_id, 1, product, seller, deadline, price, freight


def make_monthly_price_tables(**prices_by_seller):
    """Build order and order item tables from each seller's consecutive monthly prices."""
    sales = [
        (s, m, price)
        for s, prices in prices_by_seller.items()
        for m, price in enumerate(prices, 1)
    ]
    return {
        "raw_orders": [order(str(m), f"2023-{m:02}-15 10:00:00") for m in range(1, 13)],
        "raw_order_items": [
            make_order_line(str(m), s, str(price)) for s, m, price in sales if price
        ],
    }


def test_price_index_captures_change_across_sales_gap(run):
    index = run(
        "category_price_index", **make_monthly_price_tables(s=[10, 10, None, 20, 20])
    )
    months = [(1, 0, 100.0), (2, 1, 100.0), (4, 1, 200.0), (5, 1, 200.0)]
    assert_rows_equal(
        index,
        [("unknown", date(2023, m, 1), n, 0, False, value) for m, n, value in months],
    )


def test_price_index_does_not_double_count_change_across_offers(run):
    index = run(
        "category_price_index",
        **make_monthly_price_tables(a=[10, 20, 20], b=[10, None, 20]),
    )
    assert_rows_equal(
        index.select("matched_offers", "price_index"),
        [(0, 100.0), (1, 200.0), (2, 200.0)],
    )


def test_price_index_includes_steep_rises_and_flags_decimal_errors_and_chain_breaks(
    run,
):
    prices = make_monthly_price_tables(a=[10, 110, 11_000], b=[None, None, None, 5, 10])
    index = run("category_price_index", **prices).drop("category", "sales_month")
    chained = [(0, 0, False, 100.0), (1, 0, False, 1100.0), (1, 0, False, 2200.0)]
    assert_rows_equal(index, [*chained, (0, 1, True, 1100.0), (0, 0, True, 1100.0)])


def test_seller_turnover_includes_month_when_all_sellers_churn(run):
    turnover = run("seller_turnover", **make_monthly_price_tables(s=[1, 1, None, 1]))
    monthly_counts = [
        (1, 1, 0, 0, 0),
        (1, 0, 1, 0, 0),
        (0, 0, 0, 0, 1),
        (1, 0, 0, 1, 0),
    ]
    assert_rows_equal(
        turnover,
        [(date(2023, month, 1), *row) for month, row in enumerate(monthly_counts, 1)],
    )


def test_price_checks_flag_outliers_including_extreme_values(run):
    raw_prices = ["1000", "1e17", "9" * 23, "30.01", "30", "10", "n/a"]
    submissions = [
        {
            "submission_id": n,
            "submitted_at": make_timestamp(40),
            "product_id": "p",
            "price": price,
        }
        for n, price in enumerate(raw_prices)
    ]
    flagged = run(
        "entered_price_checks",
        submissions=submissions,
        **make_monthly_price_tables(s=[10]),
    )
    assert_rows_equal(
        flagged,
        [(n, "p", float(raw_prices[n]), date(2023, 1, 15), 1000) for n in range(4)],
    )


def test_delivery_curve_censors_open_orders_at_their_age(run):
    orders = [
        *(order("fast", at(1), at(3)), order("slow", at(1), at(9))),
        *(
            order("open for 5 days", at(15)),
            order("open for 19", at(1)),
            order("new", at(20)),
        ),
        order("off", at(1), status="canceled"),
    ]
    curve = run(
        "delivery_curves", raw_orders=orders, raw_customers=[("c", "u", 1, "x", "aa")]
    )
    assert_rows_equal(curve, [("AA", 2, 4, 1, 0.25), ("AA", 8, 2, 1, 0.625)])


def test_rfm_assigns_equal_scores_to_tied_customers(run):
    purchase_days = {"a1": 1, "a2": 10, "b": 10, "c": 7, "d": 2, "e": 2}
    scores = run(
        "customer_rfm",
        raw_customers=[(customer, customer[0]) for customer in purchase_days],
        raw_orders=[
            order(name, at(day), customer=name) for name, day in purchase_days.items()
        ],
        raw_payments=[
            (o, 1, "card", 1, v)
            for o, v in zip(purchase_days, ["1", "2", "3", "9", "n/a"])
        ],
    )
    expected = [
        ("a", 0, 2, 300, 4, 5, 3),
        ("b", 0, 1, 300, 4, 1, 3),
        ("c", 3, 1, 900, 3, 1, 5),
    ]
    assert_rows_equal(
        scores, [*expected, ("d", 8, 1, 0, 1, 1, 1), ("e", 8, 1, 0, 1, 1, 1)]
    )


def test_trailing_90_day_window_includes_start_and_excludes_purchase_time(run):
    orders = [
        order("sale", at(100)),
        order("too old", None, at(10, -1), at(1)),
        order("late", None, at(10), at(1)),
        order("just in time", None, at(100, -1), at(100, -1)),
        order("too new", None, at(100), at(1)),
        order("no promise", None, at(50)),
    ]
    lines = [make_order_line(order_id) for order_id, *_ in orders] * 2
    rates = run("seller_trailing_late_rate", raw_orders=orders, raw_order_items=lines)
    assert_rows_equal(rates, [("sale", "s", 2, 1, 0.5)])


def test_tied_sellers_share_a_rank_and_each_order_counts_once(run):
    scorecards = run(
        "seller_scorecard",
        raw_orders=[
            order("x", at(1), at(9, 1), at(9), handed=at(3)),
            order("y", at(1), at(9), at(9), handed=at(3)),
        ],
        raw_order_items=[
            *(
                make_order_line("x", "a", deadline=at(3, -1)),
                make_order_line("x", "a", deadline=at(8)),
            ),
            *(
                make_order_line("y", "a", deadline=at(3)),
                make_order_line("y", "b", "3"),
                make_order_line("lost", "c", None),
            ),
        ],
        raw_reviews=[("r1", "x", "2"), ("r2", "x", "4"), ("r3", "y", "10")],
    )
    tied = [("a", 3, 2, 300, 1, 1, 0.5, 4.0), ("b", 1, 1, 300, 1, 0, 0.0, None)]
    assert_rows_equal(scorecards, [*tied, ("c", 1, 1, 0, 3, 0, None, None)])


def test_backlog_excludes_delivery_day_and_marks_overdue_after_estimated_date(run):
    orders = [
        *(order("late", at(1), at(4, 5), at(2)), order("same day", at(2), at(2, 9))),
        *(order("open", at(5)), order("off", at(9), status="unavailable")),
    ]
    backlog = run("open_order_backlog", raw_orders=orders, raw_customers=[("c",)])
    overdue_by_day = {1: 0, 2: 0, 3: 1, 5: 0}
    assert_rows_equal(
        backlog,
        [
            ("unknown", date(2023, 1, day), 1, overdue)
            for day, overdue in overdue_by_day.items()
        ],
    )


def test_sales_cube_counts_distinct_orders_per_grouping_set(run):
    cube = run(
        "sales_cube",
        raw_orders=[order("o", at(1))],
        raw_order_items=[
            make_order_line("o", "a", "1", freight="0.5"),
            make_order_line("o", "b", "2"),
        ],
        raw_products=[("p", "livros")],
        raw_category_translation=[("livros", "books")],
        raw_sellers=[("a", 1, "x", "AA")],
    )
    states = [
        (0, "AA", 1, 1, 100, 50),
        (0, "unknown", 1, 1, 200, 0),
        (1, "all", 2, 1, 300, 50),
    ]
    groupings = [
        (0, "2023", "books"),
        (2, "2023", "all"),
        (4, "all", "books"),
        (6, "all", "all"),
    ]
    assert_rows_equal(
        cube,
        [
            (base_id + state_bit, *labels, *rest)
            for base_id, *labels in groupings
            for state_bit, *rest in states
        ],
    )


def test_recurring_status_starts_new_history_period(run):
    statuses = {2: "shipped", 3: "canceled", 4: "shipped", 5: None, 6: None}
    history = run(
        "order_status_history",
        raw_orders=[order("o", at(1), status="shipped")],
        raw_order_updates=[
            (*order("o", at(1), status=s), make_timestamp(d))
            for d, s in statuses.items()
        ],
    )
    boundaries = [None, make_timestamp(3), make_timestamp(4), make_timestamp(5), None]
    periods = enumerate(["shipped", "canceled", "shipped", None], 1)
    assert_rows_equal(
        history,
        [("o", n, s, boundaries[n - 1], boundaries[n], n == 4) for n, s in periods],
    )


def test_flags_duplicate_submission_within_ten_minutes_of_previous(run):
    events = [
        (0, "a", None),
        (600, "a", ""),
        (1200, "a", None),
        (1801, "a", None),
        (1801, "a", None),
    ]
    submissions = [
        {
            "submission_id": n,
            "submitted_at": make_timestamp(1, second),
            "seller_id": seller_id,
            "price": price,
        }
        for n, (second, seller_id, price) in enumerate([*events, (1, "A", None)])
    ]
    assert_rows_equal(
        run("duplicate_submissions", submissions=submissions),
        [(1, 0, 1), (2, 0, 2), (4, 3, 1)],
    )
