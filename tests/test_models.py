"""Test models for holdout performance, data leakage and robustness to edge-case input."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests import made_up
from tests.comparing import query_duckdb, assert_rows_equal
from tillhouse.functions.times import ESTIMATED_DELIVERY, PURCHASED_AT
from tillhouse.geo.logistics import depot_placement
from tillhouse.jobs import get_jobs_by_subject
from tillhouse.models import (
    buyers,
    categories,
    delivery,
    demand,
    freight,
    learning,
    recommendations,
    reviews,
)
from tillhouse.plans.marketplace import Marketplace
from tillhouse.sources.parquet import replace_table

TEST_SPLIT_FILTER = "order_purchase_timestamp >= '2023-07-01'"
JOBS = {**get_jobs_by_subject("Models"), "depot_placement": depot_placement}


@pytest.fixture(params=["small", "medium"])
def generated(request):
    """Provide the small and medium datasets, since models must perform well at both sizes."""
    return request.getfixturevalue(request.param)


def roc_auc(pdf, label_col, score_col):
    labelled = pdf.dropna(subset=label_col)
    ranks = labelled[score_col].rank()
    positive = labelled[label_col].astype(bool)
    return (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()


def relative_error(pdf, actual_col, predicted_col, baseline):
    return (pdf[actual_col] - pdf[predicted_col]).abs().sum() / (
        pdf[actual_col] - baseline
    ).abs().sum()


def copy_tables_with_change(source_dir, target_dir, table, mutate_row):
    """Copy all tables to `target_dir`, applying `mutate_row` to each row of `table`."""
    tables = made_up.read_tables(source_dir)
    for row in tables[table]:
        mutate_row(row)
    return made_up.write_tables(target_dir, **tables)


def purchases(data_dir):
    """Return each customer's purchased products, split into before and on or after the cutoff."""
    sql = """SELECT purchase_date >= '2023-07-01', customer_unique_id, product_id
             FROM person_orders JOIN order_items_clean USING (order_id)"""
    periods = defaultdict(set), defaultdict(set)
    for is_holdout, customer, product in query_duckdb(
        data_dir, sql, uses="person_orders, order_items_clean"
    ):
        periods[is_holdout][customer].add(product)
    return periods


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []


@pytest.mark.parametrize("name", JOBS)
def test_edge_case_results_are_finite_and_independent_of_partitioning(
    spark, odd, request, name
):
    rows = JOBS[name](spark, odd).collect()
    request.getfixturevalue("as_if_large")
    rerun_df = JOBS[name](spark, odd)
    double_cols = [column for column, dtype in rerun_df.dtypes if dtype == "double"]
    assert rows
    assert all(math.isfinite(row[column]) for row in rows for column in double_cols)
    assert_rows_equal(rerun_df, rows, tolerance=1e-6)


@pytest.mark.parametrize(
    "name", ["late_delivery_risk", "freight_estimate", "review_text_sentiment"]
)
def test_predictions_default_to_zero_without_training_data(spark, tiny, name):
    assert {
        row[-1] for row in JOBS[name](spark, tiny, cutoff="2000-01-01").collect()
    } == {0.0}


def test_saved_delivery_model_scores_orders_without_outcome_data(spark, tiny, tmp_path):
    def mask_outcome(order):
        checkout_cols = ("order_id", "customer_id", PURCHASED_AT, ESTIMATED_DELIVERY)
        order.update({name: None for name in order if name not in checkout_cols})

    expected_df = delivery.late_delivery_risk(spark, tiny, str(tmp_path)).drop(
        "is_late_delivery"
    )
    checkout_dir = copy_tables_with_change(
        tiny, tmp_path / "data", "raw_orders", mask_outcome
    )
    model = delivery.DeliveryModel.load(spark, str(tmp_path / "late_delivery_model"))
    scored_df = model.predict(
        delivery.Checkouts.of(Marketplace.open(spark, checkout_dir)), "risk"
    )
    assert_rows_equal(
        scored_df.where(TEST_SPLIT_FILTER).select("order_id", "risk"),
        expected_df.collect(),
    )


def test_sentiment_model_detects_negative_reviews(spark, generated):
    sql = r"""SELECT review_id FROM raw_reviews
              WHERE review_id || order_id || review_comment_message IS NOT NULL
                  AND regexp_full_match(review_creation_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                  AND TRY_CAST(review_creation_date AS TIMESTAMP) IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY raw_reviews) = 1
                  AND review_creation_date >= '2023-07-01'"""
    predictions = reviews.review_text_sentiment(spark, generated).toPandas()
    assert_rows_equal(zip(predictions.review_id), query_duckdb(generated, sql))
    assert roc_auc(predictions, "is_negative", "negativity") > 0.8


def test_saved_sentiment_model_uses_full_message_and_ignores_case(spark, tmp_path):
    def create_tokenized_df(*scored_messages):
        created_at = "2023-01-01 00:00:00"
        rows = [
            (f"r{n}", "o", s, None, m, created_at)
            for n, (s, m) in enumerate(scored_messages)
        ]
        return reviews.tokenize_reviews(
            made_up.create_raw_df(spark, "raw_reviews", rows)
        )

    # These review messages are synthetic.
    model = reviews.fit_sentiment(
        create_tokenized_df(("1", "box mißt"), ("5", "box fine"), ("3", "fine mißt"))
    )
    saved_model = replace_table(model, str(tmp_path / "model"))
    long_message = "box " * 5000 + "mißt"
    test_df = create_tokenized_df(
        (None, long_message), (None, long_message.upper()), (None, "Fine")
    )
    scored_df = reviews.predict_sentiment(test_df, saved_model)
    lower, upper, fine = (
        row.negativity for row in scored_df.orderBy("review_id").collect()
    )
    assert lower == upper > 0.5 > fine


def test_saved_freight_model_reproduces_predictions(spark, tiny, tmp_path):
    expected_df = freight.freight_estimate(spark, tiny, str(tmp_path))
    model = PipelineModel.load(str(tmp_path / "freight_model"))
    features_df = freight.build_freight_features(Marketplace.open(spark, tiny)).where(
        TEST_SPLIT_FILTER
    )
    scored_df = learning.predict(model, features_df, "predicted_cents")
    assert_rows_equal(scored_df.select(expected_df.columns), expected_df.collect())


def test_category_suggestions_are_accurate_and_independent_of_batch_size(spark, small):
    rows = categories.product_category_fill(spark, small).collect()
    assert (
        np.mean([actual == suggested for _, actual, suggested in rows if actual]) > 0.75
    )
    catalogue = Marketplace.open(spark, small).catalogue
    assert_rows_equal(categories.suggest_categories(catalogue, per_pass=15), rows)


@pytest.mark.parametrize(
    ("own", "suggested"),
    [
        ([None, None], [None, None]),
        (["toys", None], [None, "toys"]),
        (["toys", "tools"], ["tools", "toys"]),
    ],
)
def test_category_suggestion_excludes_own_label(spark, own, suggested):
    products = [(f"p{n}", category, 10**n) for n, category in enumerate(own)]
    result_df = categories.suggest_categories(
        made_up.create_raw_df(spark, "raw_products", products)
    )
    assert_rows_equal(result_df, zip(["p0", "p1"], own, suggested))


def test_recommendations_match_brute_force_ranking(spark, as_if_large):
    rng = random.Random(6)
    products = [f"p{number}" for number in range(400)]
    baskets = [
        set(rng.choices(products[:90], k=rng.randint(1, 12))) for _ in range(300)
    ]
    baskets += [set(products[:70]), set(products[5:]), set(products), {"unshared"}]
    buyer_counts = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )

    def sort_key(basket, product):
        confidences = (
            pair_counts[item, product] / buyer_counts[item]
            for item in basket
            if pair_counts[item, product] > 1
        )
        confidence = max(confidences, default=0)
        return -confidence, 0 if confidence else -buyer_counts[product], product

    expected = []
    for customer, basket in enumerate(baskets):
        top_candidates = sorted(
            sort_key(basket, product) for product in buyer_counts.keys() - basket
        )[:10]
        expected += [
            (customer, rank, product)
            for rank, (*_, product) in enumerate(top_candidates, 1)
        ]
    purchase_rows = [
        (customer, product)
        for customer, basket in enumerate(baskets)
        for product in basket
    ]
    df = spark.createDataFrame(
        purchase_rows + purchase_rows[:50], ["customer_unique_id", "product_id"]
    )
    assert_rows_equal(recommendations.recommend(df), expected)


def test_pairs_and_candidates_use_numeric_ids(spark, monkeypatch):
    def spy_stack(dfs):
        seen_dtypes.update(dtype for df in dfs for _, dtype in df.dtypes)
        return stack(dfs)

    seen_dtypes, stack = set(), recommendations.stack
    monkeypatch.setattr(recommendations, "stack", spy_stack)
    purchase_rows = [("x", "c"), ("y", "b"), ("z", "a")]
    df = spark.createDataFrame(purchase_rows, ["customer_unique_id", "product_id"])
    assert_rows_equal(
        recommendations.recommend(df, 1), [("x", 1, "a"), ("y", 1, "a"), ("z", 1, "b")]
    )
    assert seen_dtypes == {"bigint", "double"}


def test_forecast_includes_sales_older_than_one_year(spark):
    weeks = [("steady", weeks_ago) for weeks_ago in range(1, 80)] + [("old", 70)]
    sales = [
        (name, date(2023, 9, 4) - timedelta(weeks=weeks_ago))
        for name, weeks_ago in weeks
    ]
    sales_df = spark.createDataFrame(sales, ["category", "order_purchase_timestamp"])
    forecast_df = demand.forecast_categories(sales_df, date(2023, 9, 4), weeks=1)
    share = 2 ** (-70 / 26) / sum(2 ** (-weeks_ago / 26) for _, weeks_ago in weeks)
    assert_rows_equal(
        forecast_df.select("category", "forecast_units"),
        [("old", share), ("steady", 1 - share)],
    )


def test_market_trend_is_robust_to_outlier():
    units = {week: 200 + 2 * week for week in range(-52, 0)} | {-40: 5000}
    assert demand.forecast_market(units, 3) == [200, 202, 204]


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (demand.category_demand_forecast, demand.FIRST_WEEK, "actual_units"),
        (buyers.repeat_purchase_propensity, buyers.PROPENSITY_CUTOFF, "bought_again"),
    ],
)
def test_future_orders_do_not_leak_into_predictions(
    spark, small, tmp_path, job, cutoff, outcome
):
    def invalidate_future_order(order):
        if (order["order_purchase_timestamp"] or "") >= cutoff:
            order["order_id"] = None

    pre_cutoff_dir = copy_tables_with_change(
        small, tmp_path, "raw_orders", invalidate_future_order
    )
    expected = job(spark, small).drop(outcome).collect()
    assert_rows_equal(
        job(spark, pre_cutoff_dir).drop(outcome), expected, tolerance=1e-6
    )


@pytest.mark.parametrize("tables", ["tiny", "small", "medium"])
def test_segments_explain_most_of_the_variance(spark, request, tables):
    segments = buyers.customer_segments(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    log_features = np.log1p(
        segments[["recency_days", "order_count", "paid_cents"]].clip(lower=0)
    )
    z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = z_scores - z_scores.groupby(segments.segment).transform("mean")
    assert set(segments.segment) <= set(range(1, 7))
    assert (residuals**2).to_numpy().mean() < 0.35
