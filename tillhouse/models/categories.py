"""Predict a product's category from its measures.

The model is Gaussian naive Bayes on log-transformed measures. It consists only of counts and sums,
so leave-one-out scoring just subtracts each product's own contribution. This prevents a
miscategorised product from biasing the prediction towards its current category.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    ln,
    pandas_udf,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.models.learning import add_z_scores
from tillhouse.plans.marketplace import Marketplace
from tillhouse.scratch import Relay, pin
from tillhouse.sources.schemas import PRODUCT_MEASURES

CATEGORY_COL = "product_category_name"

# Approximate number of categories sent to the tasks per pass. More categories need extra passes.
CATEGORIES_PER_PASS = 256
# Prior on each category's variance: a pseudo-count, and a variance relative to the overall one.
PRIOR_PRODUCTS = 5
PRIOR_VARIANCE = 0.25


def suggest_categories(
    catalogue: DataFrame, per_pass: int = CATEGORIES_PER_PASS
) -> DataFrame:
    """Return each product's current and most likely category.

    The suggestion is null only if no other product has a category.
    """
    # Non-positive measures have no logarithm, so they are treated as missing.
    products = add_z_scores(
        pin(catalogue), {name: ln(name) for name in PRODUCT_MEASURES}
    )
    agg_templates = {
        "known": "count({})",
        "total": "sum({})",
        "squares": "sum(pow({}, 2))",
    }
    measure_aggs = (
        array(*(zeroifnull(expr(sql.format(m))) for m in PRODUCT_MEASURES)).alias(name)
        for name, sql in agg_templates.items()
    )
    by_category = products.where(isnotnull(CATEGORY_COL)).groupBy(CATEGORY_COL)
    category_stats = pin(by_category.agg(count("*").alias("products"), *measure_aggs))
    num_passes = math.ceil(category_stats.count() / per_pass)
    checkpointer = Relay()
    scored = products.withColumn(
        "best", lit(None).cast("struct<fit: double, name: string>")
    )
    for pass_index in range(num_passes):
        batch = category_stats.where(
            pmod(xxhash64(CATEGORY_COL), num_passes) == pass_index
        ).collect()
        if batch:
            best = greatest("best", _most_likely_category(sorted(batch, reverse=True)))
            scored = scored.withColumn("best", best)
        if pass_index + 1 < num_passes:
            scored = checkpointer.pin(scored)
    return scored.select(
        "product_id", CATEGORY_COL, col("best.name").alias("suggested_category")
    )


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every product, to impute missing categories and detect wrong ones."""
    return suggest_categories(Marketplace.open(spark, data_dir).catalogue)


def _most_likely_category(category_stats: Sequence[Row]) -> Column:
    """Return the log-likelihood and name of each product's best match in `category_stats`."""
    names = pd.Index([row[CATEGORY_COL] for row in category_stats])
    product_counts, non_null_counts, sums, sums_of_squares = (
        np.array([row[name] for row in category_stats], dtype=float).T
        for name in ("products", "known", "total", "squares")
    )

    @pandas_udf("fit double, name string")
    def predict_category(batch: pd.DataFrame) -> pd.DataFrame:
        is_own_category = names.get_indexer(batch[CATEGORY_COL])[:, None] == np.arange(
            len(names)
        )
        with np.errstate(divide="ignore"):
            log_likelihood = np.log(product_counts - is_own_category)
        for index, measure in enumerate(PRODUCT_MEASURES):
            has_value = batch[[measure]].notna().to_numpy()
            value = np.nan_to_num(batch[[measure]].to_numpy(dtype=float))
            weight = (
                non_null_counts[index] - is_own_category * has_value + PRIOR_VARIANCE
            )
            mean = (sums[index] - is_own_category * value) / weight
            scatter = (
                sums_of_squares[index] - is_own_category * value**2 - weight * mean**2
            )
            variance = (scatter + PRIOR_PRODUCTS * PRIOR_VARIANCE) / (
                weight + PRIOR_PRODUCTS
            )
            variance *= 1 + 1 / weight
            log_likelihood -= (
                has_value * (np.log(variance) + (value - mean) ** 2 / variance) / 2
            )
        log_likelihood = log_likelihood.round(9)
        best_score = log_likelihood.max(axis=1)
        best_name = np.where(
            np.isfinite(best_score), names[log_likelihood.argmax(axis=1)], None
        )
        return pd.DataFrame({"fit": best_score, "name": best_name})

    return predict_category(struct(CATEGORY_COL, *PRODUCT_MEASURES))
