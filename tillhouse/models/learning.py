"""Fit, save and apply Spark ML pipelines.

The models are linear. They train in a few passes at any scale and have a unique optimum, so results
do not depend on partitioning. Fitted models are stored as SQL expressions, which are human-readable
and need no feature vectors for scoring.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, lit, stddev_pop, struct

# A small ridge penalty keeps coefficients finite under collinearity or perfect separation.
REG_PARAM = 0.001
# Classifier convergence tolerance: training stops when the gradient is this small relative to loss.
TOLERANCE = 0.001


def add_z_scores(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add `columns`, standardised to mean 0 and variance 1. Constant columns become 0.

    Means and standard deviations are rounded to nine decimals, because further digits vary with
    summation order.
    """
    moments = (struct(avg(column), stddev_pop(column)) for column in columns.values())
    z_scores = {}
    for (name, column), stats in zip(columns.items(), df.agg(*moments).first()):
        mean, stddev = (round(moment or 0.0, 9) for moment in stats)
        z_scores[name] = (column - mean) / stddev if stddev else column * 0.0
    return df.withColumns(z_scores)


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit a logistic regression on `examples`. `features` and `label` are SQL expressions."""
    estimator = LogisticRegression(regParam=REG_PARAM, tol=TOLERANCE)
    return _fit_linear_model(
        examples, features, label, estimator, "1 / (1 + exp(-({})))"
    )


def fit_regressor(
    examples: DataFrame, features: Sequence[str], label: str
) -> PipelineModel:
    """Fit a least-squares regression on `examples`. `features` and `label` are SQL expressions."""
    estimator = LinearRegression(regParam=REG_PARAM, solver="normal")
    return _fit_linear_model(examples, features, label, estimator, "{}")


def predict(model: Transformer, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability or amount as `output_col`, clipping negative values to 0."""
    scored = model.transform(df)
    return scored.withColumn(output_col, greatest("prediction", lit(0.0))).drop(
        "prediction"
    )


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save and return the model, overwriting `path`. Reload it with `PipelineModel.load`."""
    model.write().overwrite().save(path)
    return model


def _fit_linear_model(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    estimator: Estimator,
    inverse_link: str,
) -> PipelineModel:
    """Fit on mean-imputed features. `inverse_link` is a SQL template around the weighted sum."""
    labelled = examples.withColumn("label", F.expr(f"double({label})")).filter(
        "label IS NOT NULL"
    )
    min_label, max_label, *means = labelled.selectExpr(
        "min(label)",
        "max(label)",
        *(f"nvl(avg(double({feature})), 0D)" for feature in features),
    ).first()
    if min_label == max_label:
        return _build_sql_model(f"{min_label or 0.0!r}D")
    imputed_exprs = [
        f"nvl(double({feature}), {mean!r}D)" for feature, mean in zip(features, means)
    ]
    feature_cols = [f"feature_{index}" for index in range(len(features))]
    train_df = labelled.selectExpr("label", *imputed_exprs).toDF("label", *feature_cols)
    model = estimator.fit(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
            train_df
        )
    )
    terms = (
        f"({weight!r}D) * {expr}"
        for weight, expr in zip(map(float, model.coefficients), imputed_exprs)
    )
    return _build_sql_model(
        inverse_link.format(" + ".join([f"{model.intercept!r}D", *terms]))
    )


def _build_sql_model(formula: str) -> PipelineModel:
    statement = f"SELECT *, {formula} AS prediction FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])
