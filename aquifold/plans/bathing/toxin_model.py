"""Logistic regression model of toxin presence, used to prioritize samples for expensive toxin tests."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.functions.numbers import parse_number
from aquifold.operators.ranking import running_total
from aquifold.plans.bathing.samples import MEASURED_SERIES, TOXINS, toxin_detected
from aquifold.workspace import checkpoint

CELL_MEASURES = tuple(name for name in MEASURED_SERIES if name not in TOXINS)

_REGULARISATION = 0.01


def _build_features() -> Column:
    """Build the feature array: log1p and a missing indicator per cell measure, then cyclically encoded day of year."""
    features = []
    for name in CELL_MEASURES:
        is_censored = F.regexp_like(name, F.lit(r"(?i)^ *(<|n\.d\.)"))
        value = F.when(is_censored, 0.0).otherwise(
            parse_number(name, grouped=True, decimal_comma=True)
        )
        features += [
            F.log1p(F.greatest(value, F.lit(0.0))),
            value.isNull().cast("double"),
        ]
    angle = "2 * pi() * dayofyear(plv_date) / 365.25D"
    return F.array(*features, F.expr(f"sin({angle})"), F.expr(f"cos({angle})"))


def _fit_model(train_df: DataFrame) -> Column:
    """Fit the model and return its probability expression, or a Laplace-smoothed rate if a class is missing."""
    sample_count, positive_count = train_df.selectExpr(
        "count(*)", "count_if(detected)"
    ).first()
    if positive_count in (0, sample_count):
        return F.lit((positive_count + 1) / (sample_count + 2))
    feature_vector = array_to_vector(F.col("features"))
    labeled_df = train_df.select(
        feature_vector.alias("features"), F.expr("double(detected) AS label")
    )
    model = LogisticRegression(regParam=_REGULARISATION).fit(labeled_df)
    weights = model.coefficients.toArray().tolist()
    terms = " + ".join(
        f"features[{index}] * {weight!r}D" for index, weight in enumerate(weights)
    )
    return F.expr(f"1 / (1 + exp(-({terms} + {model.intercept!r}D)))")


def predict_toxins(samples: DataFrame, held_out_year: int) -> DataFrame:
    """Train on toxin-tested samples before ``held_out_year`` and predict a ``probability`` for those from then on."""
    tested_samples = samples.where(
        f"plv_date IS NOT NULL AND coalesce({', '.join(TOXINS)}) IS NOT NULL"
    ).distinct()
    id_columns = ("site_code", "plv_date", "plv_code")
    detected = F.coalesce(toxin_detected(), F.lit(False))
    examples = checkpoint(
        tested_samples.select(
            *id_columns, detected.alias("detected"), _build_features().alias("features")
        )
    )
    is_held_out = F.year("plv_date") >= held_out_year
    return examples.where(is_held_out).select(
        *id_columns,
        "detected",
        _fit_model(examples.where(~is_held_out)).alias("probability"),
    )


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Return the exact ROC AUC as one row: the probability that a positive outranks a negative, ties counting half."""
    counts_by_score = predictions.groupBy("probability").agg(
        F.expr("count_if(detected) AS positives"),
        F.expr("count_if(NOT detected) AS negatives"),
    )
    u_statistic = "sum(positives * (running_total - negatives / 2))"
    return running_total(counts_by_score, [], "probability", "negatives").selectExpr(
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
        f"try_divide({u_statistic}, sum(double(positives)) * sum(negatives)) AS area_under_roc",
    )
