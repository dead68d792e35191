"""The Mann-Kendall test for a monotonic trend (Kendall, *Rank Correlation Methods*, 1975)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.numbers import two_sided_normal_tail

# Published values of the verdict column.
RISING = "+"
FALLING = "-"
NOT_SIGNIFICANT = "NS"
TOO_SHORT = "Pas assez de données"

# For each value, count the earlier values that are lower and those that are equal.
_PAIRWISE_COUNTS_SQL = """
    transform(series, (v, i) -> named_struct(
        'lower', size(filter(slice(series, 1, i), earlier -> earlier < v)),
        'equal', size(filter(slice(series, 1, i), earlier -> earlier = v))))
"""


def compute_kendall_trend(
    df: DataFrame,
    keys: Sequence[str],
    year_col: str,
    value_col: str,
    min_years: int = 5,
    alpha: float = 0.05,
) -> DataFrame:
    """Return the number of ``years``, Kendall's ``tau`` (tau-b), the two-sided ``p_value`` and a ``verdict`` per key.

    ``df`` must have one value per key and year, so each series fits in a short array in a single row. The
    p-value uses the normal approximation with continuity and tie corrections. A series shorter than
    ``min_years`` gets tau 0 and a null p-value; for a constant series, both are null.
    """
    pairwise_counts = (
        df.where(f"{year_col} IS NOT NULL AND {value_col} IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({year_col}, {value_col} AS value))).value AS series"
            )
        )
        .selectExpr(
            *keys,
            "size(series) AS years",
            f"IF(size(series) >= {min_years}, {_PAIRWISE_COUNTS_SQL}, NULL) AS earlier",
        )
    )
    # A value tied with t earlier values increases its group's tie term, t(t-1)(2t+5), by 6t(t+2).
    scores = pairwise_counts.selectExpr(
        *keys,
        "years",
        "years * (years - 1D) / 2 AS pairs",
        "aggregate(earlier.lower, 0D, (total, n) -> total + n) AS rising",
        "aggregate(earlier.equal, 0D, (total, t) -> total + t) AS tied",
        "aggregate(earlier.equal, 0D, (total, t) -> total + 6D * t * (t + 2)) AS tie_term",
    ).selectExpr(
        "*",
        "2 * rising + tied - pairs AS score",
        "(2 * pairs * (2 * years + 5) - tie_term) / 18 AS variance",
    )
    test_stats = scores.selectExpr(
        *keys,
        "years",
        f"IF(years < {min_years}, 0D, try_divide(score, sqrt(pairs * (pairs - tied)))) AS tau",
        "try_divide(greatest(abs(score) - 1, 0), sqrt(variance)) AS z",
    ).withColumn("p_value", F.when(F.col("z").isNotNull(), two_sided_normal_tail("z")))
    verdict = (
        F.when(F.col("years") < min_years, TOO_SHORT)
        .when(
            F.col("p_value") <= alpha,
            F.when(F.col("tau") > 0, RISING).otherwise(FALLING),
        )
        .otherwise(NOT_SIGNIFICANT)
    )
    return test_stats.select(*keys, "years", "tau", "p_value", verdict.alias("verdict"))
