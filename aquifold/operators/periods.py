"""Filters relative to a table's latest period, which is computed by a scalar subquery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_latest_month(df: DataFrame, time_column: str) -> DataFrame:
    """Return the rows in the latest calendar month of ``time_column``, a timestamp or epoch milliseconds.

    The column is compared without a cast, so that predicate pushdown can skip older row groups.
    """
    if dict(df.dtypes)[time_column] == "bigint":
        month_start = F.unix_millis(
            F.date_trunc("month", F.timestamp_millis(F.max(time_column)))
        )
    else:
        month_start = F.date_trunc("month", F.max(time_column))
    return df.where(F.col(time_column) >= df.agg(month_start).scalar())


def in_trailing_months(df: DataFrame, time_column: str, months: int = 12) -> Column:
    """Return a predicate for rows within ``months`` calendar months of the table's latest time, inclusive.

    Returning a predicate rather than filtering lets one aggregation cover both recent rows and all rows.
    """
    return (
        F.col(time_column)
        >= df.agg(
            F.max(time_column) - F.make_ym_interval(months=F.lit(months))
        ).scalar()
    )


def filter_every_nth_period(
    df: DataFrame, period_column: str, step: int = 2
) -> DataFrame:
    """Return the rows of every ``step``-th numbered period, counting back from the latest."""
    selected_periods = df.agg(
        F.sequence(F.max(period_column), F.min(period_column), F.lit(-step))
    ).scalar()
    return df.where(F.array_contains(selected_periods, F.col(period_column)))
