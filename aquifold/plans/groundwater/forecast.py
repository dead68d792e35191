"""Monthly level forecasts based on per-station seasonality and drift.

Each station is modelled as ``level = calendar-month effect + drift * time``. The drift is the median year-over-year
slope, and each effect is the median detrended level for that calendar month. Medians make the model robust to a few
outliers. Both are computed with window functions over monthly aggregates, so all stations are fitted in parallel
and window partition size is bounded by the number of months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forecast_levels(
    readings: DataFrame, held_out_from: date, min_training_months: int = 24
) -> DataFrame:
    """Return the ``actual`` level, calendar-month ``baseline`` and ``forecast`` per station and held-out month."""
    first_held_out = held_out_from.year * 12 + held_out_from.month
    monthly = (
        readings.where("level IS NOT NULL")
        .groupBy("code_bss", F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(F.avg("level").alias("actual"))
        .selectExpr("*", f"year * 12 + month - {first_held_out} AS time")
        .selectExpr("*", "IF(time < 0, actual, NULL) AS known")
        .repartition("code_bss")
    )
    by_station = Window.partitionBy("code_bss")
    by_station_month = Window.partitionBy("code_bss", "month")

    def aggregate_by_month(statistic: Column) -> Column:
        """Evaluate ``statistic`` per station and calendar month, falling back to all months if there is no data."""
        return F.coalesce(statistic.over(by_station_month), statistic.over(by_station))

    def diff(column: str) -> Column:
        return F.col(column) - F.lag(column).over(by_station_month.orderBy("time"))

    return (
        monthly.withColumns(
            {
                "slope": diff("known") / diff("time"),
                "trained_on": F.count("known").over(by_station),
            }
        )
        .where(F.col("trained_on") >= min_training_months)
        .withColumn(
            "drifted", F.col("time") * F.zeroifnull(F.median("slope").over(by_station))
        )
        .withColumn("baseline", aggregate_by_month(F.avg("known")))
        .withColumn(
            "forecast",
            F.col("drifted")
            + aggregate_by_month(F.median(F.col("known") - F.col("drifted"))),
        )
        .where("time >= 0")
        .select("code_bss", "year", "month", "actual", "baseline", "forecast")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the held-out month count and the mean absolute errors of the forecast and baseline."""
    return forecasts.selectExpr(
        "count(*) AS months",
        "avg(abs(forecast - actual)) AS forecast_error",
        "avg(abs(baseline - actual)) AS baseline_error",
    )
