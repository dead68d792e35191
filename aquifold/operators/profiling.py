"""Data profiling and quality reports for review before and after a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from aquifold.functions.arguments import quote_identifier, sql_literal
from aquifold.operators.joins import join_null_safe, join_dimension
from aquifold.operators.quantiles import (
    QUARTILES,
    quartile_columns,
    rank_near_quantiles,
)
from aquifold.operators.reshape import to_long
from aquifold.workspace import checkpoint, materialize_with_metric


def profile_load(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    distinct_columns: Mapping[str, str],
    site_column: str,
    site_registry: DataFrame,
) -> DataFrame:
    """Report per key the row count, distinct counts, total, known and unknown sites, missing dates and date range.

    ``distinct_columns`` maps the columns to count distinct values of, including null, to their output names. The
    facts are aggregated to their distinct values before being joined to the ``code`` column of ``site_registry``.
    """
    output_names = {**distinct_columns, site_column: "sites"}
    value_stats = (
        to_long(
            df,
            [*keys, date_column],
            output_names,
            name="_kind",
            value="_value",
            as_type="string",
        )
        .groupBy(*keys, "_kind", "_value")
        .agg(
            F.count("*").alias("_rows"),
            F.count(date_column).alias("_dated"),
            F.min(date_column).alias("_first"),
            F.max(date_column).alias("_last"),
        )
    )
    site_filter = "FILTER (WHERE _kind = 'sites')"
    return (
        join_dimension(
            value_stats, site_registry, {"_value": "code"}, "code AS _registered"
        )
        .groupBy(*keys)
        .agg(
            F.expr(f"sum(_rows) {site_filter} AS row_count"),
            *(
                F.expr(
                    f"count_if(_kind = {sql_literal(name)}) AS {quote_identifier(name)}"
                )
                for name in output_names.values()
            ),
            F.expr(f"count(_registered) {site_filter} AS known_sites"),
            F.expr(
                f"count(IF(_registered IS NULL, _value, NULL)) {site_filter} AS unknown_sites"
            ),
            F.expr(f"sum(_rows - _dated) {site_filter} AS missing_dates"),
            F.expr("min(_first) AS first_date"),
            F.expr("max(_last) AS last_date"),
        )
    )


def count_null_patterns(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per combination of null columns, listed in schema order in ``missing_columns``."""
    null_flags = df.selectExpr(
        *(
            f"{quote_identifier(name)} IS NULL AS {quote_identifier(name)}"
            for name in df.columns
        )
    )
    null_names_sql = ", ".join(
        f"IF({quote_identifier(name)}, {sql_literal(name)}, NULL)"
        for name in df.columns
    )
    return (
        null_flags.groupBy(*map(quote_identifier, df.columns))
        .agg(F.count("*").alias("row_count"))
        .selectExpr(
            f"array_compact(array({null_names_sql})) AS missing_columns", "row_count"
        )
    )


def count_nulls_from_patterns(patterns: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls per column from the output of :func:`count_null_patterns`, without rescanning the table."""
    null_count_exprs = (
        f"sum(IF(array_contains(missing_columns, {sql_literal(name)}), row_count, 0)) AS {quote_identifier(name)}"
        for name in columns
    )
    return to_long(
        patterns.selectExpr(*null_count_exprs),
        [],
        columns,
        name="column_name",
        value="null_count",
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's name, position, row count and null count, even if the table is empty."""
    column_stats_sql = ", ".join(
        f"named_struct('column_name', {sql_literal(name)}, 'column_no', {position}, "
        f"'row_count', count(*), 'null_count', count(*) - count({quote_identifier(name)}))"
        for position, name in enumerate(df.columns, start=1)
    )
    return df.selectExpr(f"array({column_stats_sql}) AS described").selectExpr(
        "inline(described)"
    )


def summarize_columns(df: DataFrame) -> DataFrame:
    """Compute counts, min, max, mean and exact quartiles for each numeric, date and boolean column.

    Dates are converted to days since the Unix epoch. Booleans become 0 or 1, so their mean is the fraction true.
    """
    fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (NumericType, DateType, BooleanType))
    ]
    column_names = [field.name for field in fields]
    epoch_days = {
        field.name: F.unix_date(quote_identifier(field.name))
        for field in fields
        if field.dataType == DateType()
    }
    numeric_df = df.select(*map(quote_identifier, column_names)).withColumns(epoch_days)
    long_df = to_long(
        numeric_df, [], column_names, name="column_name", value="cell", as_type="double"
    )
    statistics = (
        rank_near_quantiles(long_df, ["column_name"], "cell", list(QUARTILES.values()))
        .groupBy("column_name")
        .agg(
            F.min("value").alias("min_value"),
            F.expr("sum(total) / sum(copies) AS mean_value"),
            F.max("top").alias("max_value"),
            *quartile_columns(),
        )
    )
    return (
        count_nulls(numeric_df)
        .join(statistics, "column_name", "left")
        .selectExpr(
            "column_name",
            "null_count",
            "row_count - null_count AS value_count",
            "min_value",
            "q1",
            "median",
            "mean_value",
            "q3",
            "max_value",
        )
    )


def report_unresolved_codes(
    df: DataFrame, dimensions: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Report codes that did not resolve to an id; ``dimensions`` maps each name to its (code column, id column).

    Each row has the code's ``row_count``, the unresolved total for its dimension and the number of rows checked.
    The facts are scanned once.
    """
    checks_sql = ", ".join(
        f"{sql_literal(name)}, {id_column} IS NULL, IF({id_column} IS NULL, cast({code_column} AS string), NULL)"
        for name, (code_column, id_column) in dimensions.items()
    )
    check_results = df.selectExpr(
        f"stack({len(dimensions)}, {checks_sql}) AS (dimension, unresolved, code)"
    )
    counts, checked_rows = materialize_with_metric(
        checkpoint,
        check_results.groupBy(*check_results.columns).agg(
            F.count("*").alias("row_count")
        ),
        f"sum(row_count) div {len(dimensions)}",
    )
    unresolved = counts.where("unresolved").drop("unresolved")
    totals = unresolved.groupBy("dimension").agg(
        F.sum("row_count").alias("dimension_rows")
    )
    report = join_null_safe(unresolved, totals, ["dimension"])
    return report.withColumn("checked_rows", F.lit(checked_rows).cast("bigint"))
