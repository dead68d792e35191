"""Pivot and unpivot between wide and long formats."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.functions.arguments import quote_identifier, sql_literal


def _explode_zipped(
    df: DataFrame,
    id_columns: Sequence[str],
    exprs_by_column: Mapping[str, Iterable[str]],
) -> DataFrame:
    """Zip parallel lists of SQL expressions and explode them into one row per position.

    Using a single generator keeps the generated code small, even for very wide tables.
    """
    arrays_sql = ", ".join(
        f"array({', '.join(exprs)})" for exprs in exprs_by_column.values()
    )
    aliases_sql = ", ".join(map(quote_identifier, exprs_by_column))
    return df.selectExpr(
        *map(quote_identifier, id_columns),
        f"inline(arrays_zip({arrays_sql})) AS ({aliases_sql})",
    )


def to_long(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str] | Mapping[str, str],
    *,
    name: str = "series",
    value: str = "result",
    drop_null: bool = False,
    as_type: str | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and column. ``columns`` may map each column to its label in ``name``."""
    labels = (
        columns
        if isinstance(columns, Mapping)
        else {column: column for column in columns}
    )
    value_exprs = [
        (
            f"cast({quote_identifier(column)} AS {as_type})"
            if as_type
            else quote_identifier(column)
        )
        for column in labels
    ]
    long_df = _explode_zipped(
        df, id_columns, {name: map(sql_literal, labels.values()), value: value_exprs}
    )
    return (
        long_df.where(f"{quote_identifier(value)} IS NOT NULL")
        if drop_null
        else long_df
    )


def to_long_multi(
    df: DataFrame, id_columns: Sequence[str], pattern: str, *, key_type: str = "int"
) -> DataFrame:
    """Unpivot the columns whose names fully match ``pattern``, ignoring case, and parse keys from the names.

    The ``measure`` capture group gives the lowercased output column name; the other named groups become
    key columns. A row is dropped only when all its measures are null.
    """
    regex = re.compile(pattern, re.IGNORECASE)
    keys = [group for group in regex.groupindex if group != "measure"]
    columns_by_key: dict[tuple[str, ...], dict[str, str]] = {}
    for match in filter(None, map(regex.fullmatch, df.columns)):
        measure_columns = columns_by_key.setdefault(
            tuple(match[key] for key in keys), {}
        )
        measure_columns[match["measure"].lower()] = quote_identifier(match.string)
    if not columns_by_key:
        raise ValueError(f"no column matches {pattern!r}")
    measures = sorted(
        {
            measure
            for measure_columns in columns_by_key.values()
            for measure in measure_columns
        }
    )
    key_exprs = {
        key: [
            f"cast({sql_literal(key_value)} AS {key_type})" for key_value in key_values
        ]
        for key, key_values in zip(keys, zip(*columns_by_key))
    }
    measure_exprs = {
        measure: [
            measure_columns.get(measure, "NULL")
            for measure_columns in columns_by_key.values()
        ]
        for measure in measures
    }
    has_value_sql = " OR ".join(
        f"{quote_identifier(measure)} IS NOT NULL" for measure in measures
    )
    return _explode_zipped(df, id_columns, key_exprs | measure_exprs).where(
        has_value_sql
    )


def to_long_split(
    df: DataFrame,
    id_columns: Sequence[str],
    prefix: str,
    key_columns: Sequence[str],
    value: str,
    *,
    sep: str = "_",
) -> DataFrame:
    """Unpivot the non-null values of columns named like ``sf_2020_05``: a prefix, then one number per key column."""
    pattern = re.escape(sep).join(
        [
            f"(?P<measure>{re.escape(prefix)})",
            *(rf"(?P<{key}>\d+)" for key in key_columns),
        ]
    )
    return to_long_multi(df, id_columns, pattern).withColumnRenamed(
        prefix.lower(), value
    )


def to_wide(
    df: DataFrame,
    id_columns: Sequence[str],
    name: str,
    value: str,
    pivot_values: Sequence[str | int],
    prefix: str = "",
) -> DataFrame:
    """Pivot on ``name`` to one column per entry of ``pivot_values``, in a single aggregation.

    A cell with more than one distinct value is set to null and its row is flagged as ``conflicting``.
    """
    pivot_exprs, conflict_conditions = [], ["false"]
    for pivot_value in pivot_values:
        value_sql = f"CASE WHEN {quote_identifier(name)} = {sql_literal(str(pivot_value))} THEN {quote_identifier(value)} END"
        pivot_exprs.append(
            f"CASE WHEN min({value_sql}) = max({value_sql}) THEN max({value_sql}) END AS {quote_identifier(f'{prefix}{pivot_value}')}"
        )
        conflict_conditions.append(f"min({value_sql}) < max({value_sql})")
    conflict_flag_sql = f"({' OR '.join(conflict_conditions)}) IS TRUE AS conflicting"
    return df.groupBy(*id_columns).agg(*map(F.expr, [*pivot_exprs, conflict_flag_sql]))


def to_wide_years(
    df: DataFrame,
    id_columns: Sequence[str],
    year_column: str,
    value: str,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Pivot to one ``y<year>`` column per entry of ``years``, defaulting to all years in the data, ascending."""
    if years is None:
        years = sorted(df.agg(F.collect_set(year_column)).first()[0])
    return to_wide(df, id_columns, year_column, value, years, prefix="y").drop(
        "conflicting"
    )
