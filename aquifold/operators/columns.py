"""Operators for selecting, renaming and adding columns."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifold.functions.arguments import quote_identifier

PROVENANCE_COLUMNS = ("source", "loaded_on")


def select_and_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns using a mapping from new name to current name."""
    return df.selectExpr(
        *(
            f"{quote_identifier(old)} AS {quote_identifier(new)}"
            for new, old in mapping.items()
        )
    )


def select_matching(
    df: DataFrame,
    pattern: str = "",
    *,
    span: tuple[str, str] | None = None,
    negate: bool = False,
) -> DataFrame:
    """Select the columns within the inclusive ``span`` whose names match the case-insensitive regex ``pattern``."""
    names = df.columns
    if span:
        names = names[names.index(span[0]) : names.index(span[1]) + 1]
    matching = {name for name in names if re.search(pattern, name, re.IGNORECASE)}
    return df.select(
        *(quote_identifier(name) for name in df.columns if (name in matching) != negate)
    )


def normalize_headers(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Normalize column names that drift between deliveries by applying each regex replacement rule in order."""
    names = df.columns
    for pattern, replacement in rules.items():
        names = [re.sub(pattern, replacement, name) for name in names]
    if len(set(names)) < len(names):
        raise ValueError(f"the rules give several columns one name: {names}")
    return df.toDF(*names)


def replace_sentinels_with_null(
    df: DataFrame, sentinels: Mapping[str, float]
) -> DataFrame:
    """Replace each column's missing-value sentinel, such as -999, with null."""
    return df.withColumns(
        {
            name: F.nullif(quote_identifier(name), F.lit(value))
            for name, value in sentinels.items()
        }
    )


def with_provenance(
    df: DataFrame, source: str, run_date: date | None = None
) -> DataFrame:
    """Add the ``source`` and ``loaded_on`` columns. The load date defaults to today."""
    loaded_on = F.current_date() if run_date is None else F.lit(run_date)
    return df.withColumns(dict(zip(PROVENANCE_COLUMNS, (F.lit(source), loaded_on))))


def drop_provenance(df: DataFrame) -> DataFrame:
    return df.drop(*PROVENANCE_COLUMNS)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Predicate pushdown inlines a projected expression into every downstream filter on it. A generator blocks the
    pushdown, so expensive expressions such as parsing or polygon tests are not re-evaluated.
    """
    return df.withColumn(name, F.explode(F.array(value)))
