"""Column expressions for normalising codes and building labels."""

from __future__ import annotations

import string
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquifold.functions.arguments import ColumnOrName, as_column


def pad_code(code: ColumnOrName, width: int = 8) -> Column:
    """Left-pad a code to restore leading zeros dropped by spreadsheets. Longer codes are never truncated."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(width)), "0")


def clean_code(
    code: ColumnOrName, strip: str = "", start: int = 1, length: int | None = None
) -> Column:
    """Remove the characters in ``strip``, then take ``length`` characters from position ``start``."""
    code = F.translate(code, strip, "") if strip else code
    return F.substr(code, F.lit(start), None if length is None else F.lit(length))


def build_label(template: str, **fields: Column) -> Column:
    """Render a template such as ``"Indice - {label} - {code}"``; the result is null if any field is null.

    Each placeholder is a key of ``fields`` or a column name. A format spec, as in ``{day:yyMMdd}``, is a date pattern.
    """
    segments = []
    for literal, field, date_pattern, _ in string.Formatter().parse(template):
        if literal:
            segments.append(F.lit(literal))
        if field:
            value = as_column(fields.get(field, field))
            segments.append(
                F.date_format(value, date_pattern)
                if date_pattern
                else value.cast("string")
            )
    return F.concat(*segments)


def sample_key(code: ColumnOrName, template: str) -> Column:
    """Return the source sample code or, if it is null, a key built from site and date using ``template``."""
    return F.coalesce(code, build_label(template))


def recode(
    value: ColumnOrName, mapping: Mapping[Any, Any], *, keep_other: bool = True
) -> Column:
    """Replace values using ``mapping``. Unmapped values are kept, or become null if ``keep_other`` is false."""
    value = as_column(value)
    (first_old, first_new), *remaining = mapping.items()
    result = F.when(value == first_old, first_new)
    for old, new in remaining:
        result = result.when(value == old, new)
    return result.otherwise(value) if keep_other else result


def has_code(codes: ColumnOrName, code: str) -> Column:
    """Return whether the ``codes`` array contains ``code``. A null array gives false rather than null."""
    return F.coalesce(F.array_contains(codes, code), F.lit(False))
