"""Column expressions for laboratory results, alert thresholds and quality classes."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquifold.functions.arguments import ColumnOrName, as_column
from aquifold.functions.numbers import parse_number
from aquifold.functions.text import recode

# National remark codes that qualify a laboratory result.
NOT_ANALYSED = "0"
VALID = "1"
NOT_DETECTED = "2"
PRESENCE_ONLY = "4"
BELOW_COUNTING_LIMIT = "9"
BELOW_QUANTIFICATION_LIMIT = "10"

# Censored values with a known limit of quantification (LOQ).
QUANTIFICATION_LIMITS = {"<0,1": 0.1, "<0,3": 0.3, "<1": 1.0, "<100": 100.0}


def decode_censored(
    raw_value: ColumnOrName, presence_only: Column | None = None
) -> dict[str, Column]:
    """Parse a raw value such as ``<0,3`` or ``N.D.`` into ``result``, ``remark_code`` and ``loq``.

    Censored values are treated as zero. ``presence_only`` flags rows for presence/absence parameters.
    The three columns are returned as a mapping for ``withColumns``.
    """
    raw_value = as_column(raw_value)
    remark = (
        F.when(raw_value == "<100", BELOW_COUNTING_LIMIT)
        .when(raw_value.isNull(), NOT_ANALYSED)
        .when(raw_value == "N.D.", NOT_DETECTED)
        .when(raw_value.startswith("<"), BELOW_QUANTIFICATION_LIMIT)
        .otherwise(VALID)
    )
    if presence_only is not None:
        remark = F.when(presence_only, PRESENCE_ONLY).otherwise(remark)
    is_censored = remark.isin(
        BELOW_COUNTING_LIMIT, NOT_DETECTED, BELOW_QUANTIFICATION_LIMIT
    )
    result = (
        F.when(is_censored | (raw_value == "FALSE"), 0.0)
        .when(raw_value == "TRUE", 1.0)
        .otherwise(parse_number(raw_value))
    )
    return {
        "result": result,
        "remark_code": remark,
        "loq": recode(raw_value, QUANTIFICATION_LIMITS, keep_other=False),
    }


def total_flora(percent: ColumnOrName, cell_count: ColumnOrName) -> Column:
    """Compute the flora count stored with a cyanobacteria count, as ``100 - percent`` percent of ``cell_count``.

    The result is rounded to a whole number, with ties to even.
    """
    return F.rint((100 - as_column(percent)) / 100 * as_column(cell_count))


def any_above(limits: Mapping[str, float]) -> Column:
    """Return true if any string column exceeds its limit, otherwise null if any is non-numeric, otherwise false."""
    return reduce(
        operator.or_, (parse_number(name) > limit for name, limit in limits.items())
    )


def bin_label(
    value: ColumnOrName,
    breaks: Sequence[float],
    labels: Sequence[str],
    *,
    right: bool = True,
) -> Column:
    """Bin ``value`` by ascending ``breaks`` and return the bin's label, or null if it is out of range.

    Bins are closed on the right, or on the left when ``right`` is false.
    """
    value = as_column(value)
    is_below = operator.le if right else operator.lt
    result = F.when(is_below(value, breaks[0]), None)
    for upper_bound, label in zip(breaks[1:], labels, strict=True):
        result = result.when(is_below(value, upper_bound), label)
    return result


def abundance_class(count: ColumnOrName, bounds: Sequence[ColumnOrName]) -> Column:
    """Return the 1-based index, as a string, of the highest of the ascending ``bounds`` that ``count`` reaches.

    A species that is present but below the first bound gets an empty string; any other case is null.
    """
    count = as_column(count)
    bounds = [as_column(bound) for bound in bounds]
    candidates = [
        F.when(count >= bound, str(index))
        for index, bound in enumerate(bounds, start=1)
    ]
    return F.coalesce(
        *reversed(candidates), F.when((count > 0) & (count < bounds[0]), "")
    )
