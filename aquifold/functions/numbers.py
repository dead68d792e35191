"""Column expressions for parsing numbers from dirty strings and formatting them for publication."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquifold.functions.arguments import ColumnOrName, as_column

DECIMAL_PATTERN = r"^ *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
_WHITESPACE_PATTERN = r"(?U)\s"
_SIGNIFICANT_DIGITS = 15
_LARGE_NUMBER_THRESHOLD = 10.0 ** (_SIGNIFICANT_DIGITS - 1)


def parse_number(
    text: ColumnOrName, *, grouped: bool = False, decimal_comma: bool = False
) -> Column:
    """Parse ``text`` as a double, returning null for invalid input such as ``NaN``, ``1d`` or ``0,5``.

    ``grouped`` allows any whitespace as a thousands separator; ``decimal_comma`` allows a decimal comma.
    """
    if grouped:
        text = F.regexp_replace(text, _WHITESPACE_PATTERN, "")
    if decimal_comma:
        text = F.translate(text, ",", ".")
    # Matching first also avoids the cost of an exception per failed cast, which matters as most values are censored.
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse ``text`` as an integer after removing all whitespace, returning null for invalid input."""
    return F.regexp_replace(text, _WHITESPACE_PATTERN, "").try_cast("bigint")


def format_decimal(number: ColumnOrName, decimal_mark: str = ".") -> Column:
    """Format a number with at most 15 significant digits, no exponent and no trailing decimal zeros."""
    number = as_column(number).cast("double") + 0.0
    magnitude = F.abs(number)
    decimals = F.greatest(
        _SIGNIFICANT_DIGITS - 1 - F.floor(F.log10(magnitude)), F.lit(1)
    ).cast("int")
    # Very large numbers have too many integer digits, so round them via scientific notation first.
    rounded = F.format_string(f"%.{_SIGNIFICANT_DIGITS - 1}e", number).cast("double")
    grouped = F.call_function(
        "format_number",
        F.when(magnitude >= _LARGE_NUMBER_THRESHOLD, rounded).otherwise(number),
        decimals,
    )
    text = F.rtrim(F.rtrim(F.replace(grouped, F.lit(",")), F.lit("0")), F.lit("."))
    return (
        text
        if decimal_mark == "."
        else F.replace(text, F.lit("."), F.lit(decimal_mark))
    )


def two_sided_normal_tail(z: ColumnOrName) -> Column:
    """Compute P(|Z| > z) for a standard normal Z and z >= 0, to about 13 significant digits.

    Uses the power series near zero and the continued fraction in the tail (Abramowitz and Stegun,
    26.2.11 and 26.2.14), both evaluated backwards from the last term.
    """
    z = as_column(z)
    term_indices = F.expr("sequence(60, 1)")
    twice_density = F.exp(z * z / -2) * math.sqrt(2 / math.pi)
    series = F.aggregate(
        term_indices, F.lit(1.0), lambda acc, k: 1 + acc * z * z / (2 * k + 1)
    )
    fraction = F.aggregate(term_indices, z, lambda acc, k: z + k / acc)
    return F.when(z < 3, 1 - twice_density * z * series).otherwise(
        twice_density / fraction
    )
