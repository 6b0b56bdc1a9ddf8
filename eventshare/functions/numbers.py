"""Strict number parsing and arithmetic helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign, exponent or leading decimal point.

    A plain cast would also accept ``NaN``, ``1d`` and whitespace-padded strings.
    """
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_plain_decimal(text: Column) -> Column:
    """Parse a double, allowing only digits with an optional minus sign and fractional part."""
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def parse_count(text: Column, max_digits: int = 18) -> Column:
    """Parse a string consisting only of one to ``max_digits`` digits as a bigint."""
    return F.when(text.rlike(rf"^[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


def log_gamma(x: Column) -> Column:
    """Compute the log-gamma function for positive ``x``, to about ten decimal places.

    Stirling's series is accurate for large arguments, so it is evaluated at ``x + 8`` and shifted
    back with the recurrence ``gamma(x + 1) = x * gamma(x)``.
    """
    z = x + 8.0
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    stirling = (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + series
    return stirling - F.log(math.prod(x + float(step) for step in range(8)))
