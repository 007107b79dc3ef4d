"""Fixed-point arithmetic with exact half-even rounding.

Shifting a bound by 0.01 can flip an anomaly flag, and a double cannot represent 1.015 exactly. Metric values
have at most two decimal places, so bands are computed in integer *hundredths*, which doubles add and
multiply exactly below 2**53. The quotient of two such integers equals x.5 only if the true quotient
does, so `rint` gives the exact half-even result without the overhead of decimal arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DECIMAL_SCALES = ("1e2", "1e4", "1e8")


def to_hundredths(value: str) -> Column:
    """Convert a value with at most two decimal places to integer hundredths."""
    return expr(f"rint({value} * 100D)")


def from_hundredths(hundredths: str) -> Column:
    """Round hundredths half-even and convert back to the metric's unit. Adding zero normalizes -0.0 to 0.0."""
    return expr(f"rint({hundredths}) / 100 + 0D")


def percent(part: str, total: str) -> Column:
    """Return 100 * part / total for two counts, rounded to two decimal places; null if `total` is 0."""
    return from_hundredths(f"try_divide({part} * 10000D, {total})")


def multiply_by_decimal(amount: str, factor: str) -> Column:
    """Multiply `amount` by the decimal representation of the double `factor`, so 0.7 is treated as exactly 7/10."""
    when_clauses = " ".join(
        f"WHEN rint({factor} * {scale}) / {scale} = {factor} "
        f"THEN rint({factor} * {scale}) * ({amount}) / {scale}"
        for scale in _DECIMAL_SCALES
    )
    return expr(f"CASE {when_clauses} ELSE {factor} * ({amount}) END")


def scale_by_ratio(amount: str, numerator: str, denominator: str) -> Column:
    """Return amount * numerator / denominator for integer inputs, rounded half-even.

    The product can exceed 2**53, so an even integer part of the quotient is computed in decimal arithmetic first.
    """
    product = f"CAST({amount} AS DECIMAL(18, 0)) * CAST({numerator} AS DECIMAL(19, 0))"
    doubled_denominator = f"CAST(2 * ({denominator}) AS DECIMAL(19, 0))"
    return expr(
        f"2 * ({product} DIV {doubled_denominator}) + rint(CAST({product} % {doubled_denominator} AS DOUBLE) / ({denominator}))"
    )
