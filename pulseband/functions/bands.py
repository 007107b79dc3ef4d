"""Column expressions for quartiles, interquartile range (IQR) bands and anomaly flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint, try_divide

from pulseband.functions.exact import multiply_by_decimal, to_hundredths

VERDICT_COLUMNS = (
    "metric",
    "bucket",
    "value",
    "lower_bound",
    "upper_bound",
    "is_anomaly",
    "deviation_pct",
)
ALERT_COLUMNS = (
    "metric",
    "bucket",
    "value",
    "lower_bound",
    "upper_bound",
    "deviation_pct",
)


def quartile_sql(sorted_array: str, quartile_number: int) -> str:
    """Build SQL for the linearly interpolated quartile (1, 2 or 3) of a sorted array; null if the array is empty.

    The quartile's index is a multiple of 1/4, so interpolation equals averaging the elements at four consecutive
    quarter-step indices, each rounded down.
    """
    elements = (
        f"get({sorted_array}, shiftright((size({sorted_array}) - 1) * {quartile_number} + {offset}, 2))"
        for offset in range(4)
    )
    return f"(({' + '.join(elements)}) / 4)"


def quartile(sorted_array: str, quartile_number: int) -> Column:
    """Return quartile 1, 2 or 3 of a sorted array."""
    return expr(quartile_sql(sorted_array, quartile_number))


def outer_quartiles(sorted_array: str) -> dict[str, Column]:
    """Return the `q1` and `q3` columns for a sorted array."""
    return {"q1": quartile(sorted_array, 1), "q3": quartile(sorted_array, 3)}


def iqr_bounds(k: str) -> dict[str, Column]:
    """Return the columns `low` (q1 - k * IQR) and `high` (q3 + k * IQR), rounded to integer hundredths."""
    margin = multiply_by_decimal("q3 - q1", k)
    return {"low": rint(col("q1") - margin), "high": rint(col("q3") + margin)}


def is_out_of_bounds(
    value: str = "value", lower: str = "lower_bound", upper: str = "upper_bound"
) -> Column:
    """Check whether the value is on or outside the bounds. Nulls follow SQL three-valued logic."""
    return expr(f"NOT ({lower} < {value} AND {value} < {upper})")


def band_midpoint() -> Column:
    """Return the unrounded midpoint of `lower_bound` and `upper_bound`, in hundredths."""
    return (to_hundredths("lower_bound") + to_hundredths("upper_bound")) / 2


def deviation_pct(center: Column) -> Column:
    """Return the absolute deviation of `value` from `center` (in hundredths) as an integer percent; null if `center` is 0."""
    return rint(try_divide(F.abs(to_hundredths("value") - center) * 100, center)).cast(
        "bigint"
    )
