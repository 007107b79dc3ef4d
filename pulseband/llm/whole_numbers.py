"""Exact arithmetic on integers that may overflow 64 bits."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, transform, when


def scale_and_floor(components: Column | str, scale: int) -> Column:
    """Return `floor(scale * x)` for each component as an exact double. Non-finite values pass through."""

    def floor_component(component: Column) -> Column:
        scaled = scale * component.cast("double")
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(
            scaled
        )

    return transform(components, floor_component)


def to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert integer values to Python ints, which are slow but never overflow."""
    return np.frompyfunc(int, 1, 1)(values)


def to_int64_array(values: np.ndarray) -> pa.Array:
    """Convert integer values to an Arrow int64 array, with nulls for values that overflow."""
    if values.dtype == object:
        values = [value if -(1 << 63) <= value < 1 << 63 else None for value in values]
    return pa.array(values, pa.int64())
