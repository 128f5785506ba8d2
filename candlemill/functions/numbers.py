"""Numeric expressions that return null for undefined results instead of an error, NaN or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_MAX_BIGINT = 2**63 - 1


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. They are the only values that yield NaN when multiplied by zero.

    Avoiding a conditional lets Spark evaluate an expensive ``value`` once rather than once per reference.
    """
    return F.nanvl(value + value * 0.0, F.lit(None).cast("double"))


def whole(value: Column) -> Column:
    """Truncate a double toward zero to a bigint, or return null if it does not fit. The cast alone accepts 2**63."""
    return F.nullif(finite_or_null(value).try_cast("bigint"), F.lit(_MAX_BIGINT))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept Java's ``1d`` and ``0x1p3``."""
    return finite_or_null(F.when(text.rlike(_DECIMAL_PATTERN), text).cast("double"))


def ratio(value: Column, base: Column) -> Column:
    """Return ``value / base``, or null if the result is undefined or not finite."""
    return finite_or_null(F.try_divide(value, base))


def relative_change(value: Column, base: Column) -> Column:
    """Return ``value / base - 1``, or null if the result is undefined or not finite."""
    return ratio(value, base) - 1


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def composite_sort_key(primary: Column, secondary: Column) -> Column:
    """Pack two sort keys into one number. Unlike a struct, it lets ``min_by`` and ``max_by`` use hash aggregation."""
    return primary.cast("decimal(18, 0)") * F.expr(f"{2**64}BD") + secondary.cast(
        "decimal(19, 0)"
    )
