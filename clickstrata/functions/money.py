"""Revenue arithmetic. Silver stores doubles that may be NaN, infinite or out of range."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(28, 6)

# Revenue at or above this magnitude is a producer error and is never billed.
PRICE_LIMIT = 1e9


def is_finite(revenue_col: str = "revenue") -> Column:
    """Check that revenue is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(revenue_col) < float("inf")


def finite_or_null(revenue_col: str = "revenue") -> Column:
    """Return the revenue if it is finite, otherwise null."""
    return when(is_finite(revenue_col), col(revenue_col))


def finite_sum(revenue_col: str = "revenue") -> Column:
    """Sum the finite revenue values, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(revenue_col)), lit(0.0))


def is_billable(revenue_col: str = "revenue") -> Column:
    """Check that revenue is finite and its absolute value is below `PRICE_LIMIT`."""
    return F.abs(revenue_col) < PRICE_LIMIT


def to_decimal_amount(revenue_col: str = "revenue") -> Column:
    """Cast revenue to a decimal with scale 6, or return null if it is not billable.

    Ties round away from zero. Spark stores 18-digit decimals in a single long, and their sum
    has type `MONEY_TYPE`.
    """
    return when(is_billable(revenue_col), col(revenue_col).cast(DecimalType(18, 6)))
