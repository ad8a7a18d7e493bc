"""Column expressions shared by the text operators."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, crc32, transform


def fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC-32 of `doc_id`. Null ids yield null."""
    return crc32(col("doc_id").cast("string")) % num_folds


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Spark re-evaluates expressions inside a lambda for every array element, and the optimizer can
    inline expressions into lambdas. Binding `value` to a lambda variable avoids both.
    """
    return transform(array(value), lambda x: func(x))[0]


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"{prefix}_{suffix}") not in existing
    )
