"""Column expressions. All of them use Spark's built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Return a `Column` given either a column or a column name."""
    return F.col(column) if isinstance(column, str) else column


def fill_nulls_with_zero(*names: str) -> list[Column]:
    """Return the named columns with nulls replaced by 0, keeping their names."""
    return [F.coalesce(name, F.lit(0)).alias(name) for name in names]
