"""Size estimation helpers for choosing a join strategy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on file sizes and statistics. No data is read."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` to a batch's join `keys` during the scan, using a broadcast semi join.

    This avoids shuffling a large table in the subsequent join. If `keys` is too large to broadcast, `df` is unchanged.
    """
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_semi").select(*df.columns)
    return df
