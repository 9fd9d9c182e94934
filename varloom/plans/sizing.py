"""Size-checked broadcasting.

A side is broadcast only when Catalyst's size estimate for its plan, scaled
by an inflation factor (on-disk Parquet is compressed, and explodes such as
position bins add rows the estimate does not see), stays under a limit.
Above the limit the caller's shuffled join is kept, so a reference table that
grows past the limit changes the plan, never the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.session import stored

LIMIT_CONF = "varloom.broadcast.maxBytes"
DEFAULT_LIMIT = 256 * 1024 * 1024
DEFAULT_INFLATION = 8


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimised plan, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(LIMIT_CONF, None)
    return int(value) if value else DEFAULT_LIMIT


def fits_broadcast(df: DataFrame, inflation: int = DEFAULT_INFLATION) -> bool:
    return estimated_bytes(df) * inflation <= broadcast_limit(df)


def broadcast_if_small(df: DataFrame, inflation: int = DEFAULT_INFLATION) -> DataFrame:
    """``broadcast(df)`` when its checked size fits, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, inflation) else df


def broadcast_measured(df: DataFrame) -> DataFrame:
    """``broadcast(df)`` if its rows fit, for small results of large inputs.

    The estimate for an aggregate or a filter grows with its input. Where it is
    over the limit, the rows are stored and their own size decides.
    """
    return F.broadcast(df) if fits_broadcast(df) else broadcast_if_small(stored(df, "small-side"))
