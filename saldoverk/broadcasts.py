"""Broadcast hints for joining narrow per-book or per-file tables to posting-level tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

_MOST_ROWS = 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small, narrow DataFrame to avoid shuffling the other side of a join.

    Counts the rows eagerly. If they exceed the limit or broadcasting is disabled, Spark picks the join strategy.
    """
    broadcast_disabled = df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return df if broadcast_disabled or df.count() > _MOST_ROWS else broadcast(df)
