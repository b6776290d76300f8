"""Skew-resistant row numbers and running aggregates.

A standard window sends a whole group to one task, and one book may hold a third of all rows. This module
instead range-partitions the rows into roughly equal parts. It evaluates the window within each partition,
then merges in the same group's aggregates from the other partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    greatest,
    lit,
    spark_partition_id,
)

from saldoverk.functions.columns import ColumnOrName
from saldoverk.scratch import checkpoint_rows
from saldoverk.session import get_task_count

RANGE_PARTITION_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of `value` from the start of the group to `last_row`, an offset from the current row.

    `merge` combines two partial aggregates, either of which may be null.
    """

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[ColumnOrName, ColumnOrName], Column]
    last_row: int

    def within_slice(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, self.last_row)
        )

    def from_other_slices(self, partial_column: str, window: WindowSpec) -> Column:
        preceding = self.aggregate(partial_column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        if self.last_row != Window.unboundedFollowing:
            return preceding
        following = self.aggregate(partial_column).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        )
        return self.merge(preceding, following)


def _add(left: ColumnOrName, right: ColumnOrName) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def running_sum(value: ColumnOrName) -> WindowAggregate:
    """Sum `value` over the group's rows up to and including the current row."""
    return WindowAggregate(value, F.sum, _add, Window.currentRow)


def row_number() -> WindowAggregate:
    """Number the rows in each group, starting at 1."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> WindowAggregate:
    """Sum `value` over all rows in the group."""
    return WindowAggregate(value, F.sum, _add, Window.unboundedFollowing)


def preceding_max(value: ColumnOrName) -> WindowAggregate:
    """Compute the maximum non-null value over the group's preceding rows, or null if there is none."""
    return WindowAggregate(value, F.max, greatest, -1)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowAggregate,
) -> DataFrame:
    """Add a column per measure, equivalent to a window partitioned by `group_by` and ordered by `order_by`.

    Grouping columns must not be null. Rows with equal grouping and sort keys stay in one partition, so the
    sort key should be unique within a group. The input is evaluated eagerly, and its last stage runs twice
    because the range boundaries are sampled.
    """
    return accumulate_partitions(
        partition_by_range(df, [*group_by, *order_by]), group_by, order_by, **measures
    ).drop(RANGE_PARTITION_COLUMN)


def partition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows on `order_by`, for one or more calls to `accumulate_partitions`."""
    # Range boundaries are sampled. Checkpointing keeps them stable across downstream reads and retries.
    return checkpoint_rows(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_PARTITION_COLUMN, spark_partition_id()
        )
    )


def accumulate_partitions(
    partitioned: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    in_place: bool = False,
    **measures: WindowAggregate,
) -> DataFrame:
    """Add running aggregates to rows that `partition_by_range` has partitioned on `group_by`, then `order_by`.

    Set `in_place` to skip the shuffle when the input comes directly from another `accumulate_partitions`
    call, as each range partition's rows are already co-located.
    """
    cross_partition_window = Window.partitionBy(*group_by).orderBy(
        RANGE_PARTITION_COLUMN
    )
    cross_partition_aggs = (
        partitioned.groupBy(*group_by, RANGE_PARTITION_COLUMN)
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            *group_by,
            RANGE_PARTITION_COLUMN,
            count("*").over(Window.partitionBy(*group_by)).alias("_slices"),
            *(
                measure.from_other_slices(name, cross_partition_window).alias(
                    f"_{name}"
                )
                for name, measure in measures.items()
            ),
        )
        .filter("_slices > 1")
        .drop("_slices")
    )
    local_window = Window.partitionBy(RANGE_PARTITION_COLUMN, *group_by).orderBy(
        *order_by
    )
    merged = {
        name: measure.merge(measure.within_slice(local_window), f"_{name}")
        for name, measure in measures.items()
    }
    colocated = (
        partitioned
        if in_place
        else partitioned.repartitionById(
            get_task_count(partitioned.sparkSession), RANGE_PARTITION_COLUMN
        )
    )
    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    return (
        colocated.join(
            broadcast(cross_partition_aggs), [*group_by, RANGE_PARTITION_COLUMN], "left"
        )
        .withColumns(merged)
        .drop(*(f"_{name}" for name in measures))
    )
