"""Bucket tables by book so that all joins within a book share one shuffle.

Joins never cross books, so tables are hashed by book into buckets, one per partition. Any join or aggregation
with the bucket among its keys then needs no further shuffle. Books too large for one partition are not
bucketed. Their rows are shuffled on each join's keys, which lets Spark split skewed partitions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, lit, octet_length, pmod

from saldoverk.frames import union_all
from saldoverk.session import get_target_partition_bytes

BUCKET_COLUMN = "_shelf"

# Approximate task memory per row, excluding free text.
_ROW_OVERHEAD_BYTES = 256


def plan_bucketing(*tables: DataFrame) -> list[Callable[[DataFrame], DataFrame]]:
    """Return a transform that buckets books that fit in a partition, plus one that selects larger books, if any.

    Book sizes are estimated eagerly from the row counts and string lengths in `tables`. Only the IDs of large
    books are collected to the driver, and each represents more than a partition of data.
    """
    spark = tables[0].sparkSession
    target_bytes = get_target_partition_bytes(spark)
    book_sizes = (
        union_all(map(_estimate_row_sizes, tables))
        .groupBy("book_id")
        .agg(F.sum("size").alias("size"))
    )
    large_book_ids, bucketed_bytes = book_sizes.selectExpr(
        f"collect_list(book_id) FILTER (WHERE size > {target_bytes})",
        f"coalesce(sum(size) FILTER (WHERE size <= {target_bytes}), 0)",
    ).first()
    num_buckets = max(
        spark.sparkContext.defaultParallelism, bucketed_bytes // target_bytes + 1
    )
    is_large = col("book_id").isin(large_book_ids)

    def bucket_small_books(rows: DataFrame) -> DataFrame:
        bucket_id = pmod(F.hash("book_id"), lit(num_buckets))
        return (
            rows.filter(isnull("book_id") | ~is_large)
            .withColumn(BUCKET_COLUMN, bucket_id)
            .repartitionById(num_buckets, BUCKET_COLUMN)
        )

    def filter_large_books(rows: DataFrame) -> DataFrame:
        return rows.filter(is_large)

    return (
        [bucket_small_books, filter_large_books]
        if large_book_ids
        else [bucket_small_books]
    )


def _estimate_row_sizes(rows: DataFrame) -> DataFrame:
    text = concat_ws(
        "", *(name for name, data_type in rows.dtypes if data_type == "string")
    )
    return rows.select(
        "book_id", (octet_length(text) + _ROW_OVERHEAD_BYTES).alias("size")
    )


def is_bucketed(rows: DataFrame) -> bool:
    return BUCKET_COLUMN in rows.columns


def get_bucket_keys(rows: DataFrame) -> list[str]:
    """Return the extra join or grouping keys needed to avoid reshuffling bucketed rows."""
    return [BUCKET_COLUMN] if is_bucketed(rows) else []


def with_hash_join_hint(rows: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to a join's smaller side, if bucketed. Each bucket fits in memory, avoiding a sort."""
    return rows.hint("shuffle_hash") if is_bucketed(rows) else rows
