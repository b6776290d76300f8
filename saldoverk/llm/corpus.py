"""Shared helpers for corpus operators: table locations, word tokenization and row keys."""

import os
import string
from collections.abc import Callable
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    translate,
    xxhash64,
)

from saldoverk.functions.columns import ColumnOrName
from saldoverk.operators.running import row_number, with_running_aggregates
from saldoverk.scratch import materialize
from saldoverk.session import settings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# IDs may be null or non-unique, so rows are keyed by ID and text. Rows that match on both are duplicates.
ROW_KEY = ["row_id", "row_hash"]


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def null_to_empty(text: ColumnOrName = "text") -> Column:
    return coalesce(text, lit(""))


def words(text: ColumnOrName = "text") -> Column:
    """Split text into words on ASCII whitespace. Null text produces an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def lower_ascii(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(*extra_key_cols: str) -> list[Column]:
    """Build a document's non-null `ROW_KEY` columns, including any `extra_key_cols` in the hash."""
    return [
        value.alias(name)
        for name, value in zip(
            ROW_KEY, _row_key_values(*map(col, ["doc_id", "text", *extra_key_cols]))
        )
    ]


def _row_key_values(
    doc_id: Column, text: Column, *extra_key_cols: Column
) -> list[Column]:
    return [
        coalesce(doc_id.cast("long"), lit(0)),
        xxhash64(doc_id, null_to_empty(text), *extra_key_cols),
    ]


def join_on_row_key(
    docs: DataFrame, lookup_df: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Left-join the non-key columns of `lookup_df`, which must be unique on `row_key(*extra_key_cols)`."""
    docs = docs.drop(*(name for name in lookup_df.columns if name not in ROW_KEY))
    doc_keys = _row_key_values(
        *(docs[name] for name in ["doc_id", "text", *extra_key_cols])
    )
    lookup_keys = [lookup_df[name] for name in ROW_KEY]
    return docs.join(
        lookup_df, [left == right for left, right in zip(doc_keys, lookup_keys)], "left"
    ).drop(*lookup_keys)


def resample_rows(
    docs: DataFrame, copy_counts: DataFrame, *extra_key_cols: str
) -> DataFrame:
    """Drop, keep or replicate rows without changing their columns.

    For each `row_key(*extra_key_cols)`, `copy_counts` holds the number of input `rows` and the total
    number of `copies` to output. Rows whose key is missing from it are dropped.
    """
    repeat_col = unique_column_name(docs, "times")
    copy_col = unique_column_name(docs, "copy")
    copy_counts = settled(copy_counts)
    with_repeats = join_on_row_key(
        docs,
        copy_counts.selectExpr(*ROW_KEY, f"int(copies DIV rows) AS {repeat_col}"),
        *extra_key_cols,
    )
    base_copies = with_repeats.withColumn(
        copy_col, explode(array_repeat(lit(0), col(repeat_col)))
    ).drop(repeat_col, copy_col)
    remainders = copy_counts.selectExpr(
        *ROW_KEY, f"copies % rows AS {repeat_col}"
    ).filter(col(repeat_col) > 0)
    if remainders.isEmpty():
        return base_copies

    # Duplicates share a key, so number them across partitions and give the first `copies % rows` an extra copy.
    duplicates = join_on_row_key(docs, remainders, *extra_key_cols).filter(
        col(repeat_col) > 0
    )
    keyed_df = duplicates.select(*row_key(*extra_key_cols), F.struct("*").alias("row"))
    indexed_df = settled(keyed_df.withColumn("id", monotonically_increasing_id()))
    extra_copies = with_running_aggregates(
        indexed_df, ROW_KEY, ["id"], place=row_number()
    ).filter(col("place") <= col("row")[repeat_col])
    return base_copies.union(extra_copies.select("row.*").drop(repeat_col))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns. Unlike a plain projection, filters on them do not recompute it."""
    fields = inline(array(struct))
    return df.drop(*df.select(fields).columns).select("*", fields)


def settled(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up its shuffle files, which may be as large as the corpus."""
    with settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df)


def broadcast_model[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model and return a loader that gives tasks a copy. Model size must not depend on the corpus."""
    # A plain broadcast pickles the model's classes by reference, and executors may be unable to import them.
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(pickled.value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
