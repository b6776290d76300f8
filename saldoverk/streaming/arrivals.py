"""Streaming sources for the input tables."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from saldoverk.scratch import create_temp_folder
from saldoverk.session import apply_defaults
from saldoverk.sources.books import landed_path, read_books
from saldoverk.sources.schemas import TABLE_SCHEMAS


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream an input table, such as 'splits', from Parquet files as they arrive in `folder`."""
    reader = apply_defaults(spark).readStream.schema(TABLE_SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def backfill(
    spark: SparkSession, landing_folder: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay a landed table in roughly `num_batches` micro-batches to backfill a streaming report.

    Batches consist of whole files, so a table with too few files is first copied, unchanged, into smaller ones.
    """
    df = read_books(spark, landing_folder).table(table)
    path = landed_path(landing_folder, table)
    if len(df.inputFiles()) < num_batches:
        path = f"{create_temp_folder(spark, 'backfill')}/rows"
        df.write.option("maxRecordsPerFile", ceil(df.count() / num_batches)).parquet(
            path
        )
        df = spark.read.schema(df.schema).parquet(path)
    return read_table_stream(
        spark, path, table, ceil(len(df.inputFiles()) / num_batches)
    )
