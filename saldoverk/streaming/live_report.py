"""Shared infrastructure for streaming reports: output folder, trigger and exactly-once batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from saldoverk.scratch import compressed_writer, short_lived_folder, write_table
from saldoverk.session import settings, get_stream_defaults
from saldoverk.sinks.keyed_table import KeyedTable
from saldoverk.sinks.versions import VersionedFolder

_NUM_SALTS = 16


def salted_join(
    stream_df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join a stream to a much smaller lookup table, salting on the stream's `guid` column.

    Spark does not handle join skew in streaming queries, so each lookup row is replicated across several tasks.
    """
    salted_stream = stream_df.withColumn(
        "_salt", expr(f"pmod(hash(guid), {_NUM_SALTS})")
    )
    salted_lookup = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {_NUM_SALTS - 1}))")
    )
    return salted_stream.join(salted_lookup, [*join_keys, "_salt"]).drop("_salt")


class StreamingReport:
    """Base class for a report stored under `root`. `follow` starts its streaming query and `read` returns its data.

    With an `interval` such as '1 minute', the query runs until it is stopped. Without one, it processes all
    available data and terminates, which suits scheduled jobs.
    """

    def __init__(self, spark: SparkSession, root: str, interval: str | None = None):
        self.spark = spark
        self.root = root
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        # A query copies the session config when it starts, so other queries in the session are not affected.
        with settings(self.spark, get_stream_defaults(self.spark)):
            return (
                writer.option("checkpointLocation", f"{self.root}/checkpoint")
                .trigger(**self._trigger)
                .start()
            )

    def _once_per_batch(
        self,
        stream_df: DataFrame,
        output: VersionedFolder,
        process_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Call `process_batch` for each batch not yet applied. It must publish to `output` under the batch ID."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            if output.has_applied(batch_id):
                # The query stopped between our commit and Spark's. Consume the batch so the state store is updated.
                batch_df.write.format("noop").mode("append").save()
            else:
                process_batch(batch_df, batch_id)

        return self._start(
            stream_df.writeStream.outputMode("update").foreachBatch(on_batch)
        )

    def _upsert_into(
        self, table: KeyedTable, aggregated_df: DataFrame
    ) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation into `table`."""
        return self._once_per_batch(aggregated_df, table.folder, table.upsert)

    def _add_into(
        self,
        table: KeyedTable,
        stream_df: DataFrame,
        aggregate_batch: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Aggregate each batch of new rows and add the result to the running totals in `table`."""

        def add_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_folder(self.spark, "batch") as temp_folder:
                table.add(
                    write_table(
                        aggregate_batch(self._as_table(batch_df, temp_folder)),
                        f"{temp_folder}/sums",
                    ),
                    batch_id,
                )

        return self._once_per_batch(stream_df, table.folder, add_batch)

    def _as_table(self, batch_df: DataFrame, temp_folder: str) -> DataFrame:
        """Materialize a batch and read it back in the report's own session, for joins with large tables.

        Adaptive query execution is disabled in stateful streams, so Spark could otherwise neither handle
        skewed keys nor detect that the batch is small enough to broadcast and avoid shuffling the other side.
        """
        compressed_writer(batch_df).parquet(f"{temp_folder}/batch")
        return self.spark.read.schema(batch_df.schema).parquet(f"{temp_folder}/batch")
