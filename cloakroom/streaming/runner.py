"""Run streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cloakroom.session import session_settings
from cloakroom.sinks.tables import KeyedTable
from cloakroom.sources.tables import SCHEMAS
from cloakroom.storage import AnyPath, Location

# State grows with the number of tokens, so store it on disk rather than the heap unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark ignores files over a week older than the newest one, such as files restored from an archive.
_UNLIMITED_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession, folder: AnyPath, file_format: str, schema: str
) -> DataFrame:
    """Stream files recursively from ``folder``, regardless of file age."""
    path = Location(spark, folder).literal
    return spark.readStream.load(
        path,
        file_format,
        schema,
        recursiveFileLookup=True,
        maxFileAge=_UNLIMITED_FILE_AGE,
    )


def table_stream(spark: SparkSession, folder: AnyPath, table_name: str) -> DataFrame:
    """Stream Parquet files from ``folder`` using a standard table's declared schema."""
    return file_stream(spark, folder, "parquet", SCHEMAS[table_name])


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a given checkpoint directory and trigger interval.

    Without an ``interval`` such as ``"5 minutes"``, the query processes the available data and stops.
    ``state_partitions`` is fixed when a stream first starts and defaults to the session's shuffle partitions.
    """

    checkpoint_dir: AnyPath
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch's new or updated rows and its batch name.

        A replayed batch keeps its name. A stream started from a fresh checkpoint directory gets new names.
        """
        spark = stream_df.sparkSession
        stream_id_file = Location(spark, self.checkpoint_dir) / "stream_id"
        if not stream_id_file.exists():
            stream_id_file.write_text(uuid.uuid4().hex[:12])
        stream_id = stream_id_file.read_text()

        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    batch_df, f"{stream_id}-{batch_id:08d}"
                )
            )
            .option("checkpointLocation", str(stream_id_file.parent / "progress"))
            .trigger(
                **(
                    {"processingTime": self.interval}
                    if self.interval
                    else {"availableNow": True}
                )
            )
        )
        settings = {
            key: spark.conf.get(key, None) or default
            for key, default in _STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A streaming query copies the session config when it starts.
        with session_settings(spark, settings):
            return writer.start()

    def upsert(
        self, aggregated_df: DataFrame, table: KeyedTable, keep: Column | None = None
    ) -> StreamingQuery:
        """Upsert a streaming aggregate into ``table``, retaining only rows that satisfy ``keep`` if it is given."""

        def write_batch(batch_df: DataFrame, batch_name: str) -> None:
            if table.has(batch_name):
                advance_state(batch_df)
            else:
                table.apply(batch_df, batch_name, keep)

        return self.start(aggregated_df, write_batch)


def advance_state(replayed_df: DataFrame) -> None:
    """Run an already written batch through the noop sink, since Spark only updates state when a batch is computed."""
    replayed_df.write.format("noop").mode("append").save()
