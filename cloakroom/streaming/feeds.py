"""Tokenize files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cloakroom.jobs.feeds import list_landed_files, tokenize_landed_files
from cloakroom.providers.base import TokenProvider
from cloakroom.sinks.tables import VersionedTable
from cloakroom.storage import AnyPath, shared_folder
from cloakroom.streaming.runner import StreamRunner


def watch_landing(
    specs: DataFrame,
    input_dir: AnyPath,
    output_dir: AnyPath,
    provider: TokenProvider,
    status_table: VersionedTable,
    runner: StreamRunner,
) -> StreamingQuery:
    """Tokenize each configured file once it appears under ``input_dir``, and append its report to ``status_table``.

    Files must arrive by an atomic rename. In each micro-batch, tasks check for files that have no status yet. Spark's
    file source would instead list the whole folder and skip names starting with ``_`` or ``.``. Large files are
    still split across tasks. A failed file has its status recorded and does not stop the stream.
    """
    spark = specs.sparkSession

    def process_batch(_: DataFrame, batch_name: str) -> None:
        if status_table.has(batch_name):
            return
        pending_specs = specs.join(status_table.read(), "file_id", "left_anti")
        with shared_folder(spark).staging() as scratch:
            listing = list_landed_files(pending_specs, input_dir, scratch)
            if listing.missing < listing.count:
                available = listing.present(scratch)
                ready_specs = specs.join(available.files, "file_id", "left_semi")
                run = tokenize_landed_files(
                    ready_specs,
                    input_dir,
                    output_dir,
                    provider,
                    check=False,
                    listed=available,
                )
                status_table.append(run.report, batch_name)

    return runner.start(
        spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        ),
        process_batch,
    )
