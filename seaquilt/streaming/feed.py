"""Structured Streaming source for daily effort files."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from seaquilt.sources.effort import (
    CSV_OPTIONS,
    DAILY_COLUMNS,
    daily_folder,
    parse_lines,
    usable,
    with_source_file,
)
from seaquilt.streaming.table import BatchTable


class FeedConfig(NamedTuple):
    """Settings for streaming daily files from ``folder`` (default: ``<data_dir>/effort_raw``).

    ``columns`` lists the CSV header columns, all read as strings. If ``poll_seconds`` is set, the
    job polls continuously. Otherwise it processes the files added since its last run and exits.

    With ``compact``, the output is merged into one version on exit, so any tool can read it through
    the product's pointer file. This rewrites the whole table, so use it only occasionally.
    """

    folder: str | None = None
    columns: Sequence[str] = DAILY_COLUMNS
    files_per_batch: int = 32
    poll_seconds: int | None = None
    compact: bool = False

    def parsed_lines(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return a streaming DataFrame of the input lines with their parsed values."""
        lines_df = (
            spark.readStream.schema(
                ", ".join(f"{name} string" for name in self.columns)
            )
            .options(maxFilesPerTrigger=self.files_per_batch, **CSV_OPTIONS)
            .csv(self.folder or daily_folder(data_dir))
        )
        return parse_lines(with_source_file(lines_df))

    def effort(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return a streaming DataFrame of valid effort rows."""
        return usable(self.parsed_lines(spark, data_dir))

    def follow(
        self,
        stream_df: DataFrame,
        table: BatchTable,
        process_batch: Callable[[DataFrame, int], object],
    ) -> DataFrame:
        """Run ``process_batch`` on each micro-batch, then return the contents of ``table``.

        The checkpoint is stored with the table. On restart, an interrupted batch is replayed with
        the same ID. Apply filters and joins to ``stream_df``, because Catalyst cannot optimize
        across the ``foreachBatch`` boundary.
        """
        writer = stream_df.writeStream.foreachBatch(process_batch)
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        query = writer.option(
            "checkpointLocation", f"{table.folder}/_checkpoint"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.compact:
            table.compact()
        return table.read()


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch that feeds multiple tables, so its source files are read only once."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
