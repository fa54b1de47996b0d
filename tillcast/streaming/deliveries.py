"""Streaming ingestion of delivered history files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillcast.jobs.deliveries import build_delivery_writes
from tillcast.sources.deliveries import parse_lines
from tillcast.sources.outputs import OutputFolder, Update
from tillcast.streaming.batches import StreamSource, build_batch_writer, cached


def ingest_lines(lines: StreamSource, output: OutputFolder) -> DataStreamWriter:
    """Parse delivered lines, appending valid rows to the typed raw table and quarantining the rest."""

    def process_batch(batch_df: DataFrame, update: Update) -> None:
        with cached(parse_lines(batch_df)) as parsed_df:
            update.write(*build_delivery_writes(parsed_df))

    return build_batch_writer(lines, output, "delivery_stream", process_batch)
