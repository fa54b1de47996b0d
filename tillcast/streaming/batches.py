"""File stream sources and exactly-once micro-batch writes to output tables."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillcast.sources.csv import read_csv
from tillcast.sources.files import JSON_OPTIONS, with_corrupt_record_column
from tillcast.sources.outputs import OutputFolder, Update
from tillcast.sources.schemas import RAW_SCHEMAS, ParseOptions, conform_to_schema

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class StreamSource:
    """A stream of raw input rows, or of paths to the CSV files that contain them."""

    stream: DataFrame
    table: str
    spellings: ParseOptions = ParseOptions()
    lists_csv_files: bool = False

    def rows(self, batch_df: DataFrame) -> DataFrame:
        """Conform a micro-batch to the input's declared schema, flagging malformed rows."""
        schema = RAW_SCHEMAS[self.table]
        if self.lists_csv_files:
            paths = [file.path for file in batch_df.filter("length > 0").collect()]
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            batch_df = (
                read_csv(batch_df.sparkSession, paths)
                if paths
                else batch_df.select(null_columns).limit(0)
            )
        return conform_to_schema(batch_df, schema, self.table, self.spellings)


def read_input_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    spellings: ParseOptions = ParseOptions(),
) -> StreamSource:
    """Stream raw input files from a folder, parsing them the same way as the batch jobs."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "csv":
        files_df = reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA).select(
            "path", "length"
        )
        return StreamSource(files_df, table, spellings, lists_csv_files=True)
    if file_format == "json":
        json_df = reader.json(
            folder, with_corrupt_record_column(RAW_SCHEMAS[table]), **JSON_OPTIONS
        )
        return StreamSource(json_df, table, spellings)
    return StreamSource(
        reader.load(folder, file_format, RAW_SCHEMAS[table]), table, spellings
    )


def build_batch_writer(
    feed: StreamSource,
    output: OutputFolder,
    stream_name: str,
    process_batch: Callable[[DataFrame, Update], None],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``process_batch``.

    The caller must set a trigger and start the query.

    Spark can replay the last batch after a restart. The batch ID is committed with the batch's
    writes, so a committed batch is never applied twice. Batch IDs are only valid for their own
    checkpoint, so the checkpoint is stored in the output folder and the stream fails if it is lost.
    """
    checkpoint = output.root.child(f"_checkpoints/{stream_name}")

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        update = Update(output)
        stream_id = json.loads(checkpoint.read_text("metadata"))["id"]
        last_commit = update.progress.get(
            stream_name, {"stream_id": stream_id, "batch": -1}
        )
        if last_commit["stream_id"] != stream_id:
            raise RuntimeError(
                f"{checkpoint.uri} isn't the checkpoint that made the stored tables"
            )
        if batch_id > last_commit["batch"]:
            process_batch(feed.rows(batch_df), update)
            update.progress[stream_name] = {"stream_id": stream_id, "batch": batch_id}
            update.publish()

    writer = feed.stream.writeStream.foreachBatch(process_batch_once)
    return writer.option("checkpointLocation", checkpoint.uri)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch across writes. Lost partitions are recomputed from its source files."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query until all available data is processed, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
