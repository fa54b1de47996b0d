"""Intermediate tables staged in the shared checkpoint folder and deleted when no longer needed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillcast.execution import create_temp_folder
from tillcast.sources.filesystem import TemporaryFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes, so the writer must check the row group size every few rows.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Workspace:
    """Stages DataFrames as Parquet so they survive executor loss, and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._staged: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        for df in list(self._staged):
            self.discard(df)

    def stage(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``df``, then delete the staged ``replacing``, which must not be read again."""
        folder = create_temp_folder(self._spark)
        staged_df = _materialize_to_parquet(df, folder)
        self._staged[staged_df] = folder
        if replacing is not None:
            self.discard(replacing)
        return staged_df

    def discard(self, staged_df: DataFrame) -> None:
        self._staged.pop(staged_df).remove()


def keep(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet and retain it until the application ends."""
    return _materialize_to_parquet(df, create_temp_folder(df.sparkSession))


def _materialize_to_parquet(df: DataFrame, folder: TemporaryFolder) -> DataFrame:
    spark, path = df.sparkSession, folder.path("rows")
    with _shuffle_cleanup_enabled(spark):
        df.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
