"""Raw input sources: a folder of files or caller-provided DataFrames."""

from collections.abc import Iterable, Mapping
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.files import FORMATS, load_file
from tillcast.sources.filesystem import Folder
from tillcast.sources.schemas import (
    MALFORMED_COLUMN,
    RAW_SCHEMAS,
    ParseOptions,
    conform_to_schema,
)


class RawInputs(Protocol):
    """Interface for reading raw input tables by name."""

    spark: SparkSession

    def has(self, table: str) -> bool: ...

    def read(self, table: str, marked: bool = False) -> DataFrame:
        """Read a raw input table with its declared schema.

        Malformed rows are all null; set ``marked`` to include their raw text as ``malformed_row``.
        """


class InputFolder:
    """A folder of raw inputs, named ``<table>.<extension>`` unless overridden in ``file_names``."""

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        file_names: Mapping[str, str] | None = None,
        spellings: ParseOptions = ParseOptions(),
    ):
        self.spark = spark
        self.uri = uri
        self.spellings = spellings
        self._file_names = dict(file_names or {})
        _validate_table_names(self._file_names)

    def has(self, table: str) -> bool:
        return bool(self._candidates(table))

    def read(self, table: str, marked: bool = False) -> DataFrame:
        names = self._candidates(table)
        if not names:
            raise FileNotFoundError(
                f"No file {table}.({'|'.join(FORMATS)}) in {self.uri}"
            )
        if len(names) > 1:
            raise ValueError(
                f"Several files hold {table} in {self.uri}: {', '.join(names)}"
            )
        return load_file(
            self.spark, self.uri, names[0], RAW_SCHEMAS[table], self.spellings, marked
        )

    @cached_property
    def _listing(self) -> list[str]:
        return Folder(self.spark, self.uri).names()

    def _candidates(self, table: str) -> list[str]:
        if table in self._file_names:
            return [self._file_names[table]]
        expected_names = {f"{table}.{extension}" for extension in FORMATS}
        return [name for name in self._listing if name.lower() in expected_names]


class InputFrames:
    """Raw inputs provided as DataFrames, such as catalog tables. ``None`` marks a missing input."""

    def __init__(self, spark: SparkSession, **tables: DataFrame | None):
        self.spark = spark
        self._tables = tables
        _validate_table_names(tables)

    def has(self, table: str) -> bool:
        return self._tables.get(table) is not None

    def read(self, table: str, marked: bool = False) -> DataFrame:
        if not self.has(table):
            raise ValueError(f"The input {table} wasn't given")
        df = conform_to_schema(self._tables[table], RAW_SCHEMAS[table], table)
        return df if marked else df.drop(MALFORMED_COLUMN)


def _validate_table_names(tables: Iterable[str]) -> None:
    if unknown := sorted(set(tables) - RAW_SCHEMAS.keys()):
        raise ValueError(f"No such input table: {', '.join(unknown)}")
