"""Load and save tables, inferring the format from the file extension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.sources.csv import read_csv
from tillcast.sources.filesystem import Folder
from tillcast.sources.inference import cast_to_inferred_types
from tillcast.sources.schemas import MALFORMED_COLUMN, ParseOptions, conform_to_schema

FORMATS = ("csv", "parquet", "json", "orc")
JSON_OPTIONS = {"columnNameOfCorruptRecord": MALFORMED_COLUMN}

# By default Spark's text writers truncate timestamps to milliseconds, and its CSV writer trims
# whitespace and escapes quotes with a backslash.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_RFC_4180_OPTIONS = {"header": "true", "escape": '"'}
_WRITE_OPTIONS = {
    "csv": _RFC_4180_OPTIONS | _TIMESTAMP_OPTIONS | _PRESERVE_WHITESPACE_OPTIONS,
    "json": _TIMESTAMP_OPTIONS,
}

# Gzip files aren't splittable, so keep the part files small.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": "500000",
}
_ZSTD_OPTIONS = {"compression": "zstd"}
_COMPRESSION_OPTIONS = {
    "csv": _GZIP_OPTIONS,
    "json": _GZIP_OPTIONS,
    "parquet": _ZSTD_OPTIONS,
    "orc": _ZSTD_OPTIONS,
}


def infer_file_format(name: str) -> str:
    """Infer the file format from the extension, ignoring case."""
    _, dot, extension = name.lower().rpartition(".")
    if not dot or extension not in FORMATS:
        raise ValueError(
            f"Unsupported file extension in {name!r}; use one of {', '.join(FORMATS)}"
        )
    return extension


def load_file(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | None = None,
    parse_options: ParseOptions = ParseOptions(),
    marked: bool = False,
) -> DataFrame:
    """Load a file, or a folder of part files, from a local folder or URI.

    If a schema is given, columns are selected by name and cast to it. Otherwise types are inferred,
    which takes an extra pass for CSV and JSON Lines. A row that is malformed or fails a cast is
    kept as a row of nulls; set ``marked`` to include its raw text as ``malformed_row``.

    Raises:
        ValueError: The extension is unsupported, or the file is missing a schema column.
        FileNotFoundError: The file doesn't exist.
    """
    source = Folder(spark, folder)
    file_format = infer_file_format(name)
    path = source.path(name)
    if not source.has(name):
        raise FileNotFoundError(f"No such input file: {path}")
    if file_format == "csv":
        df = read_csv(spark, path)
        df = cast_to_inferred_types(df, parse_options) if schema is None else df
    elif file_format == "json":
        df = spark.read.json(
            path, schema and with_corrupt_record_column(schema), **JSON_OPTIONS
        )
    else:
        df = spark.read.load(path, file_format)
    df = df if schema is None else conform_to_schema(df, schema, path, parse_options)
    return df if marked else df.drop(MALFORMED_COLUMN)


def save_file(df: DataFrame, folder: str, name: str, compress: bool = False) -> None:
    """Save a DataFrame as a new folder of part files readable by :func:`load_file`.

    With ``compress``, CSV and JSON Lines use gzip, and the other formats use zstd.
    """
    file_format = infer_file_format(name)
    path = Folder(df.sparkSession, folder).path(name)
    options = _WRITE_OPTIONS.get(file_format, {}) | (
        _COMPRESSION_OPTIONS[file_format] if compress else {}
    )
    df.write.options(**options).save(path, file_format)


def with_corrupt_record_column(schema: StructType) -> StructType:
    """Return a copy of the schema with the corrupt record column for Spark's JSON reader."""
    return StructType(list(schema)).add(MALFORMED_COLUMN, "string")
