"""Column expressions for documents, and helpers that add columns without name collisions."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1
ROW_KEY = ("doc", "variant")


def row_key() -> list[Column]:
    """Return the composite row key: the id (nulls last) and a text hash, as ids may repeat."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("doc"),
        F.xxhash64(text_bytes()).alias("variant"),
    ]


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def text_digest() -> Column:
    """Return the text's SHA-256 digest truncated to 16 bytes, to identify it within a corpus."""
    return F.unhex(F.substring(F.sha2(text_bytes(), 256), 1, 32)).alias("digest")


def valid_text() -> Column:
    """Return the text with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.length(text_bytes()))).first()[0] or 0


def unique_column_name() -> str:
    return f"column_{uuid.uuid4().int}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_name = unique_column_name()
    struct_df = df.withColumn(temp_name, struct)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def with_lookup_row(
    docs: DataFrame,
    lookup_df: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Left join ``lookup_df`` to ``docs``, then call ``transform`` with the result and matched row.

    ``lookup_df`` must have at most one row per :func:`row_key`. The matched row is passed as a
    struct column, which is null for unmatched documents.
    """
    temp_name = unique_column_name()
    lookup_row = F.col(temp_name)
    condition = [
        column == lookup_row[field] for column, field in zip(row_key(), ROW_KEY)
    ]
    joined_df = docs.join(
        lookup_df.select(F.struct("*").alias(temp_name)), condition, "left"
    )
    return transform(joined_df, lookup_row).drop(temp_name)
