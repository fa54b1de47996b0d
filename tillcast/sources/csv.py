"""CSV reader that isolates malformed lines so they don't corrupt other rows.

Spark's built-in reader needs ``multiLine`` to parse values containing line breaks. In that mode it
reads each file in a single task, and an unclosed quote consumes the rest of the file. This reader
always splits files by line and merges lines only when they form one complete row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.execution import broadcast_if_small, stage
from tillcast.functions import ColumnOrName, as_column
from tillcast.sources.schemas import MALFORMED_COLUMN

MAX_LINES_PER_ROW = 10_000

# RFC 4180, except that spaces may surround quotes and a quote inside an unquoted field is literal.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf' *+(?:"{_QUOTED_CONTENT_PATTERN}" *+|(?!")[^,]*+)'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_FIELD_PATTERN},)*+ *+"{_QUOTED_CONTENT_PATTERN}'
_ENDS_IN_QUOTES_PATTERN = rf"^{_UNCLOSED_QUOTE_PATTERN}\z"
_STAYS_IN_QUOTES_PATTERN = (
    rf'^{_QUOTED_CONTENT_PATTERN}(?:" *+,{_UNCLOSED_QUOTE_PATTERN})?\z'
)
_LINE_KEY = ["file", "line_no"]


def read_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read CSV files that share a header as strings, skipping blank lines and unnamed columns.

    A line that doesn't belong to a row with the header's field count becomes a row of nulls, with
    its raw text in ``malformed_row``. The same applies to a line with an unclosed quote, unless the
    following lines close it, complete the row, and aren't mostly complete rows themselves.

    Raises:
        ValueError: The header is missing, or a file's header differs from the first file's.
    """
    lines = spark.read.text(paths, lineSep="\n").select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
    )
    first_line = (
        lines.filter(~_is_blank())
        .select(_strip_carriage_return(), _parse_fields(_strip_carriage_return()))
        .first()
    )
    if first_line is None:
        raise ValueError(f"{paths} has no header")
    header, column_names = first_line
    if _has_one_row_per_line(lines, header):
        rows = lines.filter(_strip_carriage_return() != header)
    else:
        rows = _merge_multiline_rows(
            _drop_headers(_with_line_numbers(lines), header), len(column_names)
        )
    # Filters and projections can't be pushed through stack(), so each row is split only once.
    split_once = F.stack(F.lit(1), split_fields("value", len(column_names))).alias(
        "fields"
    )
    fields = F.col("fields")
    return (
        rows.filter(~_is_blank())
        .select(_strip_carriage_return().alias("value"))
        .select("value", split_once)
        .select(
            *(
                F.get(fields, index).alias(name)
                for index, name in enumerate(column_names)
                if name
            ),
            F.when(fields.isNull(), F.col("value")).alias(MALFORMED_COLUMN),
        )
        .withColumns(
            {name: field_value(quoted_column(name)) for name in column_names if name}
        )
    )


def split_fields(row: ColumnOrName, count: int) -> Column:
    """Split a row into raw fields, returning null unless it has exactly ``count`` valid fields."""
    row = as_column(row)
    is_unquoted = ~row.contains('"')
    comma_count = F.octet_length(row) - F.octet_length(F.replace(row, F.lit(",")))
    return F.when(is_unquoted & (comma_count == count - 1), F.split(row, ",")).when(
        ~is_unquoted
        & row.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}\z"),
        _extract_raw_fields(row),
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null unless it is quoted."""
    trimmed = F.trim(field)
    unquoted = F.replace(
        F.substring(trimmed, 2, F.length(trimmed) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(trimmed.startswith('"'), unquoted).when(field != "", field)


def quoted_column(name: str) -> Column:
    """Return a backtick-quoted column reference, so the name may contain any character."""
    return F.col(f"`{name.replace('`', '``')}`")


def _extract_raw_fields(row: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(row, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )


def _parse_fields(row: Column) -> Column:
    return F.transform(_extract_raw_fields(row), field_value)


def _strip_carriage_return() -> Column:
    value = F.col("value")
    return F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )


def _is_blank() -> Column:
    return F.trim("value").isin("", "\r")


def _ends_in_quotes() -> Column:
    return F.col("value").contains('"') & F.col("value").rlike(_ENDS_IN_QUOTES_PATTERN)


def _has_one_row_per_line(lines: DataFrame, header: str) -> bool:
    """Check whether lines can be parsed in any order, which avoids having to number them."""
    is_simple_file = (F.count_if(_strip_carriage_return() == header) == 1) & ~F.bool_or(
        _ends_in_quotes()
    )
    files = (
        lines.filter(~_is_blank()).groupBy("file").agg(is_simple_file.alias("is_plain"))
    )
    return files.filter("not is_plain").isEmpty()


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``: the position within a split plus the line counts of preceding splits."""
    indexed_lines = stage(lines.withColumn("serial", F.monotonically_increasing_id()))
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("file").orderBy("split")
    )
    offsets = stage(
        indexed_lines.groupBy("file", "split").agg(
            (running_count - F.max("serial")).alias("shift")
        )
    )
    return indexed_lines.join(
        broadcast_if_small(offsets, offsets.count()), ["file", "split"]
    ).select("file", (F.col("serial") + F.col("shift")).alias("line_no"), "value")


def _drop_headers(lines: DataFrame, header: str) -> DataFrame:
    first_line = F.min(
        F.struct("line_no", _strip_carriage_return().alias("text"))
    ).alias("first")
    headers = stage(
        lines.filter(~_is_blank())
        .groupBy("file")
        .agg(first_line)
        .select("file", "first.*")
    )
    file_if_mismatched = F.when(F.col("text") != header, F.col("file"))
    header_count, mismatched_file = headers.agg(
        F.count("*"), F.min(file_if_mismatched)
    ).first()
    if mismatched_file is not None:
        raise ValueError(f"{mismatched_file} doesn't begin with the header {header}")
    return lines.join(broadcast_if_small(headers, header_count), _LINE_KEY, "left_anti")


def _merge_multiline_rows(lines: DataFrame, field_count: int) -> DataFrame:
    """Merge the lines of each multiline row into a single ``value``."""
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"], "\n"
    )
    is_interior = F.expr("first < line_no and line_no < last")
    # With only one or two columns, any line of free text looks like a complete row.
    is_complete_row = (
        F.lit(field_count > 2)
        & split_fields(_strip_carriage_return(), field_count).isNotNull()
    )
    is_complete_row &= F.col("value").rlike(rf"^{_QUOTED_CONTENT_PATTERN}\z")
    mostly_complete_rows = 2 * F.count_if(is_interior & is_complete_row) > F.count_if(
        is_interior
    )
    merged = stage(
        _find_quoted_spans(lines)
        .withColumn("line_no", F.explode(F.sequence("first", "last")))
        .join(lines, _LINE_KEY)
        .groupBy("file", "first", "last")
        .agg(text.alias("value"), mostly_complete_rows.alias("swallows_rows"))
        .filter(
            split_fields(_strip_carriage_return(), field_count).isNotNull()
            & ~F.col("swallows_rows")
        )
    )
    line_count = merged.agg(F.sum(F.expr("last - first + 1"))).first()[0] or 0

    def explode_line_keys(spans: DataFrame, start_line: Column) -> DataFrame:
        line_keys = spans.select(
            "file", F.explode(F.sequence(start_line, "last")).alias("line_no")
        )
        return broadcast_if_small(line_keys, line_count)

    # A line that closes one row's quoted field can also appear to open another.
    candidates = merged.withColumn("line_no", F.col("first"))
    unambiguous = candidates.join(
        explode_line_keys(merged, F.col("first") + 1), _LINE_KEY, "left_anti"
    )
    ambiguous = candidates.join(
        explode_line_keys(unambiguous, F.col("first")), _LINE_KEY, "left_anti"
    )
    multiline_rows = stage(
        unambiguous.unionByName(
            ambiguous.join(
                _resolve_overlapping_spans(ambiguous), _LINE_KEY, "left_semi"
            )
        )
    )
    single_line_rows = lines.join(
        explode_line_keys(multiline_rows, F.col("first")), _LINE_KEY, "left_anti"
    )
    return single_line_rows.select("value").union(multiline_rows.select("value"))


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Select non-overlapping spans as a sequential parser would and return their start lines."""

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        is_disjoint = span["first"] > F.element_at(acc, -1)["last"]
        return F.when(is_disjoint, F.array_append(acc, span)).otherwise(acc)

    sorted_spans = F.sort_array(F.collect_list(F.struct("first", "last")))
    start_lines = F.aggregate(
        sorted_spans, F.array(F.get(sorted_spans, 0)), append_if_disjoint
    )["first"]
    return spans.groupBy("file").agg(F.explode(start_lines).alias("line_no"))


def _find_quoted_spans(lines: DataFrame) -> DataFrame:
    """Pair each line that has an unclosed quote with the next line that exits the quoted state.

    The search runs over overlapping pages of lines so that no task has to sort an entire file.
    """
    page = F.expr(f"line_no div {MAX_LINES_PER_ROW}")
    closes_quote = F.col("value").contains('"') & ~F.col("value").rlike(
        _STAYS_IN_QUOTES_PATTERN
    )
    desc_window = Window.partitionBy("file", "page").orderBy(F.desc("line_no"))
    end_line = F.min(F.when(F.col("leaves"), F.col("line_no")))
    return (
        lines.select(
            *_LINE_KEY, _ends_in_quotes().alias("opens"), closes_quote.alias("leaves")
        )
        .filter("opens or leaves")
        .withColumn("page", F.explode(F.array(page, page - 1)))
        .withColumn(
            "last",
            end_line.over(desc_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(F.col("opens") & (F.col("page") == page))
        .filter(F.col("last") - F.col("line_no") < MAX_LINES_PER_ROW)
        .select("file", F.col("line_no").alias("first"), "last")
    )
