"""Readers for raw CSV files with a header, one record per line and a per-file column layout.

Spark's CSV reader maps columns by position and applies one schema to all files, so it would
silently misalign columns when layouts differ. These readers locate the nine flight columns from
each file's own header. Input is either file paths or table rows (``csv_text``).
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    inline,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StringType

from offblock import files
from offblock.functions.parsing import (
    split_csv_line,
    pushdown_barrier,
    parse_double,
    unquote,
    to_exact_integer,
)
from offblock.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from offblock.sources.tables import file_stream_reader

# Key columns that identify a source line. The readers include them on request.
LINE_KEY = ("file_id", "line_no")

# Two delivered files are duplicates if and only if these columns match.
FINGERPRINT_COLUMNS = ("file_name", "bytes", "digest")

# Files larger than _BLOCK_BYTES are split into blocks of _BLOCK_LINES lines (roughly that size).
_BLOCK_BYTES = 256 << 10
_BLOCK_LINES = 2000


def with_fingerprint(files_df: DataFrame) -> DataFrame:
    """Add the ``FINGERPRINT_COLUMNS`` used to compare files without shuffling their contents."""
    return files_df.withColumns(
        {"bytes": octet_length("csv_text"), "digest": sha2("csv_text", 256)}
    )


def parse_header_names() -> Column:
    """Parse the column names from the first line of ``csv_text`` without splitting the rest."""
    first_line = regexp_extract("csv_text", r"(?s)\A(.*?)(?:\r?\n|\z)", 1)
    return _split_header(first_line)


def split_into_blocks(files_df: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with blocks of ``lines``, the ``header`` line and its column ``names``.

    A small file becomes a single block and is not shuffled. A large file is split into multiple
    blocks, each starting at offset ``first_line``, which are rebalanced across tasks.
    """
    metadata_columns = [name for name in files_df.columns if name != "csv_text"]

    def split_lines(condition: Column) -> DataFrame:
        lines = split(replace("csv_text", lit("\r\n"), lit("\n")), "\n")
        split_df = files_df.filter(condition).select(
            *metadata_columns, lines.alias("lines")
        )
        return split_df.withColumns({"header": col("lines")[0], "first_line": lit(0)})

    is_large = octet_length("csv_text") > _BLOCK_BYTES
    offsets = sequence(lit(0), size("lines") - 1, lit(_BLOCK_LINES))
    blocks = inline(transform(offsets, _slice_block))
    rebalanced_df = (
        split_lines(is_large)
        .select(*metadata_columns, "header", blocks)
        .hint("rebalance")
    )
    return (
        split_lines(~is_large)
        .unionByName(rebalanced_df)
        .withColumn("names", _split_header(col("header")))
    )


def explode_block_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per ``line``, with its ``line_no`` in the file (header is 0)."""
    lines = blocks.select("*", posexplode_outer("lines").alias("line_no", "line")).drop(
        "lines"
    )
    return lines.withColumn("line_no", col("first_line") + col("line_no"))


def is_record() -> Column:
    """Return whether ``line`` is neither blank nor equal to its file's ``header``."""
    line = col("line")
    # Plain equality would make Spark add a null check on the header, splitting the file again.
    return (line != "") & ~line.eqNullSafe(col("header"))


def parse_deliveries(
    files_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse the file contents in ``csv_text`` into typed flight records.

    Empty, missing and unparsable fields become null; blank lines and headers are skipped.
    ``extra_columns`` lists file-level columns, or ``line_no``, to pass through to each record.
    """
    return _parse_flight_fields(
        explode_block_lines(_with_column_positions(split_into_blocks(files_df))),
        extra_columns,
    )


def read_raw_csv(
    spark: SparkSession, path: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read a CSV file, directory or glob using the parsing rules of ``parse_deliveries``.

    Files are grouped into layouts by their first line only. Each layout is scanned once with fixed
    column positions. Large files are split across tasks, and no join or shuffle is needed.

    ``extra_columns`` may include ``file_id`` (the file path) and ``line_no``. An input split does
    not know its line offset, so ``line_no`` is a hash of the line: it is independent of how the
    file is split, and duplicate lines in a file get the same value.
    """
    if not path:
        raise ValueError("an input path is required")
    paths_by_header = defaultdict(list)
    for file_path, header in files.read_first_lines(
        spark, spark.read.text(path).inputFiles()
    ).items():
        paths_by_header[header].append(file_path)
    headers = spark.createDataFrame(pa.table({"header": list(paths_by_header) or [""]}))
    layouts = _with_column_positions(
        headers.withColumn("names", _split_header(col("header")))
    ).collect()
    scans = (
        spark.read.text(paths_by_header[header]).select(
            col("value").alias("line"),
            col("_metadata.file_path").alias("file_id"),
            xxhash64("value").alias("line_no"),
            lit(header).alias("header"),
            lit(positions).alias("positions"),
        )
        for header, positions in layouts
    )
    return _parse_flight_fields(reduce(DataFrame.union, scans), extra_columns)


def stream_raw_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream new files from a directory, recursively, in the layout of the ``flight_files`` table.

    Each file is read as a single value, so this suits frequent small deliveries. Use
    ``read_raw_csv`` for files larger than a few hundred megabytes.
    """
    return (
        file_stream_reader(spark)
        .text(input_dir, wholetext=True, recursiveFileLookup=True)
        .select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_name").alias("file_name"),
            col("value").alias("csv_text"),
        )
    )


def _slice_block(start: Column) -> Column:
    lines = F.slice("lines", start + 1, _BLOCK_LINES)
    return struct(start.alias("first_line"), lines.alias("lines"))


def _split_header(header: Column) -> Column:
    return transform(split_csv_line(header), unquote)


def _with_column_positions(df: DataFrame) -> DataFrame:
    """Add the zero-based position of each flight column in the header, or -1 if it is missing."""
    positions = [
        (array_position("names", name) - 1).cast("int") for name in FLIGHT_COLUMNS
    ]
    return df.withColumn("positions", array(*positions)).drop("names")


def _parse_flight_fields(lines: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    records = lines.filter(is_record()).withColumn(
        "fields", split_csv_line(col("line"))
    )
    records = records.withColumns(
        {
            name: unquote(get("fields", col("positions")[index]))
            for index, name in enumerate(FLIGHT_COLUMNS)
        }
    )
    numeric_columns = [
        field.name for field in FLIGHT_SCHEMA if field.dataType != StringType()
    ]
    records = records.withColumns(
        {name: parse_double(col(name)) for name in numeric_columns}
    )

    def cast_to_schema_type(name: str) -> Column:
        value = col(name)
        data_type = FLIGHT_SCHEMA[name].dataType
        if data_type == StringType():
            return when(value != "", value)
        return to_exact_integer(value) if data_type == IntegerType() else value

    return records.select(
        *extra_columns,
        pushdown_barrier(
            *(cast_to_schema_type(name).alias(name) for name in FLIGHT_COLUMNS)
        )
    )
