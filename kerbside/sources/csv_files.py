"""Read directories of CSV files whose headers differ in order, spelling and extra columns.

Spark's CSV reader applies one header to all files by position, which silently misaligns columns.
This module resolves column positions from each file's header, then reads all files in a single
splittable scan, extracting each line's fields using the positions for its file.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.parsing import is_blank, split_fields, unquote
from kerbside.operators.joins import sized_lookup_join
from kerbside.operators.prepare import conform_schema, normalized_name
from kerbside.sources.filesystem import FileEntry, FileSystemClient, map_concurrently
from kerbside.sources.tables import UNLIMITED_FILE_AGE
from kerbside.workspace import create_local_dataframe, materialize_as_parquet

log = logging.getLogger(__name__)

CSV_SUFFIX = ".csv"

# Spark's readers treat files with these prefixes as metadata and will not open them.
_HIDDEN_PREFIXES = ("_", ".")


def list_csv_files(spark: SparkSession, directory: str) -> list[FileEntry]:
    """List the ``*.csv`` files in a directory, ignoring subdirectories such as archives."""
    return [
        file
        for file in FileSystemClient(spark).files_in(directory)
        if file.name.endswith(CSV_SUFFIX)
    ]


def scan_csv(
    spark: SparkSession,
    source: str | Sequence[FileEntry],
    schema: StructType,
    row_id: str | None = None,
) -> DataFrame:
    """Read a directory or list of CSV files into ``file_name`` and typed columns.

    Files that are empty, hidden, or have missing or duplicate ``schema`` columns are logged and
    skipped. In other files, each non-blank line after the header becomes a row, with nulls for
    missing or malformed values. The files are parsed once into an intermediate Parquet table.

    ``row_id`` names a leading column of unique IDs. Lines are numbered in file name order, so the
    IDs are deterministic regardless of how Spark splits the files, and the rows are not shuffled.
    """
    files = list_csv_files(spark, source) if isinstance(source, str) else sorted(source)
    accepted = read_accepted_layouts(spark, files, schema)
    layouts = create_local_dataframe(
        spark,
        [
            (file.uri.rpartition("/")[2], file.name, positions)
            for file, positions in accepted.items()
        ],
        "encoded_name string, file_name string, positions array<long>",
    )
    lines = (
        spark.read.text([file.pattern for file in accepted])
        .filter(~is_blank("value"))
        .select(
            F.col("_metadata.file_name").alias("encoded_name"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_serial"),
            F.col("value").alias("line_text"),
        )
    )
    parsed = extract_fields(
        sized_lookup_join(lines, layouts, len(files), ["encoded_name"], "inner"), schema
    )
    staged = materialize_as_parquet(
        conform_schema(parsed, schema, ["file_name", "_split", "_serial"]), "lines"
    )

    split_keys = ["file_name", "_split"]
    split_stats = sorted(
        staged.groupBy(*split_keys).agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets_schema = "file_name string, _split long, _shift long, _header long"
    offsets = create_local_dataframe(
        spark, _compute_line_offsets(split_stats), offsets_schema
    )
    with_offsets = sized_lookup_join(
        staged, offsets, len(split_stats), split_keys, "inner"
    )
    id_cols = [(F.col("_serial") + F.col("_shift")).alias(row_id)] if row_id else []
    data_rows = with_offsets.filter(F.col("_serial") != F.col("_header"))
    return data_rows.select(*id_cols, "file_name", *schema.fieldNames())


def stream_csv_paths(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the ``path`` of each ``*.csv`` file that appears in a directory, regardless of age."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .load(f"{directory}/*{CSV_SUFFIX}")
        .select("path")
    )


def resolve_headers(files: DataFrame, schema: StructType) -> DataFrame:
    """Validate each file's ``header_text`` against ``schema``.

    Adds ``header_fields``, the 1-based ``positions`` of the schema's columns, the comma-separated
    ``missing_columns`` and ``doubled_columns``, and an ``accepted`` flag.
    """
    names = F.transform(
        split_fields("header_text"), lambda field: normalized_name(unquote(field))
    )
    names = F.coalesce(names, F.array())
    required = F.lit(schema.fieldNames())

    def count_occurrences(column: Column) -> Column:
        return F.size(F.filter("_names", lambda name: name == column))

    missing = F.filter(
        F.sort_array(required), lambda column: count_occurrences(column) == 0
    )
    duplicates = F.filter(
        F.sort_array(required), lambda column: count_occurrences(column) > 1
    )
    return files.withColumn("_names", names).select(
        *files.columns,
        F.size("_names").alias("header_fields"),
        F.transform(required, lambda name: F.array_position("_names", name)).alias(
            "positions"
        ),
        F.array_join(missing, ",").alias("missing_columns"),
        F.array_join(duplicates, ",").alias("doubled_columns"),
        (F.size(missing) + F.size(duplicates) == 0).alias("accepted"),
    )


def extract_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Drop blank lines and extract each schema column as a trimmed string, or null if missing."""
    field_exprs = {
        name: F.trim(
            unquote(F.try_element_at("_fields", F.col("positions")[index].cast("int")))
        )
        for index, name in enumerate(schema.fieldNames())
    }
    return (
        lines.filter(~is_blank("line_text"))
        .withColumn("_fields", split_fields("line_text"))
        .withColumns(field_exprs)
        .drop("_fields", "positions")
    )


def log_rejected_files(layouts: DataFrame) -> None:
    """Log a warning for each file rejected by ``resolve_headers``."""
    for layout in layouts.filter(~F.col("accepted")).collect():
        _log_rejected_file(layout)


def read_accepted_layouts(
    spark: SparkSession, files: Sequence[FileEntry], schema: StructType
) -> dict[FileEntry, list[int]]:
    """Read the headers and return the positions of the schema's columns in each accepted file."""
    visible_files = {}
    for file in files:
        if file.name.startswith(_HIDDEN_PREFIXES):
            log.warning(
                "Rejected %s: Spark cannot open a file with a hidden name", file.name
            )
        else:
            visible_files[file.name] = file

    header_lines = map_concurrently(
        FileSystemClient(spark).first_line,
        [file.path for file in visible_files.values()],
    )
    headers = create_local_dataframe(
        spark, zip(visible_files, header_lines), "file_name string, header_text string"
    )
    accepted = {}
    for layout in resolve_headers(headers, schema).collect():
        if layout.accepted:
            accepted[visible_files[layout.file_name]] = layout.positions
        else:
            _log_rejected_file(layout)
    return accepted


def _log_rejected_file(layout: Row) -> None:
    log_args = layout.file_name, layout.missing_columns, layout.doubled_columns
    log.warning("Rejected %s: missing columns [%s], doubled columns [%s]", *log_args)


def _compute_line_offsets(split_stats: Sequence[Row]) -> Iterator[tuple]:
    """Yield each split's offset from ``_serial`` to line number, and its header's serial or -1."""
    lines_before = 0
    for file_name, start, first_serial, line_count in split_stats:
        yield file_name, start, lines_before - first_serial, (
            first_serial if start == 0 else -1
        )
        lines_before += line_count
