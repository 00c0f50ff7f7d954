"""Load and validate the trip and accident source files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.clock import as_date, as_timestamp_ntz
from kerbside.functions.parsing import is_blank, split_fields
from kerbside.functions.values import total
from kerbside.operators.joins import lookup_join
from kerbside.operators.prepare import try_cast_column
from kerbside.operators.summary import log_table_summary
from kerbside.plans.enrichment import enrich_trips
from kerbside.plans.records import CASUALTIES, NUM_NEIGHBOURS
from kerbside.sources.csv_files import (
    CSV_SUFFIX,
    extract_fields,
    resolve_headers,
    scan_csv,
    log_rejected_files,
)
from kerbside.sources.outputs import store
from kerbside.sources.schemas import ACCIDENT_FILE_SCHEMA, TRIP_FILE_SCHEMA
from kerbside.sources.tables import read_table
from kerbside.workspace import checkpoint, new_work_dir


def load_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load a directory of trip CSVs as a typed DataFrame with a ``trip_id`` per row."""
    return log_table_summary(
        "Trips", scan_csv(spark, input_dir, TRIP_FILE_SCHEMA, row_id="trip_id")
    )


def load_accidents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load a directory of accident CSVs as a typed DataFrame with an ``accident_id`` per row."""
    accidents = scan_csv(spark, input_dir, ACCIDENT_FILE_SCHEMA, row_id="accident_id")
    return log_table_summary("Accidents", name_accident_columns(accidents))


def name_accident_columns(rows: DataFrame) -> DataFrame:
    """Convert ``date`` to ``accident_timestamp`` and rename ``time`` to ``accident_time``."""
    return rows.withColumn("date", as_timestamp_ntz("date")).withColumnsRenamed(
        {"date": "accident_timestamp", "time": "accident_time"}
    )


def load_dated_accidents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load accidents and add ``accident_day``, the join key for enrichment."""
    return load_accidents(spark, input_dir).withColumn(
        "accident_day", as_date("accident_timestamp")
    )


def enrich_trip_files(
    spark: SparkSession, trip_dir: str, accident_dir: str, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Load the trip and accident CSVs and enrich each trip with its ``k`` nearest accidents.

    Generated ids depend on line order, so ties are broken by fewest deaths, then fewest injuries.
    """
    trips = load_trips(spark, trip_dir)
    accidents = load_dated_accidents(spark, accident_dir)
    return enrich_trips(trips, accidents, k, order_by=CASUALTIES).drop("trip_id")


def audit_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against its schema and count data, blank and ragged lines."""
    files = read_table(spark, data_dir, "source_files")
    is_trips = F.col("feed") == "trips"
    layouts = resolve_headers(files.filter(is_trips), TRIP_FILE_SCHEMA).union(
        resolve_headers(files.filter(~is_trips), ACCIDENT_FILE_SCHEMA)
    )

    def count_lines_by_width(table: str, is_trip_feed: bool) -> DataFrame:
        field_count = F.when(~is_blank("line_text"), F.size(split_fields("line_text")))
        return (
            read_table(spark, data_dir, table)
            .groupBy(
                "file_name",
                F.lit(is_trip_feed).alias("is_trips"),
                field_count.alias("fields"),
            )
            .agg(F.count("*").alias("lines"))
        )

    def count_lines_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("lines")))

    status = (
        F.when(~F.col("file_name").endswith(CSV_SUFFIX), "ignored")
        .when(F.col("accepted"), "accepted")
        .otherwise("rejected")
    )
    line_counts = count_lines_by_width("trip_lines", True).union(
        count_lines_by_width("accident_lines", False)
    )
    return (
        layouts.withColumn("is_trips", is_trips)
        .join(line_counts, ["file_name", "is_trips"], "left")
        .groupBy(
            "file_name", status.alias("status"), "missing_columns", "doubled_columns"
        )
        .agg(
            count_lines_where(F.isnotnull("fields")).alias("data_lines"),
            count_lines_where(F.isnull("fields")).alias("blank_lines"),
            count_lines_where(F.col("fields") < F.col("header_fields")).alias(
                "short_lines"
            ),
            count_lines_where(F.col("fields") > F.col("header_fields")).alias(
                "long_lines"
            ),
        )
    )


def quarantine_trip_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per missing, empty or unparseable value in the accepted trip files.

    Invalid lines are written raw to ``<output_dir>/quarantine``, and valid rows, typed, to
    ``<output_dir>/clean``.
    """
    output_dir = output_dir or new_work_dir(spark, "trip-lines")
    files = read_table(spark, data_dir, "source_files").filter(
        (F.col("feed") == "trips") & F.col("file_name").endswith(CSV_SUFFIX)
    )
    layouts = resolve_headers(files, TRIP_FILE_SCHEMA)
    log_rejected_files(layouts)
    accepted = layouts.filter("accepted").select("file_name", "positions")
    lines = lookup_join(
        read_table(spark, data_dir, "trip_lines"), accepted, ["file_name"], "inner"
    )
    validated_df = checkpoint(
        _validate_values(extract_fields(lines, TRIP_FILE_SCHEMA), TRIP_FILE_SCHEMA)
    )

    is_valid = F.size("faults") == 0
    store(
        validated_df.filter(is_valid).select("line_id", "file_name", "values.*"),
        f"{output_dir}/clean",
    )
    invalid_df = store(
        validated_df.filter(~is_valid).drop("values"), f"{output_dir}/quarantine"
    )
    return invalid_df.select("line_id", "file_name", F.inline("faults")).select(
        "line_id", "column_name", "file_name", "problem", "raw_value"
    )


def _validate_values(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast fields into ``values`` and list errors in ``faults``. Only invalid lines retain text."""

    def build_field_error(name: str) -> Column:
        text = F.col(name)
        error_type = (
            F.when(text.isNull(), "absent")
            .when(text == "", "empty")
            .otherwise("unreadable")
        )
        error = F.struct(
            F.lit(name).alias("column_name"),
            error_type.alias("problem"),
            F.nullif(text, F.lit("")).alias("raw_value"),
        )
        return F.when(F.col("values")[name].isNull(), error)

    return (
        raw_df.withColumn(
            "values", F.struct(*(try_cast_column(raw_df, field) for field in schema))
        )
        .withColumn(
            "faults",
            F.array_compact(F.array(*map(build_field_error, schema.fieldNames()))),
        )
        .withColumn("line_text", F.when(F.size("faults") > 0, F.col("line_text")))
        .select("line_id", "file_name", "line_text", "values", "faults")
    )
