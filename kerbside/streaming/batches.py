"""Helpers for processing streams with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.sources.day_table import PartitionedTable
from kerbside.workspace import create_local_dataframe


def start_foreach_batch(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[str, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query calling ``process_batch(name, df)``, checkpointed in ``<output_dir>/progress``.

    On restart, an unfinished batch is replayed with the same name and rows. With a trigger interval
    such as ``"1 minute"`` the query keeps running; otherwise it processes available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(f"micro-batch {batch_id}", df)
        )
        .option("checkpointLocation", f"{output_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def await_and_read_results(
    query: StreamingQuery, table: PartitionedTable, schema_ddl: str
) -> DataFrame:
    """Wait for ``query`` to terminate and read the ``schema_ddl`` columns from its output table."""
    query.awaitTermination()
    empty_df = create_local_dataframe(table.spark, [], schema_ddl)
    return table.read().select(*empty_df.columns) if table.last_batch() else empty_df
