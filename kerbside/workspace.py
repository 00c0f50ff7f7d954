"""Shared storage for checkpoints and intermediate tables that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="kerbside-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the output of one job run."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new directory ``path`` and read it back."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` like ``checkpoint``, but with Parquet compression and column pruning."""
    return write_table(df, new_work_dir(df.sparkSession, prefix))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation embedded in the query plan.

    Using Arrow avoids the Python tasks that ``createDataFrame`` starts for a list.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
