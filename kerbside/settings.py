"""Size thresholds, read from the Spark session's configuration.

Each threshold selects between two exact execution strategies. None of them affects results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden with ``spark.conf.set(key, value)``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows in a broadcast lookup table. Larger tables use a salted shuffle join.
MAX_BROADCAST_ROWS = IntSetting("spark.kerbside.broadcastRows", 2_000_000)

# Target rows per task. Skewed keys with more rows are salted across several tasks.
MAX_ROWS_PER_TASK = IntSetting("spark.kerbside.taskRows", 500_000)

# Points per group that a task passes to Python at once. Larger groups are split into slices.
SLICE_ROWS = IntSetting("spark.kerbside.sliceRows", 60_000)

# Maximum events per group to search at once. Larger groups are split into tiles.
MAX_EVENTS_PER_TILE = IntSetting("spark.kerbside.tileEvents", 500_000)

# Maximum tiles per group in one pass. Tiles that are still too large are split again.
MAX_TILES_PER_GROUP = IntSetting("spark.kerbside.tilesPerGroup", 16_384)

# A graph is contracted by joins to at most this many edges, then processed in a single task.
MAX_EDGES_PER_TASK = IntSetting("spark.kerbside.taskEdges", 2_000_000)
