"""Size thresholds for partitioning and broadcasting. Each is a session setting; none affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark session setting with a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Minimum rows per chunk when splitting an ordered group.
CHUNK_ROWS = IntSetting("spark.tapmart.pieceRows", 2_500)

# Maximum measured size at which a lookup table is broadcast.
BROADCAST_BYTES = IntSetting("spark.tapmart.broadcastBytes", 64 * 1024 * 1024)

SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
