"""Size thresholds, set on the Spark session, at which operators switch strategy. They never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A Spark session config key and its default value."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


# A table is broadcast only if its measured size is within both limits. Bytes refer to its Parquet file size.
MAX_BROADCAST_ROWS = Limit("spark.scoregap.maxBroadcastRows", 2_000_000)
MAX_BROADCAST_BYTES = Limit("spark.scoregap.maxBroadcastBytes", 32 * 2**20)

# A key or group with more rows than this is split across multiple tasks.
ROWS_PER_TASK = Limit("spark.scoregap.rowsPerTask", 250_000)
