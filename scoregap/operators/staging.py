"""Utilities for staging intermediate tables in shared storage and running Spark actions concurrently."""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from dataclasses import dataclass
from tempfile import gettempdir
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scoregap import limits
from scoregap.sources.files import FileStore, ManagedDirectory

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def create_temp_dir(spark: SparkSession, purpose: str) -> ManagedDirectory:
    """Create a temporary directory accessible to all executors. It is deleted on application exit at the latest.

    The directory is created under the session's checkpoint directory, which is required except in local mode.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = gettempdir()
    return FileStore(spark, root).make_folder(
        f"scoregap-{purpose}-{uuid.uuid4().hex}", temporary=True
    )


def create_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return the path of a new `create_temp_dir` directory that is kept until the application exits."""
    return create_temp_dir(spark, purpose).path


def fits_broadcast(spark: SparkSession, row_count: int, path: str) -> bool:
    """Return whether a stored table is within both the row and byte limits for broadcasting."""
    if row_count > limits.MAX_BROADCAST_ROWS.get(spark):
        return False
    return FileStore(spark, path).total_bytes() <= limits.MAX_BROADCAST_BYTES.get(spark)


@dataclass(frozen=True)
class StagedTable:
    """A materialized table, with the row count and other metrics observed while writing it."""

    frame: DataFrame
    rows: int
    measures: Mapping[str, Any]
    folder: ManagedDirectory

    def fits_broadcast(self) -> bool:
        """Return whether the table is small enough to broadcast."""
        return fits_broadcast(self.frame.sparkSession, self.rows, self.folder.path)

    def for_join(self, subset_df: DataFrame | None = None) -> DataFrame:
        """Return the table, or a `subset_df` no larger than it, with a broadcast hint if the table is small enough."""
        df = self.frame if subset_df is None else subset_df
        return F.broadcast(df) if self.fits_broadcast() else df

    def release(self) -> None:
        """Delete the staged files. The table must not be read afterwards."""
        self.folder.remove()


def stage(df: DataFrame, /, **metrics: str) -> StagedTable:
    """Materialize a DataFrame as Parquet for reuse. Unlike a cache, the result survives executor loss.

    `metrics` are SQL aggregates over all rows. They are observed during the write, so they need no extra scan.
    """
    spark = df.sparkSession
    temp_dir = create_temp_dir(spark, "stage")
    path = f"{temp_dir.path}/rows"
    observation = Observation()
    aggregates = (
        F.expr(expression).alias(name)
        for name, expression in {"rows": "count(*)", **metrics}.items()
    )
    df.observe(observation, *aggregates).write.parquet(path, compression="zstd")
    observed = observation.get
    return StagedTable(
        spark.read.schema(df.schema).parquet(path), observed["rows"], observed, temp_dir
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    On the first error, pending actions are cancelled, running actions finish, and the error is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        for pending_future in wait(futures, return_when=FIRST_EXCEPTION).not_done:
            pending_future.cancel()
    return [future.result() for future in futures if not future.cancelled()]
