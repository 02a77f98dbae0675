"""Data lake layers, stored as plain Parquet directories under one base path.

    bronze/batch_year=2023/           raw rows as text, with audit columns
    corrections/                      late results and streamed rows accepted into Silver
    silver/batch_year=2023/           typed, cleaned and labelled rows
    totals/batch_year=2023/           additive Silver aggregates, used to rebuild Gold
    quarantine/<name>/batch_year=.../ quarantined rows
    gold/<name>/, reports/<name>/     published tables
    runs/                             one report per run

Only one job may write to a lake at a time.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from scoregap.functions.text import map_values
from scoregap.operators.frames import aggregate, with_columns
from scoregap.operators.staging import create_temp_path
from scoregap.schema import BRONZE_TYPES, TOTALS_TYPES
from scoregap.sources.files import FileStore
from scoregap.sources.live_silver import LiveSilver
from scoregap.sources.stored import (
    PARQUET_OPTIONS,
    YEAR_PREFIX,
    TableStore,
    YearPartitionedTable,
)


def collect_years(yearly_df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per batch year, sorted by year."""
    rows = yearly_df.collect()
    if any(row.batch_year is None for row in rows):
        raise ValueError("every row needs a batch_year")
    return sorted(rows, key=lambda row: row.batch_year)


def count_rows_by_year(df: DataFrame) -> dict[int, int]:
    """Return the row count for each batch year in the DataFrame, sorted by year."""
    return dict(collect_years(aggregate(df, ["batch_year"], rows="count(*)")))


class Corrections:
    """Silver rows that are not in Bronze, partitioned by the version of the delivery they correct.

    The table is append-only. Duplicate and stale rows are harmless because readers deduplicate by precedence.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = path

    def add(self, df: DataFrame, delivery_versions: Mapping[int, str]) -> None:
        """Append rows under the delivery version of their batch year."""
        writer = with_columns(
            df, delivery=map_values("batch_year", delivery_versions)
        ).write.options(**PARQUET_OPTIONS)
        writer.mode("append").partitionBy("delivery", "batch_year").parquet(self.folder)

    def years(self, delivery_version: str) -> list[int]:
        """List the batch years that have corrections for a delivery version."""
        names = FileStore(self.spark, self.folder).names(f"delivery={delivery_version}")
        return sorted(
            int(name.removeprefix(YEAR_PREFIX))
            for name in names
            if name.startswith(YEAR_PREFIX)
        )

    def read(self, delivery_version: str, year: int) -> DataFrame:
        """Read the corrections for a delivery version and batch year."""
        partition_path = (
            f"{self.folder}/delivery={delivery_version}/{YEAR_PREFIX}{year}"
        )
        return with_columns(
            self.spark.read.parquet(partition_path, mergeSchema=True),
            batch_year=f"{year}L",
        )


class Lake:
    """All lake layers under `base`, which defaults to a temporary directory deleted when the application exits."""

    def __init__(self, spark: SparkSession, base: str | None = None):
        self.spark = spark
        self.base = base.rstrip("/") if base else create_temp_path(spark, "lake")
        self.bronze = YearPartitionedTable(spark, f"{self.base}/bronze", BRONZE_TYPES)
        self.corrections = Corrections(spark, f"{self.base}/corrections")
        self.silver = LiveSilver(spark, f"{self.base}/silver")
        self.totals = YearPartitionedTable(spark, f"{self.base}/totals", TOTALS_TYPES)
        self.gold = TableStore(spark, f"{self.base}/gold")
        self.reports = TableStore(spark, f"{self.base}/reports")

    def quarantine(self, name: str) -> YearPartitionedTable:
        """Return the quarantine table with the given name."""
        return YearPartitionedTable(self.spark, f"{self.base}/quarantine/{name}")
