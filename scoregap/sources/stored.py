"""Parquet tables with atomic, crash-safe overwrites.

New data is written to a staging directory, with one manifest per table. A single marker file then commits all staged
tables, and readers switch to them immediately, wherever they are located. Only then are they promoted to their final
paths, so every table is a plain Parquet directory at rest. If promotion is interrupted, the next write completes it.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from functools import cached_property, reduce
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scoregap.functions.text import to_ddl, is_in
from scoregap.operators.frames import create_local_table
from scoregap.operators.staging import run_concurrently
from scoregap.sources.files import FileStore, is_hidden

# Disable dictionary encoding for high-cardinality columns, where Parquet would build a dictionary only to discard it.
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in (
        "row_id",
        "released_at",
        "nu_inscricao",
        "numero_inscricao",
        "tx_observacao",
    )
}

YEAR_PREFIX = "batch_year="

_STAGING_DIR = "_drafts"
_COMMITTED = "_committed"
_IN_PLACE = "_in_place"
_MANIFEST_FILE = "_receipt.json"


class UnfinishedYearsError(RuntimeError):
    """Raised when a job requires years that an earlier job left incomplete."""


@dataclass(frozen=True)
class Manifest:
    """Record of a completed table or partition write: row count, schema, lineage metadata and version."""

    rows: int
    types: dict[str, str]
    facts: dict[str, Any] = field(default_factory=dict)
    version: str = field(default_factory=lambda: uuid.uuid4().hex)


class _AtomicParquetStore:
    """Sibling Parquet directories, any number of which can be overwritten in one atomic commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = path
        self._switching = RLock()

    @cached_property
    def _files(self) -> FileStore:
        return FileStore(self.spark, self.folder)

    def _committed_drafts(self) -> dict[str, list[str]]:
        listings = {
            f"{_STAGING_DIR}/{name}": self._files.names(f"{_STAGING_DIR}/{name}")
            for name in self._files.names(_STAGING_DIR)
        }
        return {
            staging_path: [name for name in names if not is_hidden(name)]
            for staging_path, names in listings.items()
            if _COMMITTED in names and _IN_PLACE not in names
        }

    def _entries(
        self, name_filter: Callable[[str], bool]
    ) -> dict[str, tuple[str, Manifest | None]]:
        """Return the current path and manifest of each directory that matches `name_filter`."""
        with self._switching:
            paths = {name: name for name in self._files.names() if not is_hidden(name)}
            paths |= {
                name: f"{staging_path}/{name}"
                for staging_path, names in self._committed_drafts().items()
                for name in names
            }
            raw_manifests = {
                name: self._files.read_note(f"{paths[name]}/{_MANIFEST_FILE}")
                for name in filter(name_filter, paths)
            }
        return {
            name: (
                f"{self.folder}/{paths[name]}",
                Manifest(**json.loads(raw_manifest)) if raw_manifest else None,
            )
            for name, raw_manifest in raw_manifests.items()
        }

    def _commit(
        self, write_fn: Callable[[str], Mapping[str, Manifest]]
    ) -> Mapping[str, Manifest]:
        """Call `write_fn` to stage directories and return their manifests, then commit them atomically."""
        staging_path = f"{_STAGING_DIR}/{uuid.uuid4().hex}"
        staging_dir = self._files.make_folder(staging_path)
        try:
            manifests = write_fn(staging_dir.path)
            for name, manifest in manifests.items():
                self._files.write_note(
                    f"{staging_path}/{name}/{_MANIFEST_FILE}",
                    json.dumps(asdict(manifest)),
                )
        except Exception:
            with self._switching:
                staging_dir.remove()
            raise
        with self._switching:
            for unpromoted_commit in self._committed_drafts().items():
                self._put_in_place(*unpromoted_commit)
            self._files.write_note(f"{staging_path}/{_COMMITTED}", "")
            self._put_in_place(staging_path, manifests)
        return manifests

    def _put_in_place(self, staging_path: str, names: Iterable[str]) -> None:
        """Move staged directories to their final paths. Tables from an earlier application are overwritten instead."""
        for name in names:
            if self._files.retire(name) or not self._files.exists(name):
                self._files.move(f"{staging_path}/{name}", name)
            else:
                staged_df = self.spark.read.parquet(
                    f"{self.folder}/{staging_path}/{name}"
                )
                staged_df.write.options(**PARQUET_OPTIONS).mode("overwrite").parquet(
                    f"{self.folder}/{name}"
                )
                self._files.write_note(
                    f"{name}/{_MANIFEST_FILE}",
                    self._files.read_note(f"{staging_path}/{name}/{_MANIFEST_FILE}"),
                )
        self._files.write_note(f"{staging_path}/{_IN_PLACE}", "")
        self._files.retire(staging_path)


class YearPartitionedTable(_AtomicParquetStore):
    """A table partitioned by batch year. Partitions are overwritten in full and can't be read without a manifest."""

    def __init__(
        self, spark: SparkSession, path: str, types: Mapping[str, str] | None = None
    ):
        super().__init__(spark, path)
        self.types = {"batch_year": "bigint", **(types or {})}

    def year_folder(self, year: int) -> str:
        """Return the partition path for a year."""
        return f"{self.folder}/{YEAR_PREFIX}{year}"

    def _stored(
        self, years: Iterable[int] | None, finished: bool
    ) -> dict[int, tuple[str, Manifest]]:
        names = None if years is None else {f"{YEAR_PREFIX}{year}" for year in years}
        entries = self._entries(
            lambda name: (
                name.startswith(YEAR_PREFIX) if names is None else name in names
            )
        )
        partitions = sorted(
            (int(name.removeprefix(YEAR_PREFIX)), entry)
            for name, entry in entries.items()
        )
        if finished and (
            incomplete_years := [
                year for year, (_, manifest) in partitions if not manifest
            ]
        ):
            raise UnfinishedYearsError(
                f"{self.folder} holds half-written batches for {incomplete_years}"
            )
        return {year: entry for year, entry in partitions if entry[1]}

    def receipts(self, years: Iterable[int] | None = None) -> dict[int, Manifest]:
        """Return the manifests for `years` (default: all), skipping incomplete partitions."""
        return {
            year: manifest
            for year, (_, manifest) in self._stored(years, finished=False).items()
        }

    def finished(self, years: Iterable[int] | None = None) -> dict[int, Manifest]:
        """Like `receipts`, but raise `UnfinishedYearsError` if a partition is incomplete."""
        return {
            year: manifest
            for year, (_, manifest) in self._stored(years, finished=True).items()
        }

    def read(self, years: Iterable[int] | None = None) -> DataFrame:
        """Read the existing partitions for `years` (default: all) with a merged schema. Missing columns are null."""
        partitions = self._stored(years, finished=True).values()
        columns: dict[str, tuple[str, str]] = {}
        for types in (*(manifest.types for _, manifest in partitions), self.types):
            for name, dtype in types.items():
                columns.setdefault(name.lower(), (name, dtype))
        merged_schema = dict(columns.values())
        paths_by_parent: dict[str, list[str]] = {}
        for path, _ in partitions:
            paths_by_parent.setdefault(path.rpartition("/")[0], []).append(path)
        dfs = [
            self.spark.read.schema(to_ddl(merged_schema))
            .option("basePath", parent)
            .parquet(*paths)
            for parent, paths in paths_by_parent.items()
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_local_table(self.spark, [], merged_schema)
        )

    def replace(
        self,
        df: DataFrame,
        years: Collection[int],
        metadata: Mapping[int, dict[str, Any]] | None = None,
    ) -> dict[int, Manifest]:
        """Overwrite the partitions for `years` with `df`, recording each year's `metadata` in its manifest.

        Other partitions are unchanged, even if `df` has rows for them. A requested year with no rows is truncated.
        Existing data stays in place until the write completes, so `df` may be derived from it.
        """

        def write_partitions(staging_path: str) -> dict[str, Manifest]:
            observation = Observation()
            types = dict(df.dtypes)
            count_exprs = (
                F.expr(f"count_if(batch_year = {year}) AS `{year}`") for year in years
            )
            output_df = df.filter(is_in("batch_year", years)).observe(
                observation, *count_exprs
            )
            output_df.write.options(**PARQUET_OPTIONS).mode("append").partitionBy(
                "batch_year"
            ).parquet(staging_path)
            manifests = {}
            for year, row_count in observation.get.items():
                if not row_count:
                    create_local_table(self.spark, [], types).drop(
                        "batch_year"
                    ).write.parquet(f"{staging_path}/{YEAR_PREFIX}{year}")
                manifests[f"{YEAR_PREFIX}{year}"] = Manifest(
                    row_count, types, (metadata or {}).get(int(year), {})
                )
            return manifests

        committed = self._commit(write_partitions) if years else {}
        return {year: committed[f"{YEAR_PREFIX}{year}"] for year in years}


class TableStore(_AtomicParquetStore):
    """A directory of unpartitioned tables, each overwritten in full."""

    def receipts(self) -> dict[str, Manifest]:
        """Return the manifests of the stored tables, keyed by table name."""
        return {
            name: manifest
            for name, (_, manifest) in sorted(self._entries(bool).items())
            if manifest
        }

    def names(self) -> list[str]:
        """Return the sorted names of the stored tables."""
        return sorted(self._entries(bool))

    def read(self, name: str) -> DataFrame:
        """Read a stored table by name."""
        path, _ = self._entries(name.__eq__).get(name, (f"{self.folder}/{name}", None))
        return self.spark.read.parquet(path)

    def replace_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write the tables concurrently, preserving row order, then commit atomically and return them."""
        if invalid_names := [
            name for name in builders if not re.fullmatch(r"[^\W_]\w*", name)
        ]:
            raise ValueError(
                f"a table name is letters, digits and underscores, not {invalid_names[0]!r}"
            )
        schemas = {}

        def write_tables(staging_path: str) -> dict[str, Manifest]:
            def write_table(name: str) -> tuple[str, Manifest]:
                df, observation = builders[name](), Observation()
                df.observe(observation, F.expr("count(*) AS rows")).write.parquet(
                    f"{staging_path}/{name}"
                )
                schemas[name] = df.schema
                return name, Manifest(observation.get["rows"], dict(df.dtypes))

            return dict(run_concurrently(self.spark, write_table, builders))

        self._commit(write_tables)
        return {
            name: self.spark.read.schema(schemas[name]).parquet(f"{self.folder}/{name}")
            for name in builders
        }

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df`, preserving row order, and return the stored table."""
        return self.replace_all({name: lambda: df})[name]

    def register(self, *names: str) -> None:
        """Register the current version of the named tables (default: all) as temporary views for `spark.sql`."""
        for name in names or self.names():
            self.read(name).createOrReplaceTempView(name)
