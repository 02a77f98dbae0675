"""The merge-on-read Silver table shared by batch and streaming jobs: year partitions plus uncompacted increments.

An increment stores only its new rows and the rows they supersede, so write cost is proportional to the size of the
increment. Committed increments are immediately visible to all readers.
"""

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scoregap.functions.text import to_ddl, is_in
from scoregap.layers import late_results, silver, totals
from scoregap.operators.dedup import keep_first
from scoregap.operators.frames import conform_to_schema, with_columns
from scoregap.operators.lookup import (
    filter_possible_matches,
    filter_definite_non_matches,
)
from scoregap.operators.staging import fits_broadcast
from scoregap.schema import (
    FULL_SILVER_TYPES,
    REGISTRATION_KEY,
    SILVER_TYPES,
    TOTALS_TYPES,
)
from scoregap.sources.stored import PARQUET_OPTIONS, Manifest, YearPartitionedTable

# `sign` is 1 for an added row and -1 for a superseded one.
_CHANGE_TYPES = FULL_SILVER_TYPES | {
    "merge_action": "string",
    "increment": "bigint",
    "sign": "int",
}

_LOG_DIR = "_increments/log"
_SLOTS_DIR = "_increments/slots"


@dataclass(frozen=True)
class Increment:
    """Metadata for a stored increment: sequence number, source stream, affected years, row count and storage slot."""

    number: int
    stream: str
    years: list[int]
    rows: int
    slot: int


@dataclass(frozen=True)
class Backlog:
    """Commit log state: the latest increment number, each stream's latest batch ID and the uncompacted increments."""

    last: int
    batches: dict[str, int]
    pending: list[Increment]

    def years(self, year_filter: Iterable[int] | None = None) -> list[int]:
        """Return the years with pending increments, optionally restricted to `year_filter`."""
        pending_years = {year for increment in self.pending for year in increment.years}
        return sorted(
            pending_years
            if year_filter is None
            else pending_years.intersection(year_filter)
        )


class LiveSilver(YearPartitionedTable):
    """A lake's Silver table. Overwriting a year supersedes its increments, whose slots are then deleted or reused."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SILVER_TYPES)

    def backlog(self) -> Backlog:
        """Load the latest commit log entry, excluding changes since compacted into the year partitions."""
        log_numbers = sorted(map(int, self._files.names(_LOG_DIR)), reverse=True)
        raw_entries = (
            self._files.read_note(f"{_LOG_DIR}/{number}/entry.json")
            for number in log_numbers
        )
        if not (raw_entry := next(filter(None, raw_entries), None)):
            return Backlog(-1, {}, [])
        log_entry, pending = json.loads(raw_entry), []
        last_compacted = {
            year: manifest.facts.get("last_increment", -1)
            for year, manifest in self.receipts().items()
        }
        for increment in log_entry["pending"]:
            if years := [
                year
                for year in increment["years"]
                if increment["number"] > last_compacted.get(year, -1)
            ]:
                pending.append(Increment(**increment | {"years": years}))
        return Backlog(log_entry["last"], log_entry["batches"], pending)

    def sole_streams(self, years: Collection[int]) -> dict[int, str | None]:
        """Map each given year with data to the stream that wrote all its rows, or None if no single stream did."""
        streams_by_year = {
            year: {manifest.facts.get("stream")}
            for year, manifest in self.receipts(years).items()
        }
        for increment in self.backlog().pending:
            for year in set(increment.years).intersection(years):
                streams_by_year.setdefault(year, set()).add(increment.stream)
        return {
            year: streams.pop() if len(streams) == 1 else None
            for year, streams in streams_by_year.items()
        }

    def _part(self, slot: int, name: str) -> str:
        return f"{self.folder}/{_SLOTS_DIR}/{slot}/{name}"

    def folded(self, years: Iterable[int] | None = None) -> DataFrame:
        """Read only the compacted year partitions, ignoring pending increments."""
        return super().read(years)

    def added(self, backlog: Backlog, years: Collection[int]) -> DataFrame:
        """Return the backlog's new rows for `years`, with their `increment`. Each supersedes its earlier versions."""
        return self._changes(backlog, years, sign=1)

    def _changes(
        self, backlog: Backlog, years: Collection[int], sign: int
    ) -> DataFrame:
        paths = (self._part(increment.slot, "changes") for increment in backlog.pending)
        pending_filters = (
            f"increment = {inc.number} AND {is_in('batch_year', inc.years)}"
            for inc in backlog.pending
        )
        changes_df = (
            self.spark.read.schema(to_ddl(_CHANGE_TYPES))
            .parquet(*paths)
            .filter(f"sign = {sign}")
        )
        return changes_df.filter(
            f"{is_in('batch_year', years)} AND ({' OR '.join(pending_filters)})"
        ).drop("sign")

    def _newest(self, backlog: Backlog, years: Collection[int]) -> DataFrame:
        """Return the latest added row for each registration.

        Only registrations with a superseded row can have duplicates, so the rest skip the shuffle.
        """
        added_df = self.added(backlog, years)
        superseded_df = self._changes(backlog, years, sign=-1)
        deduped_df = keep_first(
            filter_possible_matches(added_df, superseded_df, *REGISTRATION_KEY),
            REGISTRATION_KEY,
            ["increment DESC"],
        )
        return (
            filter_definite_non_matches(added_df, superseded_df, *REGISTRATION_KEY)
            .unionByName(deduped_df)
            .drop("increment")
        )

    def pending_totals(self, backlog: Backlog, years: Collection[int]) -> DataFrame:
        """Return the backlog's cumulative delta to the totals for `years`, which must be a subset of its years."""
        delta_df = self.spark.read.schema(to_ddl(TOTALS_TYPES)).parquet(
            self._part(backlog.pending[-1].slot, "totals")
        )
        return delta_df.filter(is_in("batch_year", years))

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read the current Silver snapshot, including pending increments, with one row per registration."""
        compacted_df = self.folded(years)
        backlog = self.backlog()
        if not (pending_years := backlog.years(years)):
            return compacted_df
        added_df = self.added(backlog, pending_years)
        can_broadcast = fits_broadcast(
            self.spark,
            sum(inc.rows for inc in backlog.pending),
            f"{self.folder}/{_SLOTS_DIR}",
        )
        unchanged_df = late_results.filter_by_registration(
            compacted_df,
            F.broadcast(added_df) if can_broadcast else added_df,
            "left_anti",
        )
        latest_df = silver.align_to_stored_schema(
            self._newest(backlog, pending_years), compacted_df
        )
        return late_results.with_merge_action(unchanged_df).unionByName(
            latest_df, allowMissingColumns=True
        )

    def append(self, changes_df: DataFrame, stream: str, batch_id: int) -> None:
        """Write signed changes as a stream's next increment, along with the cumulative totals delta, and commit both."""
        backlog = self.backlog()
        observation = Observation()
        number = backlog.last + 1
        used_slots = {increment.slot for increment in backlog.pending}
        slot = next(slot for slot in count() if slot not in used_slots)
        for name in (f"{_SLOTS_DIR}/{slot}", f"{_LOG_DIR}/{number}"):
            if not self._files.exists(name):
                self._files.make_folder(name)

        metric_exprs = F.expr("count(*) AS rows"), F.expr(
            "to_json(collect_set(batch_year)) AS years"
        )
        output_df = conform_to_schema(
            with_columns(changes_df, increment=f"{number}L"), _CHANGE_TYPES
        ).observe(observation, *metric_exprs)
        output_df.write.options(**PARQUET_OPTIONS).mode("overwrite").parquet(
            self._part(slot, "changes")
        )
        stored_df = self.spark.read.schema(to_ddl(_CHANGE_TYPES)).parquet(
            self._part(slot, "changes")
        )
        delta_df = totals.to_totals(stored_df, sign="sign").select(*TOTALS_TYPES)
        if backlog.pending:
            delta_df = delta_df.unionByName(
                self.pending_totals(backlog, backlog.years())
            )
        totals.roll_up(delta_df).write.mode("overwrite").parquet(
            self._part(slot, "totals")
        )

        metrics = observation.get
        increment = Increment(
            number, stream, json.loads(metrics["years"]), metrics["rows"], slot
        )
        log_entry = Backlog(
            number, backlog.batches | {stream: batch_id}, [*backlog.pending, increment]
        )
        self._files.write_note(
            f"{_LOG_DIR}/{number}/entry.json", json.dumps(asdict(log_entry))
        )
        self._files.retire(f"{_LOG_DIR}/{backlog.last}")

    def replace(
        self,
        df: DataFrame,
        years: Collection[int],
        metadata: Mapping[int, dict[str, Any]] | None = None,
    ) -> dict[int, Manifest]:
        """Overwrite the partitions for `years` with `df`, superseding their pending increments."""
        previous_backlog = self.backlog()
        updated_metadata = {
            year: (metadata or {}).get(year, {})
            | {"last_increment": previous_backlog.last}
            for year in years
        }
        manifests = super().replace(df, years, updated_metadata)
        if previous_backlog.pending:
            for slot in {inc.slot for inc in previous_backlog.pending} - {
                inc.slot for inc in self.backlog().pending
            }:
                self._files.retire(f"{_SLOTS_DIR}/{slot}")
        return manifests
