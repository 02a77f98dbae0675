"""Tests that streaming output matches batch output after every micro-batch, across restarts, crashes and compaction."""

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scoregap import limits
from scoregap.layers import gold, late_results
from scoregap.operators.dedup import keep_first
from scoregap.operators.staging import stage
from scoregap.plans import steps
from scoregap.plans.runs import load_years, rebuild
from scoregap.schema import FULL_SILVER_TYPES, RAW_TYPES
from scoregap.sources import live_silver
from scoregap.sources.stored import UnfinishedYearsError
from scoregap.streaming import increments, jobs
from tests.comparing import collect_rows, collect_sorted_rows, stored_files
from tests.crashes import crash_at
from tests.samples import (
    to_arrow_table,
    make_edge_case_rows,
    make_candidate,
    frame,
    make_silver_df,
)


@pytest.fixture
def take_in(spark, tmp_path):
    """Return a helper that writes any given rows to the inbox and runs a job from its checkpoint until caught up."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_job(job, rows: list[dict] | None = None) -> None:
        if rows is not None:
            pq.write_table(
                to_arrow_table(rows), inbox / f"{len(list(inbox.iterdir()))}.parquet"
            )
        job(jobs.read_inbox(spark, str(inbox))).trigger(
            availableNow=True
        ).start().awaitTermination()

    return run_job


ROWS = make_edge_case_rows(11, 450, [2021, 2022])


def test_bronze_ingests_each_row_exactly_once(spark, lake, take_in):
    for rows in (ROWS[:200], None, ROWS[200:]):
        take_in(lambda stream: jobs.append_bronze(stream, lake, "inbox"), rows)
    bronze_df = jobs.read_streamed_bronze(lake)
    assert collect_sorted_rows(bronze_df, *RAW_TYPES) == collect_sorted_rows(
        frame(spark, ROWS)
    )
    audit_values = set(collect_rows(bronze_df, "_source", "_ingested_at"))
    assert [
        (source, datetime.fromisoformat(timestamp).tzinfo)
        for source, timestamp in audit_values
    ] == [("inbox", None)] * 2


def test_silver_and_gold_are_up_to_date_after_every_micro_batch(
    spark, lake, take_in, configure
):
    configure({limits.MAX_BROADCAST_ROWS.name: 120})
    for start, end in ((0, 150), (150, 150), (150, 250), (250, 450)):
        take_in(
            lambda stream: jobs.stream_candidates(
                stream, lake, gold_tables=[gold.INCOME_TABLE]
            ),
            ROWS[start:end],
        )
        expected_df = make_silver_df(spark, ROWS[:end])
        actual_df = steps.read_complete_silver(lake)
        assert collect_sorted_rows(
            actual_df, *FULL_SILVER_TYPES
        ) == collect_sorted_rows(expected_df, *FULL_SILVER_TYPES)
        assert collect_rows(lake.gold.read(gold.INCOME_TABLE)) == collect_rows(
            gold.income_scores(expected_df)
        )


def test_long_running_stream_never_scans_silver_and_removes_compacted_increments(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(increments, "_stored_versions", lambda *_: 1 / 0)
    (tmp_path / "inbox").mkdir()
    for i in range(20):
        pq.write_table(to_arrow_table(ROWS[i::20]), tmp_path / "inbox" / f"{i}.parquet")
    writer = jobs.stream_candidates(
        jobs.read_inbox(spark, str(tmp_path / "inbox"), max_bytes=1), lake, fold_after=9
    )
    writer.trigger(availableNow=True).start().awaitTermination()

    assert [increment.number for increment in lake.silver.backlog().pending] == [18, 19]
    remaining_paths = Path(lake.silver.folder, "_increments").glob("*/*")
    assert sorted(f"{path.parent.name}/{path.name}" for path in remaining_paths) == [
        "log/19",
        "slots/0",
        "slots/1",
    ]
    expected_df = make_silver_df(spark, ROWS)
    for name, gold_df in steps.refresh_gold(lake).items():
        assert collect_rows(gold_df) == collect_rows(
            gold.MAIN_TABLES[name](expected_df)
        )

    expected_rows = collect_sorted_rows(expected_df, *FULL_SILVER_TYPES)
    for crash_point in ("silver/.*_committed", "silver/batch_year=2022"):
        with crash_at(crash_point):
            steps.compact_silver(lake)
        assert (
            collect_sorted_rows(lake.silver.read(), *FULL_SILVER_TYPES) == expected_rows
        )
    assert (
        collect_sorted_rows(rebuild(lake).silver, *FULL_SILVER_TYPES) == expected_rows
    )


def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, lake, tmp_path, take_in, configure
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    configure({provider_key: hdfs_provider})
    jobs.stream_candidates(jobs.read_inbox(spark, str(tmp_path / "inbox")), lake)
    assert spark.conf.get(provider_key) == hdfs_provider

    spark.conf.unset(provider_key)
    take_in(lambda stream: jobs.stream_candidates(stream, lake), [make_candidate(1)])
    assert (
        "RocksDBStateStoreProvider"
        in Path(lake.base, "streams/candidates/checkpoint/offsets/0").read_text()
    )


def test_micro_batch_is_read_shuffled_and_written_once(
    spark, lake, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(increments, "stage", lambda *_, **__: 1 / 0)
    (tmp_path / "inbox").mkdir()
    for row_ids, expected_changes in (
        ((7, 5, 6), [(5, 1)]),
        ((4, 3, 8), [(3, 1), (5, -1)]),
        ((3, 9), []),
    ):
        slot = len(lake.silver.backlog().pending)
        for row_id in row_ids:
            rows = [make_candidate(i, nu_inscricao=None) for i in (row_id + 10, row_id)]
            pq.write_table(
                to_arrow_table(rows), tmp_path / "inbox" / f"{slot}-{row_id}.parquet"
            )
        writer = jobs.stream_candidates(
            jobs.read_inbox(spark, str(tmp_path / "inbox")), lake
        )
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        changes_df = spark.read.parquet(
            f"{lake.silver.folder}/_increments/slots/{slot}/changes"
        )
        assert collect_sorted_rows(changes_df, "row_id", "sign") == expected_changes

    query.explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(operator) for operator in ("FileScan", "MapInArrow", "Exchange")
    ] == [1, 1, 1]


def test_silver_read_shuffles_only_updated_registrations(
    spark, lake, take_in, monkeypatch
):
    shuffled_rows = []

    def keep_first_spy(df, *args):
        shuffled_rows.extend(collect_sorted_rows(df, "row_id"))
        return keep_first(df, *args)

    for rows in (
        [make_candidate(9, nu_inscricao=None), make_candidate(2)],
        [make_candidate(1, nu_inscricao=None), make_candidate(3)],
    ):
        take_in(lambda stream: jobs.stream_candidates(stream, lake), rows)
    monkeypatch.setattr(live_silver, "keep_first", keep_first_spy)
    assert collect_sorted_rows(lake.silver.read(), "row_id") == [(1,), (2,), (3,)]
    assert shuffled_rows == [(1,), (9,)]


def test_hot_key_is_deduplicated_to_one_row_per_chunk(monkeypatch):
    table = to_arrow_table(
        [make_candidate(row_id, nu_inscricao=None) for row_id in range(40, 0, -1)]
    )
    batches = table.rename_columns({"nu_inscricao": "numero_inscricao"}).to_batches(8)

    def get_deduplicated_row_ids() -> list[int]:
        return [
            row_id
            for batch in increments._earliest_rows(iter(batches))
            for row_id in batch["row_id"].to_pylist()
        ]

    assert get_deduplicated_row_ids() == [1]
    monkeypatch.setattr(increments, "_CHUNK_BYTES", 1.5 * batches[0].nbytes)
    assert get_deduplicated_row_ids() == [25, 9, 1]


def test_stream_rejects_year_with_bronze_but_no_silver(spark, lake, take_in):
    steps.load_bronze(lake, frame(spark, [make_candidate(1)]), "first")
    with pytest.raises(StreamingQueryException, match=UnfinishedYearsError.__name__):
        take_in(
            lambda stream: jobs.stream_candidates(stream, lake), [make_candidate(2)]
        )


def test_year_reload_overwrites_streamed_rows_and_stream_resumes(spark, lake, take_in):
    def build_writer(stream):
        return jobs.stream_candidates(stream, lake, gold_tables=[gold.YEARLY_TABLE])

    take_in(
        build_writer,
        [
            make_candidate(1, 2021, 100, nu_inscricao="a"),
            make_candidate(2, 2022, 200, nu_inscricao="a"),
        ],
    )
    load_years(
        lake, frame(spark, [make_candidate(9, 2021, 300, nu_inscricao="a")]), "reissue"
    )
    take_in(
        build_writer,
        [
            make_candidate(5, 2021, 400, nu_inscricao="a"),
            make_candidate(6, 2022, 500, nu_inscricao="a"),
        ],
    )
    assert collect_sorted_rows(lake.silver.read(), "row_id") == [(2,), (5,)]
    gold_rows = collect_rows(
        lake.gold.read(gold.YEARLY_TABLE), "qtd_participantes", "nota_media_publica"
    )
    assert gold_rows == [(1, 400), (1, 200)]


def test_checkpoint_loss_does_not_drop_or_duplicate_rows(spark, lake, take_in):
    take_in(lambda stream: jobs.stream_candidates(stream, lake), [make_candidate(1)])
    shutil.rmtree(f"{lake.base}/streams")
    take_in(
        lambda stream: jobs.stream_candidates(
            stream, lake, gold_tables=[gold.YEARLY_TABLE]
        ),
        [make_candidate(2)],
    )
    assert (
        collect_rows(lake.gold.read(gold.YEARLY_TABLE), "qtd_participantes")
        == [(lake.silver.read().count(),)]
        == [(2,)]
    )


def test_gold_tables_can_be_enabled_on_stream_restart(spark, lake, take_in):
    take_in(lambda stream: jobs.stream_candidates(stream, lake), ROWS[:200])
    take_in(
        lambda stream: jobs.stream_candidates(
            stream, lake, gold_tables=[gold.STATE_TABLE]
        ),
        ROWS[200:],
    )
    assert collect_rows(lake.gold.read(gold.STATE_TABLE)) == collect_rows(
        gold.state_gaps(make_silver_df(spark, ROWS))
    )


def test_rejects_increment_from_mismatched_checkpoint(spark, lake):
    with pytest.raises(RuntimeError, match="checkpoint is at 5"):
        increments.apply_increment(
            lake, jobs.CANDIDATES_STREAM, 5, make_silver_df(spark, ROWS)
        )


def test_replacing_only_row_removes_gold_group_after_crash_recovery(
    spark, lake, take_in, monkeypatch
):
    def build_writer(stream):
        return jobs.stream_candidates(stream, lake, gold_tables=list(gold.MAIN_TABLES))

    def simulate_crash(*_, **__):
        raise OSError("on purpose")

    superseded_row = make_candidate(
        9, 2021, 900, nu_inscricao=None, q006="Q", sg_uf_prova="BA", nu_ano="2019"
    )
    earlier_row = make_candidate(1, 2021, 100, nu_inscricao=None)
    take_in(build_writer, [superseded_row])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(jobs, "refresh_gold", simulate_crash)
        take_in(
            build_writer,
            [earlier_row, make_candidate(0, 2021, "nan", nu_inscricao=None)],
        )
    take_in(build_writer)
    for name, build in gold.MAIN_TABLES.items():
        assert collect_rows(lake.gold.read(name)) == collect_rows(
            build(make_silver_df(spark, [earlier_row]))
        )


def test_late_results_are_merged_on_read_and_compacted_into_silver(
    spark, lake, take_in
):
    late_rows = make_edge_case_rows(12, 240, [2022, 2023])
    columns = [*FULL_SILVER_TYPES, "merge_action"]

    def ingest_and_verify(new_rows: list[dict], cumulative_rows: list[dict]):
        take_in(
            lambda stream: jobs.stream_late_results(
                stream, lake, gold_tables=[gold.YEARLY_TABLE]
            ),
            new_rows,
        )
        expected_df = late_results.merge(
            make_silver_df(spark, ROWS),
            stage(late_results.latest_results(frame(spark, cumulative_rows))),
        )
        assert collect_sorted_rows(lake.silver.read(), *columns) == collect_sorted_rows(
            expected_df, *columns
        )
        assert collect_rows(lake.gold.read(gold.YEARLY_TABLE)) == collect_rows(
            gold.yearly_gaps(expected_df)
        )
        return expected_df

    load_years(lake, frame(spark, ROWS), "first")
    files_before = stored_files(lake.silver.year_folder(2022))
    ingest_and_verify(late_rows[:80], late_rows[:80])
    expected_df = ingest_and_verify(late_rows[60:160], late_rows[:160])
    assert stored_files(lake.silver.year_folder(2022)) == files_before

    assert (
        steps.compact_silver(lake),
        steps.compact_silver(lake),
        lake.silver.backlog().pending,
    ) == ([2022, 2023], [], [])
    assert collect_sorted_rows(
        late_results.with_merge_action(lake.silver.read()), *columns
    ) == collect_sorted_rows(expected_df, *columns)
    assert collect_rows(steps.refresh_gold(lake)[gold.YEARLY_TABLE]) == collect_rows(
        gold.yearly_gaps(expected_df)
    )
    ingest_and_verify(late_rows[:20] + late_rows[160:], late_rows)


def test_daily_counts_include_arbitrarily_late_rows(spark, lake, take_in):
    newest_first = sorted(
        ROWS, key=lambda row: row["released_at"] or datetime.min, reverse=True
    )
    for start, end in ((0, 200), (200, 450)):
        take_in(
            lambda stream: jobs.monitor_intake(stream, lake), newest_first[start:end]
        )
        expected_df = jobs.daily_intake(frame(spark, newest_first[:end]))
        assert collect_rows(
            lake.reports.read(jobs.DAILY_INTAKE)
        ) == collect_sorted_rows(expected_df)


def test_daily_counts_match_hand_computed_values(spark):
    end_of_day = datetime(2022, 1, 15, 23, 59, 59, 999999)
    rows = [
        make_candidate(1, released_at=end_of_day),
        make_candidate(1, released_at=end_of_day),
        make_candidate(2, score=""),
    ]
    rows += [
        make_candidate(3, released_at=end_of_day, tp_status_redacao=None),
        make_candidate(4, score="x", released_at=end_of_day),
    ]
    daily_counts = collect_sorted_rows(jobs.daily_intake(frame(spark, rows)))
    assert daily_counts == [(2021, end_of_day.date(), 4, 2, 50), (2021, None, 1, 0, 0)]
