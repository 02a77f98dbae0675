"""Command-line interface: `python -m scoregap <base folder> <command> ...`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoregap.analyses.census import compute_network_gaps
from scoregap.codes import LEGACY_SCHOOL_TYPES
from scoregap.layers.gold import MAIN_TABLES
from scoregap.operators.frames import MissingColumnsError
from scoregap.plans import runs, steps
from scoregap.quality.profiles import audit_files
from scoregap.quality.reconciliation import reconcile_gold
from scoregap.reports.catalog import REPORTS, publish_report
from scoregap.reports.exports import export_query
from scoregap.session import build_session
from scoregap.sources.delimited import CsvFile, read_files
from scoregap.sources.files import UnreadableFileError
from scoregap.sources.lake import Lake
from scoregap.sources.stored import UnfinishedYearsError
from scoregap.streaming import jobs

_STREAMS = (
    jobs.CANDIDATES_STREAM,
    jobs.LATE_RESULTS_STREAM,
    jobs.BRONZE_STREAM,
    jobs.DAILY_INTAKE,
)

# Limits the terminal preview only; results are written in full.
_MAX_DISPLAY_ROWS = 50
_CSV_USAGE = "YEAR PATH [SEPARATOR [CHARSET]]"


class _AddCsvFile(argparse.Action):
    """Append a `CsvFile` for each occurrence of the option."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not (2 <= len(values) <= 4 and values[0].isdigit()):
            parser.error(f"{option_string} takes {_CSV_USAGE}")
        year, path, *dialect = values
        try:
            file = CsvFile(path, int(year), *dialect)
        except (LookupError, ValueError) as exc:
            parser.error(str(exc))
        setattr(namespace, self.dest, [*(getattr(namespace, self.dest) or []), file])


def _read_states(lake: Lake, args: argparse.Namespace) -> DataFrame | None:
    return lake.spark.read.parquet(args.states) if args.states else None


def _build_rules(lake: Lake, args: argparse.Namespace) -> runs.RunConfig:
    return runs.RunConfig(
        states=_read_states(lake, args),
        school_types=LEGACY_SCHOOL_TYPES if args.legacy_school_codes else None,
        mean_score=args.mean_score,
        max_failed_percent=args.max_failed_percent,
    )


def _audit(lake: Lake, args: argparse.Namespace) -> None:
    _store_and_show(
        lake, "csv_file_audit", audit_files(read_files(lake.spark, args.csv))
    )


def _run(lake: Lake, args: argparse.Namespace) -> None:
    config = _build_rules(lake, args)
    if args.csv:
        selected_files = [
            file for file in args.csv if not args.years or file.batch_year in args.years
        ]
        result = runs.run_csv_files(lake, selected_files, config, args.resume)
    else:
        result = runs.run_layers(
            lake,
            lake.spark.read.parquet(args.table),
            args.table,
            args.years,
            config,
            args.resume,
        )
    _show_all(result.gold)


def _rebuild(lake: Lake, args: argparse.Namespace) -> None:
    _show_all(runs.rebuild(lake, _build_rules(lake, args)).gold)


def _check_gold(lake: Lake, args: argparse.Namespace) -> None:
    print(
        "Gold tables that need a refresh:",
        ", ".join(reconcile_gold(lake).outdated_tables) or "none",
    )


def _reload(lake: Lake, args: argparse.Namespace) -> None:
    runs.load_years(
        lake, lake.spark.read.parquet(args.table), args.table, _read_states(lake, args)
    )
    _show_all(steps.refresh_gold(lake))


def _merge_late(lake: Lake, args: argparse.Namespace) -> None:
    steps.merge_late_results(
        lake, lake.spark.read.parquet(args.table), _read_states(lake, args), args.table
    )
    _show_all(steps.refresh_gold(lake))


def _run_stream(lake: Lake, args: argparse.Namespace) -> None:
    stream_df = jobs.read_inbox(lake.spark, args.inbox, args.max_bytes)
    if args.stream == jobs.CANDIDATES_STREAM:
        writer = jobs.stream_candidates(
            stream_df,
            lake,
            _read_states(lake, args),
            list(MAIN_TABLES),
            args.fold_after,
        )
    elif args.stream == jobs.LATE_RESULTS_STREAM:
        writer = jobs.stream_late_results(
            stream_df,
            lake,
            _read_states(lake, args),
            list(MAIN_TABLES),
            args.fold_after,
        )
    elif args.stream == jobs.DAILY_INTAKE:
        writer = jobs.monitor_intake(stream_df, lake)
    else:
        writer = jobs.append_bronze(stream_df, lake, args.inbox)
    triggered_writer = (
        writer.trigger(processingTime=args.every)
        if args.every
        else writer.trigger(availableNow=True)
    )
    triggered_writer.start().awaitTermination()


def _compact(lake: Lake, args: argparse.Namespace) -> None:
    print("rewrote batch years", steps.compact_silver(lake))


def _report(lake: Lake, args: argparse.Namespace) -> None:
    _show_all({name: publish_report(lake, name) for name in args.names})


def _census(lake: Lake, args: argparse.Namespace) -> None:
    gaps = compute_network_gaps(
        steps.read_complete_silver(lake), lake.spark.read.parquet(args.table)
    )
    _store_and_show(lake, "census_network_gaps", gaps)


def _sql(lake: Lake, args: argparse.Namespace) -> None:
    _show_all({args.into: export_query(lake, args.query, args.into)})


def _store_and_show(lake: Lake, name: str, report: DataFrame) -> None:
    _show_all({name: lake.reports.replace(name, report)})


def _show_all(tables: dict[str, DataFrame]) -> None:
    for name, table in tables.items():
        print(name)
        table.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scoregap", description="Clean exam results and measure score gaps."
    )
    parser.add_argument("base", help="the folder that holds the layers")
    parser.add_argument(
        "--states",
        metavar="PARQUET",
        help="a table of uf and regiao to replace the built-in list",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        return subparser

    audit_parser = add_command(
        "audit",
        _audit,
        "check CSV files for missing columns and malformed lines, without loading them",
    )
    audit_parser.add_argument(
        "--csv",
        nargs="+",
        action=_AddCsvFile,
        required=True,
        help=f"{_CSV_USAGE}, once per file",
    )

    run_parser = add_command(
        "run", _run, "take a delivery through Bronze and Silver to Gold"
    )
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--table", metavar="PARQUET", help="raw rows with row_id and batch_year"
    )
    source_group.add_argument(
        "--csv", nargs="+", action=_AddCsvFile, help=f"{_CSV_USAGE}, once per file"
    )
    run_parser.add_argument(
        "--years", type=int, nargs="+", help="the batch years to run; by default all"
    )
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="build only what a stopped run left unfinished",
    )
    for command_parser in (
        run_parser,
        add_command(
            "rebuild",
            _rebuild,
            "make Silver and Gold anew from Bronze and the kept corrections",
        ),
    ):
        command_parser.add_argument(
            "--legacy-school-codes",
            action="store_true",
            help="count school code 1 as public",
        )
        command_parser.add_argument(
            "--mean-score",
            action="store_true",
            help="store each candidate's mean score in Silver",
        )
        command_parser.add_argument(
            "--max-failed-percent",
            type=float,
            help="keep years that fail the quality gate out of Gold",
        )

    add_command(
        "reload", _reload, "replace reissued years and refresh Gold"
    ).add_argument("table", metavar="PARQUET")
    add_command(
        "merge-late", _merge_late, "apply late results and refresh Gold"
    ).add_argument("table", metavar="PARQUET")

    follow_parser = add_command(
        "follow", _run_stream, "take in the files that have arrived in a folder"
    )
    follow_parser.add_argument("stream", choices=_STREAMS)
    follow_parser.add_argument("inbox")
    follow_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, as in '5 minutes'",
    )
    follow_parser.add_argument("--max-bytes", type=int, help="the size of an increment")
    follow_parser.add_argument(
        "--fold-after",
        type=int,
        default=jobs.COMPACTION_THRESHOLD,
        help="increments between two folds",
    )
    add_command(
        "fold",
        _compact,
        "merge the streams' increments into Silver's yearly folders now",
    )
    add_command("check-gold", _check_gold, "compare every published figure with Silver")

    report_parser = add_command(
        "report", _report, "draw reports from the stored layers and store them"
    )
    report_parser.add_argument(
        "names", nargs="+", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    census_parser = add_command(
        "census", _census, "compare school networks by the returns of a school census"
    )
    census_parser.add_argument("table", metavar="PARQUET")
    sql_parser = add_command(
        "sql",
        _sql,
        "query Silver, Gold and the reports by name, and store the whole result",
    )
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--into",
        default="sql_result",
        metavar="NAME",
        help="the report that the result replaces",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoregap").setLevel(logging.INFO)
    try:
        args.action(Lake(spark or build_session(), args.base), args)
    except (
        FileNotFoundError,
        MissingColumnsError,
        UnfinishedYearsError,
        UnreadableFileError,
    ) as exc:
        raise SystemExit(f"scoregap: {exc}") from exc
