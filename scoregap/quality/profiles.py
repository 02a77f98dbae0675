"""Profiling of raw data, including invalid rows: duplicate IDs, code drift, missing values and malformed files."""

from pyspark.sql import DataFrame, SparkSession

from scoregap import codes
from scoregap.functions.parsing import parse_integer
from scoregap.functions.text import is_in, quoted
from scoregap.operators.frames import aggregate, project
from scoregap.operators.lookup import Lookup, join_lookups
from scoregap.operators.staging import stage
from scoregap.schema import EXAM_COLUMNS
from scoregap.sources.delimited import CsvDelivery, read_archive
from scoregap.sources.tables import read_states, read_table

# Strings that exporters write in place of null.
NULL_PLACEHOLDERS = ("", "nan", "None")


def repeated_ids(raw_df: DataFrame) -> DataFrame:
    """Return each duplicated registration ID with its row count, batch count and distinct version count."""
    # Duplicates are rare, so find them using only the ID column and compare full rows for just those IDs.
    df = raw_df.filter("nu_inscricao IS NOT NULL").select(
        "row_id", "batch_year", *EXAM_COLUMNS
    )
    duplicate_ids_df = aggregate(
        df, ["nu_inscricao"], id_rows="count(*)", repeats="count(*) > 1"
    ).filter("repeats")
    duplicates_df = join_lookups(
        df, Lookup(duplicate_ids_df, ["nu_inscricao"], count_column="id_rows")
    ).filter("repeats")
    version_columns = ", ".join(name for name in EXAM_COLUMNS if name != "nu_inscricao")
    return aggregate(
        duplicates_df,
        ["nu_inscricao"],
        row_count="count(*)",
        batch_count="count(DISTINCT batch_year)",
        version_count=f"count(DISTINCT struct({version_columns}))",
        first_row_id="min(row_id)",
    )


def code_frequencies(raw_df: DataFrame, states: DataFrame) -> DataFrame:
    """Compute value frequencies per batch year and categorical column, flagging known and first-seen codes."""
    codes_df = project(
        raw_df,
        "batch_year",
        "sg_uf_prova",
        "q006",
        tp_escola=f"string({parse_integer('tp_escola')})",
    )
    unpivoted_df = codes_df.unpivot("batch_year", None, "column_name", "code_value")
    counts_df = stage(
        aggregate(
            unpivoted_df,
            ["batch_year", "column_name", "code_value"],
            row_count="count(*)",
        )
    ).frame
    # A corrupted column can have as many distinct values as rows, so join batch sizes instead of using a window.
    batch_sizes_df = aggregate(
        counts_df.filter("column_name = 'q006'"),
        ["batch_year"],
        batch_rows="sum(row_count)",
    )
    known_states_df = project(states, code_value="uf", is_state="true")
    is_known_expr = (
        f"CASE column_name WHEN 'sg_uf_prova' THEN is_state WHEN 'q006' THEN"
        f" {is_in('code_value', codes.INCOME_LETTERS)} ELSE {is_in('code_value', map(str, codes.SCHOOL_TYPES))} END"
    )
    return project(
        join_lookups(counts_df, Lookup(batch_sizes_df, ["batch_year"])).join(
            known_states_df, "code_value", "left"
        ),
        *counts_df.columns,
        pct_of_batch="100D * row_count / batch_rows",
        is_known=f"({is_known_expr}) IS TRUE",
        is_new="batch_year = min(batch_year) OVER (PARTITION BY column_name, code_value)",
    )


def text_column_profile(raw_df: DataFrame) -> DataFrame:
    """Compute null, placeholder and exact distinct counts and the maximum length per batch year and string column."""
    string_columns = [
        quoted(name) for name, dtype in raw_df.dtypes if dtype == "string"
    ]
    unpivoted_df = raw_df.unpivot("batch_year", string_columns, "column_name", "value")
    return aggregate(
        aggregate(
            unpivoted_df, ["value", "batch_year", "column_name"], rows="count(*)"
        ),
        ["batch_year", "column_name"],
        row_count="sum(rows)",
        null_count="sum(if(value IS NULL, rows, 0))",
        placeholder_count=f"sum(if({is_in('value', NULL_PLACEHOLDERS)}, rows, 0))",
        distinct_count="count(value)",
        max_length="bigint(max(length(value)))",
    )


def audit_files(delivery: CsvDelivery) -> DataFrame:
    """Report the record count, malformed line count, and missing or extra header columns for each CSV file."""
    return project(
        delivery.summary.frame,
        "_source AS file_name",
        "batch_year",
        "line_count",
        "record_count",
        bad_line_count="line_count - record_count",
        missing_columns="missing_columns",
        extra_columns="extra_columns",
        is_usable="missing_columns = ''",
    )


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate registration IDs in `candidates` and whether their rows conflict."""
    return repeated_ids(read_table(spark, data_dir, "candidates"))


def code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the state, income and school codes in `candidates` by year, flagging new and unknown values."""
    return code_frequencies(
        read_table(spark, data_dir, "candidates"), read_states(spark, data_dir)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct counts and lengths for every string column in `candidates`."""
    return text_column_profile(read_table(spark, data_dir, "candidates"))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the archived CSV files are valid for ingestion."""
    return audit_files(
        read_archive(
            read_table(spark, data_dir, "csv_files"),
            read_table(spark, data_dir, "csv_lines"),
        )
    )
