"""Read yearly CSV files with differing headers, delimiters and charsets in a single splittable text scan.

Spark's CSV reader skips blank lines, accepts unclosed quotes and supports only one layout per scan. Bronze has to
account for every line of every layout, so files are read as text and parsed with built-in string functions.

Fields may be enclosed in double quotes, and embedded quotes are escaped by doubling. Backslash escapes and multiline
fields are not supported. A line is a valid record if its quotes are balanced and its field count matches the header.
"""

import codecs
import csv
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession

from scoregap.functions.hashing import fingerprint
from scoregap.functions.text import literal, map_values
from scoregap.operators.frames import (
    aggregate,
    with_columns,
    create_local_lookup,
    create_local_table,
    project,
)
from scoregap.operators.staging import StagedTable, stage
from scoregap.schema import DELIVERY_TYPES, EXAM_COLUMNS, SILVER_TYPES, text_types
from scoregap.sources.files import DataFile, FileStore, escape_glob

# Sort key for the lines of a delivery: file number, then a unique ID that increases monotonically within the file.
LINE_ORDER = ("_file_number", "row_id")
_LINE_TYPES = {
    "_file_number": "int",
    "row_id": "bigint",
    "_layout": "int",
    "line_text": "string",
}

# `row_id` packs the block number (high bits) and the reading task's sequential row counter (low bits).
_COUNTER_BITS = 33
_MAX_BLOCKS = 2**29

# SQL expression that decodes a line in each supported charset, keyed by Python codec name.
_DECODERS = {
    "utf-8": "make_valid_utf8(value)",
    "iso8859-1": "decode(binary(value), 'ISO-8859-1')",
}

_QUOTED_SPAN = '"[^"]*+"'

# Prime modulus for the hash of a file's line order.
_PRIME = 2**31 - 1

# Maximum number of files opened concurrently when reading headers.
_MAX_OPEN_FILES = 16


@dataclass(frozen=True)
class CsvFile:
    """An input CSV file. `path` may also be a directory of part files, which are concatenated in name order."""

    path: str
    batch_year: int
    separator: str = ";"
    charset: str = "ISO-8859-1"
    name: str | None = None

    def __post_init__(self):
        if codecs.lookup(self.charset).name not in _DECODERS:
            raise ValueError(
                f"{self.path}: the charset must be UTF-8 or ISO-8859-1, not {self.charset}"
            )
        if len(self.separator) != 1 or self.separator == '"':
            raise ValueError(
                f"{self.path}: the separator must be one character other than the double quote"
            )


@dataclass(frozen=True)
class CsvLayout:
    """A column layout defined by a delimiter and a header line. Multiple files may share a layout."""

    separator: str
    header: str

    @cached_property
    def names(self) -> list[str]:
        """Lowercase column names parsed from the header."""
        return [
            name.lower()
            for name in next(csv.reader([self.header], delimiter=self.separator))
        ]

    @cached_property
    def columns(self) -> list[str]:
        """Column names as stored. Empty, duplicate or reserved names are prefixed with their position."""
        reserved = {"", *DELIVERY_TYPES, *SILVER_TYPES}
        return [
            (
                f"column_{pos}_{name}"
                if name in reserved or name in self.names[: pos - 1] or name[0] == "_"
                else name
            )
            for pos, name in enumerate(self.names, 1)
        ]

    def place_of(self, column: str) -> int | None:
        """Return the column's zero-based field index, or None if it is absent."""
        return self.columns.index(column) if column in self.columns else None

    @property
    def missing_columns(self) -> list[str]:
        """Exam columns missing from the header."""
        return sorted(set(EXAM_COLUMNS) - set(self.names))

    @property
    def extra_columns(self) -> list[str]:
        """Header columns that are not exam columns."""
        return sorted(set(self.names) - set(EXAM_COLUMNS))


def merge_layout_columns(layouts: Iterable[CsvLayout]) -> list[str]:
    """Return the exam columns, followed by all other distinct columns in the layouts."""
    return list(
        dict.fromkeys(
            [*EXAM_COLUMNS, *(name for layout in layouts for name in layout.columns)]
        )
    )


@dataclass(frozen=True)
class DeliveredFile:
    """Metadata for a delivered file: its name, batch year and layout."""

    name: str
    batch_year: int
    layout: CsvLayout


def _assign_layout_ids(files: Sequence[DeliveredFile]) -> dict[CsvLayout, int]:
    return {
        layout: layout_id
        for layout_id, layout in enumerate(dict.fromkeys(file.layout for file in files))
    }


@dataclass(frozen=True)
class CsvDelivery:
    """Files in delivery order and their lines, keyed by `LINE_ORDER` and tagged with a `_layout` ID.

    The first `like_header` line of each file is its header. Lines are scanned twice: once to compute counts and
    hashes and isolate malformed or header-like lines, and once to parse records. Query plan size grows with the
    number of distinct layouts; per-file metadata is added with a join.
    """

    files: Sequence[DeliveredFile]
    lines: DataFrame

    @cached_property
    def _layouts(self) -> dict[CsvLayout, int]:
        return _assign_layout_ids(self.files)

    @property
    def incomplete_files(self) -> dict[str, list[str]]:
        """Missing exam columns by file name, for files that lack any."""
        return {
            file.name: file.layout.missing_columns
            for file in self.files
            if file.layout.missing_columns
        }

    def _per_layout(self, get_value: Callable[[CsvLayout], int | str | None]) -> str:
        return map_values(
            "_layout",
            {
                layout_id: get_value(layout)
                for layout, layout_id in self._layouts.items()
            },
        )

    def _by_separator(self, build_expr: Callable[[str], str]) -> str:
        """Build an expression with one branch per literal delimiter, so regex patterns are compiled only once."""
        *others, last = sorted({layout.separator for layout in self._layouts}) or [","]
        separator_expr = self._per_layout(lambda layout: layout.separator)
        branches = " ".join(
            f"WHEN {literal(separator)} THEN {build_expr(separator)}"
            for separator in others
        )
        return (
            f"CASE {separator_expr} {branches} ELSE {build_expr(last)} END"
            if others
            else build_expr(last)
        )

    @property
    def _is_record(self) -> str:
        expected_count = self._per_layout(lambda layout: len(layout.names))
        return f"(line_text <> '' AND {self._by_separator(_field_count_expr)} <=> {expected_count})"

    @cached_property
    def _tallies(self) -> DataFrame:
        """Counts and hash sums: one row per block for valid records, plus one per malformed or header-like line."""
        flagged_df = with_columns(
            self.lines,
            is_record=self._is_record,
            content="xxhash64(line_text)",
            check="hash(line_text)",
        )
        line_columns = {"line_id": "row_id", "line_text": "line_text"}
        line_keys = {
            name: f"if(is_record AND NOT like_header, NULL, {column})"
            for name, column in line_columns.items()
        }
        position_expr = f"(row_id & {2**_COUNTER_BITS - 1}) % {_PRIME}"
        stats_df = aggregate(
            with_columns(
                flagged_df, **line_keys, block=f"shiftright(row_id, {_COUNTER_BITS})"
            ),
            [
                "_file_number",
                "_layout",
                "block",
                "is_record",
                "like_header",
                *line_keys,
            ],
            lines="count(*)",
            high="sum(shiftright(content, 32))",
            low=f"sum(content & {2**32 - 1})",
            check="sum(check)",
            first=f"min({position_expr})",
            placed=f"sum({position_expr} * check % {_PRIME})",
        )
        return stage(stats_df).frame

    @cached_property
    def summary(self) -> StagedTable:
        """One row per `_file_number` with `line_count`, `record_count`, `_file_hash` and source metadata.

        Counts exclude the header. `_file_hash` is an order-independent hash of the file's lines, as 32 hex digits.
        `order_hash` also depends on line order and on where Spark splits a large file.
        """
        sum_exprs = {
            name: f"sum({name})"
            for name in ("lines", "records", "high", "low", "check")
        }
        stats_df = with_columns(
            self._tallies,
            records="if(is_record, lines, 0)",
            header_id="if(like_header, line_id, NULL)",
        )
        block_order_hash = (
            f"pmod(sum(placed) - min(first) * (sum(check) % {_PRIME}), {_PRIME})"
        )
        blocks_df = aggregate(
            stats_df,
            ["_file_number", "block"],
            **sum_exprs,
            header_id="min(header_id)",
            order=block_order_hash,
        )
        numbered_df = with_columns(
            blocks_df,
            block="row_number() OVER (PARTITION BY _file_number ORDER BY block)",
        )
        file_order_hash = "bit_xor(xxhash64(block, order))"
        file_stats_df = aggregate(
            numbered_df,
            ["_file_number"],
            **sum_exprs,
            header_id="min(header_id)",
            order_hash=file_order_hash,
        )
        metadata = (
            (file.batch_year, file.name, file.layout.header, self._layouts[file.layout])
            for file in self.files
        )
        metadata_df = create_local_table(
            self.lines.sparkSession,
            [(file_number, *row) for file_number, row in enumerate(metadata)],
            {
                "_file_number": "int",
                "batch_year": "bigint",
                "_source": "string",
                "header": "string",
                "_layout": "int",
            },
        )
        summary_df = project(
            metadata_df.join(file_stats_df, "_file_number", "left"),
            *("_file_number", "batch_year", "_source", "header_id", "order_hash"),
            separator=f"string({self._per_layout(lambda layout: layout.separator)})",
            missing_columns=f"string({self._per_layout(lambda layout: ','.join(layout.missing_columns))})",
            extra_columns=f"string({self._per_layout(lambda layout: ','.join(layout.extra_columns))})",
            line_count="coalesce(lines - int(header_id IS NOT NULL), 0)",
            record_count="greatest(records - int(header_id IS NOT NULL), 0)",
            _file_hash="md5(concat_ws(':', header, lines, high, low, check))",
        )
        return stage(summary_df)

    def yearly_digests(self) -> DataFrame:
        """Return one `digest` per batch year, covering its files, their lines and the order of both."""
        numbered_df = with_columns(
            self.summary.frame,
            place="row_number() OVER (PARTITION BY batch_year ORDER BY _file_number)",
        )
        digest_columns = ["place", "_source", "separator", "_file_hash", "order_hash"]
        return aggregate(
            numbered_df, ["batch_year"], digest=fingerprint(digest_columns)
        )

    def _with_origin(self, lines_df: DataFrame) -> DataFrame:
        """Join each line to its file summary and drop the header lines."""
        return lines_df.join(self.summary.for_join(), "_file_number").filter(
            "NOT (like_header AND row_id = header_id)"
        )

    def _set_apart(self) -> DataFrame:
        return with_columns(
            self._tallies.filter("line_id IS NOT NULL"), row_id="line_id"
        )

    def records(self) -> DataFrame:
        """Return the parsed records with `batch_year`, `_source`, `_file_hash` and the file-level `_refused` flag.

        Empty fields and missing columns are null.
        """
        valid_df = self.lines.filter(f"NOT like_header AND {self._is_record}")
        lines_df = valid_df.unionByName(
            self._set_apart().filter("is_record").select(*valid_df.columns)
        )
        column_exprs = {
            name: f"nullif(get(_fields, {self._per_layout(lambda layout: layout.place_of(name))}), '')"
            for name in merge_layout_columns(self._layouts)
        }
        parsed_df = with_columns(
            self._with_origin(lines_df), _fields=self._by_separator(_split_fields_expr)
        )
        lineage_columns = {
            name: name for name in ("batch_year", "_source", "_file_hash")
        }
        return project(
            parsed_df,
            *LINE_ORDER,
            **column_exprs,
            **lineage_columns,
            _refused="missing_columns <> ''",
        )

    def malformed_lines(self) -> DataFrame:
        """Return the lines that are not valid records, with `batch_year` and `_source`."""
        malformed_df = self._with_origin(self._set_apart().filter("NOT is_record"))
        return malformed_df.select(*LINE_ORDER, "line_text", "batch_year", "_source")


def _field_count_expr(separator: str) -> str:
    """Build a SQL expression for the number of fields in `line_text`, or null if a quote is unclosed."""

    def count_fields(text_expr: str) -> str:
        separator_bytes = f"octet_length({text_expr}) - octet_length(replace({text_expr}, {literal(separator)}))"
        return f"({separator_bytes}) DIV {len(separator.encode())} + 1"

    outside_quotes = f"regexp_replace(line_text, {literal(_QUOTED_SPAN)}, '')"
    return (
        f"""CASE WHEN NOT contains(line_text, '"') THEN {count_fields("line_text")}"""
        f""" WHEN NOT contains({outside_quotes}, '"') THEN {count_fields(outside_quotes)} END"""
    )


def _split_fields_expr(separator: str) -> str:
    """Build a SQL expression that splits a record into fields and strips their enclosing quotes.

    Most lines have no quotes and take the plain `split` fast path.
    """
    separator_pattern = rf"\x{{{ord(separator):x}}}"
    field_pattern = (
        f'((?:[^"{separator_pattern}]++|{_QUOTED_SPAN})*+){separator_pattern}'
    )
    raw_fields = f"regexp_extract_all(line_text || {literal(separator)}, {literal(field_pattern)})"
    unquoted = """if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    split_pattern = literal(separator if separator.isalnum() else f"\\{separator}")
    return f"""if(contains(line_text, '"'), transform({raw_fields}, field -> {unquoted}), split(line_text, {split_pattern}))"""


def _inspect_files(
    spark: SparkSession, files: Sequence[CsvFile]
) -> list[tuple[DeliveredFile, list[DataFile]]]:
    """List each input's non-empty part files and read its header, using a thread pool."""
    paths = [file.path.rstrip("/") for file in files]
    stores = {
        directory: FileStore(spark, directory or ".")
        for directory in set(map(dirname, paths))
    }

    def inspect_file(file: CsvFile, path: str) -> tuple[DeliveredFile, list[DataFile]]:
        store = stores[dirname(path)]
        parts = [part for part in store.data_files(basename(path)) if part.size]
        header = (
            store.first_line(parts[0])
            .removeprefix(codecs.BOM_UTF8)
            .decode(file.charset)
            if parts
            else ""
        )
        return (
            DeliveredFile(
                file.name or basename(path),
                file.batch_year,
                CsvLayout(file.separator, header),
            ),
            parts,
        )

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return list(pool.map(inspect_file, files, paths))


def read_files(spark: SparkSession, files: Sequence[CsvFile]) -> CsvDelivery:
    """Read CSV files, given in delivery order. Only the headers are read on the driver."""
    inspected = _inspect_files(spark, files)
    delivered_files = [file for file, _ in inspected]
    layout_ids = _assign_layout_ids(delivered_files)
    all_parts = [
        (
            part,
            file_number,
            layout_ids[file.layout],
            codecs.lookup(source.charset).name,
            None if part_index else file.layout.header,
        )
        for file_number, (source, (file, parts)) in enumerate(
            zip(files, inspected, strict=True)
        )
        for part_index, part in enumerate(parts)
    ]
    if not all_parts:
        return CsvDelivery(
            delivered_files,
            create_local_table(spark, [], _LINE_TYPES | {"like_header": "boolean"}),
        )

    # Derive block numbers from byte offsets, using a stride far smaller than any block.
    stride = sum(part.size for part, *_ in all_parts) // _MAX_BLOCKS + 1
    first_blocks = accumulate(
        (part.size // stride + 1 for part, *_ in all_parts[:-1]), initial=0
    )
    part_lookup_df = create_local_lookup(
        spark,
        [
            (first_block, *metadata, part.uri)
            for (part, *metadata), first_block in zip(
                all_parts, first_blocks, strict=True
            )
        ],
        {"first_block": "bigint", "_file_number": "int", "_layout": "int"}
        | text_types("charset", "header", "uri"),
    )
    raw_df = project(
        spark.read.text(sorted({escape_glob(part.path) for part, *_ in all_parts})),
        "value",
        uri="_metadata.file_path",
        start="_metadata.file_block_start",
        counter=f"monotonically_increasing_id() & {2**_COUNTER_BITS - 1}",
    )
    decode_branches = " ".join(
        f"WHEN {literal(charset)} THEN {decoder}"
        for charset, decoder in _DECODERS.items()
    )
    # The `stack` generator blocks predicate pushdown, so each line is decoded once rather than once per predicate.
    lines_df = with_columns(
        raw_df.join(part_lookup_df, "uri"),
        row_id=f"shiftleft(first_block + start DIV {stride}, {_COUNTER_BITS}) + counter",
        line_text=f"stack(1, CASE charset {decode_branches} END)",
    )
    return CsvDelivery(
        delivered_files,
        project(
            lines_df, *_LINE_TYPES, like_header="start = 0 AND line_text <=> header"
        ),
    )


def read_archive(files_df: DataFrame, lines_df: DataFrame) -> CsvDelivery:
    """Read files archived in two tables: one with a row per file, the other with a row per decoded line.

    `files_df` has file_id, file_name, batch_year, field_sep and header_line; `lines_df` has line_id, file_id
    and line_text. Lines with no match in `files_df` are ignored.
    """
    file_rows = sorted(
        files_df.select(
            "file_id", "file_name", "batch_year", "field_sep", "header_line"
        ).collect()
    )
    files = [
        DeliveredFile(
            row.file_name, row.batch_year, CsvLayout(row.field_sep, row.header_line)
        )
        for row in file_rows
    ]
    layout_ids = _assign_layout_ids(files)
    lookup_rows = [
        (row.file_id, file_number, layout_ids[files[file_number].layout])
        for file_number, row in enumerate(file_rows)
    ]
    types = {"file_id": "bigint", "_file_number": "int", "_layout": "int"}
    joined_df = with_columns(
        lines_df.join(
            create_local_lookup(files_df.sparkSession, lookup_rows, types), "file_id"
        ),
        row_id="line_id",
    )
    return CsvDelivery(files, project(joined_df, *_LINE_TYPES, like_header="false"))
