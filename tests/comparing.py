"""Helpers for comparing Spark results with their SQL definitions."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from tests.samples import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls last."""
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is None, value) for value in row],
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        for name, value in actual_row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-10, abs_tol=1e-10
                ), (name, actual_row, expected_row)
            else:
                assert value == expected_row[name], (name, actual_row, expected_row)


def stored_files(directory: str) -> dict[str, int]:
    """Map every file under a directory to its modification time, for asserting that nothing changed."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


@contextmanager
def computed_ahead(
    compute: Callable, cases: Iterable[tuple]
) -> Iterator[dict[tuple, Future]]:
    """Submit all cases to a thread pool. Query planning dominates small Spark jobs, so this saves minutes."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(compute, *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_cases(request, *param_names: str) -> list[tuple]:
    """Return the parameter values of the module's selected tests that use the requesting fixture."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    items_using_fixture = (
        item for item in module_items if request.fixturename in item.fixturenames
    )
    return [
        tuple(item.callspec.params[name] for name in param_names)
        for item in items_using_fixture
    ]
