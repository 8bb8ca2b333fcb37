"""Compare a plan's result with DuckDB's result on the same snapshot."""

import math
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb

from reissue.sources.snapshot import SCHEMAS


def run_plans_concurrently(spark, plans, folder):
    """Run the plans and return a completed future for each. Small jobs mostly wait, so concurrency is much faster."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda fn: fn(spark, str(folder)).toArrow(), plan)
            for name, plan in plans.items()
        }


def get_selected_names(request):
    """Return the ``name`` parameters of the tests selected to run in the requesting module."""
    items = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return {item.callspec.params.get("name") for item in items}


def run_duckdb_query(query, folder):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that schemas and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows != {len(expected_rows)}"


def _column_types(table):
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sort_indices = [
        index for index, field in enumerate(table.schema) if field.type != "double"
    ]
    return sorted(
        rows,
        key=lambda row: [
            (row[index] is not None, row[index]) for index in sort_indices
        ],
    )


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
