"""Run DuckDB SQL against a data directory and compare tables regardless of row order."""

import math

import duckdb
import pyarrow as pa

from touchline.schema import TABLE_TYPES


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in TABLE_TYPES:
            # Materialize the table to prevent predicate pushdown: Parquet statistics exclude NaN.
            conn.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def rows(table):
    """Collect the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    values = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(values, key=_sort_key)


def assert_tables_equal(actual, expected):
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _comparable_schema(actual) == _comparable_schema(expected)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row!r:.900} != {expected_row!r:.900}"


def _comparable_schema(table):
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.8g}"))
    return (0, 0) if value is None else (1, value)


def _values_equal(found, wanted):
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_values_equal, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
