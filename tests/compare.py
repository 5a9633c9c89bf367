"""Compare a DataFrame with a DuckDB query result by column names, types and rows, ignoring row order."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame matches the query result. Return the row count so callers can reject empty results."""
    expected = run_sql(sql, data_dir)
    assert actual.dtypes == [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    _assert_tables_equal(actual.toArrow(), expected)
    return expected.num_rows


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    _assert_tables_equal(actual.toArrow(), expected.toArrow())


def _assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, table.to_pylist()))
        for table in (actual, expected)
    )
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if unexpected or missing:
        raise AssertionError(
            f"{unexpected.total()} surplus rows, such as {sorted(unexpected, key=repr)[:2]}\n"
            f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:2]}"
        )


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else _reduce_float_precision(value)
    return value


def _reduce_float_precision(value: float) -> float:
    """Round off the low-order mantissa bits of a double, which depend on the order of operations."""
    if math.isinf(value):
        return value
    mantissa, exponent = math.frexp(value)
    return math.ldexp(round(mantissa * 2**32), exponent - 32)
