"""Test helpers for comparing tables and querying Parquet directories with DuckDB."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_duckdb_query(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run ``sql`` against the Parquet tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, and DuckDB relies on them unless can_have_nan is set.
            scan = f"read_parquet('{files}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {path.stem} AS FROM {scan}")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def read_archive(data_dir: str, split: str | None = None) -> pd.DataFrame:
    """Read the lot archive with pandas, optionally filtering to one split."""
    lots = pd.read_parquet(f"{data_dir}/lot_archive.parquet")
    return lots if split is None else lots[lots.split_name == split]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a small Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def assert_balanced_split(rates: pd.Series, splits: pd.Series) -> None:
    """Assert that splits have the exact expected sizes and are stratified by defect-rate quartile."""
    strata = pd.qcut(rates, 4, labels=False, duplicates="drop")
    for name, divisor in (("test", 5), ("validation", 4)):
        in_split = splits == name
        assert in_split.sum() == math.ceil(len(splits) / divisor)
        expected_counts = strata.value_counts() * in_split.mean()
        assert (in_split.groupby(strata).sum() - expected_counts).abs().max() < 1
        strata = strata[~in_split]
        splits = splits[~in_split]
    assert set(splits) == {"train"}


def collect_records(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) of a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual, expected, absolute: float = 1e-15, relative: float = 1e-9
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, relative, absolute, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            mismatches = [(left, right) for left, right in pairs if left != right]
            assert not mismatches[:5], name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        pc.round(c, 9) for c in table.columns if pa.types.is_floating(c.type)
    ]
    keys = pa.table(
        {str(i): column for i, column in enumerate(exact_columns + rounded_columns)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
