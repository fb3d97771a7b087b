"""Helpers for building Spark SQL expressions.

Lot tables are wide, and every ``Column`` operation is a call into the JVM. Expressions over all
features are therefore built as SQL strings, which Spark receives in one call.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | Sequence | None) -> str:
    """Convert a Python value to a SQL literal. Floats keep full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    if isinstance(value, int):
        return str(value)
    return array_expr(map(literal, value))


def array_expr(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def nan_to_null(name: str) -> str:
    """Cast a numeric column to double and replace NaN with null so that aggregates skip it."""
    return f"nanvl(double({quote_identifier(name)}), NULL)"


def nan_to_null_columns(names: Iterable[str]) -> list[str]:
    """Apply ``nan_to_null`` to each column, preserving the column names."""
    return [f"{nan_to_null(name)} AS {quote_identifier(name)}" for name in names]


def unpack_array(array: str, names: Iterable[str]) -> list[str]:
    """Expand an array into one named column per element."""
    return [
        f"{array}[{index}] AS {quote_identifier(name)}"
        for index, name in enumerate(names)
    ]


def unpivot_arrays(**arrays: str) -> str:
    """Build a generator that zips equal-length arrays and explodes them to one row per element."""
    return f"inline(arrays_zip({', '.join(arrays.values())})) AS ({', '.join(arrays)})"


def deterministic_uniform(seed: int, *keys: str) -> str:
    """Hash the seed and key columns to a uniform value in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    hashed = f"xxhash64({seed}L, {', '.join(map(quote_identifier, keys))})"
    return f"(shiftrightunsigned({hashed}, 11) / {2**53}D)"


def to_columns(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for use in ``agg`` and ``select``."""
    return [expr(expression) for expression in expressions]
