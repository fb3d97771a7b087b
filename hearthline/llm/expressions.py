"""Column helpers that use built-in Spark functions only."""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    get,
    length,
    lit,
    nvl,
    reverse,
    sequence,
    size,
    transform,
    when,
)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a lambda."""
    return transform(F.array(value), body)[0]


def prefix_sums(
    values: Column, add: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the cumulative sums of a numeric array in log2(n) doubling passes."""

    def add_shifted(sums: Column, step: Column) -> Column:
        return transform(sums, lambda x, i: add(x, nvl(get(sums, i - step), lit(0))))

    return bind(
        values, lambda array: aggregate(_powers_of_two(array), array, add_shifted)
    )


def count_at_most(sorted_array: Column, limit: Column) -> Column:
    """Count the elements of an ascending array that are at most ``limit``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) <= limit, count + step
        ).otherwise(count)

    return aggregate(reverse(_powers_of_two(sorted_array)), lit(0), advance)


def _powers_of_two(array: Column) -> Column:
    """Return the powers of two (1, 2, 4, ...) up to the size of ``array``."""
    exponents = sequence(lit(0), length(F.bin(size(array))) - 1)
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )
