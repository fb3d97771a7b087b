"""Helpers for validating and quantizing vector columns and converting them from Arrow to NumPy."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, try_add, when
from pyspark.sql.types import IntegralType


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null with no null, NaN or infinite elements. Never null."""
    all_finite = forall(
        vector, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return coalesce(all_finite, lit(False))


def quantize(vector: Column, scale: float, offset: int = 0) -> Column:
    """Quantize each element to the long ``floor(scale * x) + offset``; null unless ``is_finite``.

    Values outside the range of a long are clamped to that range.
    """

    def quantize_element(value: Column) -> Column:
        floored = floor(value.cast("double") * scale)
        return coalesce(try_add(floored, lit(offset)), floored) if offset else floored

    return when(is_finite(vector), transform(vector, quantize_element))


def has_integer_elements(df: DataFrame, column: str) -> bool:
    """Return whether a vector column has an integral element type."""
    return isinstance(df.select(column).schema[0].dataType.elementType, IntegralType)


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack finite vectors as matrix rows, right-padded with zeros to the longest length."""
    lengths = np.asarray(pc.list_value_length(vectors))
    values = np.asarray(pc.list_flatten(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
