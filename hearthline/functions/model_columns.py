"""Column expressions that apply models to the rows of a lot table.

Each function reads the model's features by name and adds one value per row without a shuffle;
joins, aggregations and rankings over the results are left to Spark. Trees are evaluated with NumPy
on Arrow batches because hundreds of trees as nested ``CASE`` expressions exceed the JVM's method
size limit: they take seconds to compile and run no faster.

Functions that accept multiple models serialize the features once and concatenate the outputs.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from hearthline.functions import shapley
from hearthline.functions.arrow import (
    BLOCK_VALUES,
    blocks,
    prevent_udf_duplication,
    matrix_to_lists,
    lists_to_matrix,
    sum_per_partition,
)
from hearthline.functions.ensemble import Batch, Model
from hearthline.functions.sql import array_expr, nan_to_null

# Maps each setting name to its allowed (min, max) values.
Bounds = Mapping[str, tuple[float, float]]

_VARIANT_VALUES = 80_000


def feature_value_expr(model: Model, name: str) -> str:
    """Build SQL for a feature value (null if missing), using its formula if it is derived."""
    return (
        f"double({model.formulas[name]})"
        if name in model.formulas
        else nan_to_null(name)
    )


def feature_array_expr(model: Model, features: Sequence[str]) -> str:
    """Build a SQL array containing the ``feature_value_expr`` of each of ``features``."""
    return array_expr(feature_value_expr(model, name) for name in features)


def to_feature_batch(model: Model, vectors: pa.Array) -> Batch:
    """Convert ``feature_array_expr`` vectors of all model features to one NumPy array each."""
    return dict(zip(model.features, np.ascontiguousarray(lists_to_matrix(vectors).T)))


def scaled_score(model: Model) -> Column:
    """Return the raw score in training units. Filters on other columns can be pushed past it."""
    return _array_column([model], Model.scores, lambda _: 1, exploded=False)[0]


def predictions_column(*models: Model) -> Column:
    """Return an array column with each model's predicted defect rate."""
    return _array_column(models, Model.predict, lambda _: 1)


def prediction_column(model: Model) -> Column:
    """Return a column with the predicted defect rate."""
    return _array_column([model], Model.predict, lambda _: 1, exploded=False)[0]


def predict_variants(model: Model, batch: Batch, overrides: np.ndarray) -> np.ndarray:
    """Predict (variants x rows), applying each row of ``overrides``. NaN means no override."""
    # Each overridden feature is as large as the result, so process variants in cache-sized chunks.
    n_rows = len(batch[model.features[0]])
    predictions = np.empty((len(overrides), n_rows))
    step = max(_VARIANT_VALUES // n_rows, 1)
    for start in range(0, len(overrides), step):
        variant_batch = dict(batch)
        for name, values in zip(
            model.features, overrides[start : start + step].T[..., None]
        ):
            if not (unchanged := np.isnan(values)).all():
                variant_batch[name] = (
                    np.where(unchanged, batch[name], values)
                    if unchanged.any()
                    else values
                )
        predictions[start : start + step] = model.predict(variant_batch)
    return predictions


def variant_predictions(
    model: Model, variants: Sequence[Mapping[str, float]]
) -> Column:
    """Return the baseline prediction followed by one per variant (a set of feature overrides)."""
    overrides = np.array(
        [[variant.get(name, np.nan) for name in model.features] for variant in variants]
    )

    def predict(model: Model, batch: Batch) -> np.ndarray:
        return np.vstack(
            [model.predict(batch), predict_variants(model, batch, overrides)]
        )

    return _array_column([model], predict, lambda _: 1 + len(variants), _VARIANT_VALUES)


def leaf_ids_column(model: Model) -> Column:
    """Return an array column with the id of the leaf that the row reaches in each tree."""

    def compute_leaf_ids(model: Model, batch: Batch) -> np.ndarray:
        shape = batch[model.features[0]].shape
        return np.stack(
            [np.broadcast_to(tree.leaf_ids(batch), shape) for tree in model.trees]
        )

    return _array_column([model], compute_leaf_ids, lambda _: len(model.trees)).cast(
        "array<int>"
    )


def shapley_values(*models: Model) -> Column:
    """Return an array column with the Shapley value of each feature of each model."""
    return _array_column(
        models, shapley.compute_shapley_values, lambda model: len(model.features)
    )


def interaction_values(model: Model, pairs: Sequence[shapley.Pair]) -> Column:
    """Return an array column with the Shapley interaction value of each sorted feature pair."""
    return _array_column(
        [model],
        lambda model, batch: shapley.compute_interaction_values(model, pairs, batch),
        lambda _: len(pairs),
    )


def sum_abs_interactions(
    df: DataFrame, model: Model, pairs: Sequence[shapley.Pair]
) -> DataFrame:
    """Sum absolute interaction values per partition and pair.

    Returns ``slot`` (the index into ``pairs``), ``n_rows`` and ``total``. Only pairs that share a
    tree path are computed, and row-level values are aggregated within the task.
    """
    slots, active_pairs = _filter_path_pairs(model, pairs)

    def compute_sums(vectors: pa.Array) -> tuple[np.ndarray, ...]:
        values = shapley.compute_interaction_values(
            model, active_pairs, to_feature_batch(model, vectors)
        )
        totals = np.zeros(len(pairs))
        totals[slots] = np.abs(values).sum(axis=1)
        return np.full(len(pairs), len(vectors)), totals

    inputs = [feature_array_expr(model, model.features)]
    return sum_per_partition(
        df, inputs, compute_sums, len(slots), n_rows="bigint", total="double"
    )


def sum_interactions_by_quadrant(
    df: DataFrame,
    model: Model,
    pairs: Sequence[shapley.Pair],
    thresholds: Mapping[str, float | None],
    label: str,
) -> DataFrame:
    """Sum interaction values and labels per partition, pair and quadrant.

    ``slot`` is four times the pair's index, plus 2 if the first feature is above its threshold and
    1 if the second is. Rows missing either feature are excluded from that pair's quadrants.
    """
    slots, active_pairs = _filter_path_pairs(model, pairs)
    names = list(thresholds)
    cutoffs = np.array(list(thresholds.values()), float)
    first, second = (
        np.array([names.index(pair[i]) for pair in pairs], int) for i in (0, 1)
    )

    def compute_sums(
        vectors: pa.Array, settings: pa.Array, labels: pa.Array
    ) -> tuple[np.ndarray, ...]:
        values = lists_to_matrix(settings)
        rates = labels.to_numpy(zero_copy_only=False)
        sides = np.stack([(values <= cutoffs).T, (values > cutoffs).T], axis=1).astype(
            float
        )

        def sum_by_quadrant(weights: np.ndarray | float) -> np.ndarray:
            return np.tensordot(sides * weights, sides, (2, 2))[
                first, :, second
            ].ravel()

        phis = shapley.compute_interaction_values(
            model, active_pairs, to_feature_batch(model, vectors)
        )
        totals = np.zeros((len(pairs), 2, 2))
        totals[slots] = (sides[first[slots]] * phis[:, None]) @ sides[
            second[slots]
        ].swapaxes(1, 2)
        counts = (
            sum_by_quadrant(mask).astype(np.int64) for mask in (1.0, ~np.isnan(rates))
        )
        return *counts, totals.ravel(), sum_by_quadrant(np.nan_to_num(rates))

    inputs = [
        feature_array_expr(model, model.features),
        feature_array_expr(model, names),
        nan_to_null(label),
    ]
    column_types = {
        "n_rows": "bigint",
        "n_labels": "bigint",
        "total": "double",
        "label_total": "double",
    }
    return sum_per_partition(
        df, inputs, compute_sums, 4 * (len(slots) + len(names)), **column_types
    )


def sum_squared_errors_by_round(
    df: DataFrame, models: Sequence[Model], label: str, fitted: str
) -> DataFrame:
    """Sum squared errors per partition and ``slot`` (index into the models' ``round_numbers()``).

    Rows matching the ``fitted`` predicate count toward ``n_fitted`` and ``fitted_total``, the rest
    toward ``n_held_out`` and ``held_out_total``. Unlabeled rows are skipped.
    """
    inputs, to_model_batches = _combine_model_inputs(models)

    def compute_sums(
        vectors: pa.Array, labels: pa.Array, train_flags: pa.Array
    ) -> Iterator[np.ndarray]:
        predictions = np.vstack(
            [*map(Model.predict_by_round, models, to_model_batches(vectors))]
        )
        squared_errors = np.square(predictions - labels.to_numpy())
        is_train = train_flags.to_numpy(zero_copy_only=False)
        for mask in (is_train, ~is_train):
            yield from (
                np.full(len(squared_errors), mask.sum()),
                squared_errors[:, mask].sum(axis=1),
            )

    n_rounds = sum(len(model.round_numbers()) for model in models)
    return sum_per_partition(
        df.filter(f"{nan_to_null(label)} IS NOT NULL AND {n_rounds} > 0"),
        [inputs, nan_to_null(label), fitted],
        compute_sums,
        n_rounds,
        n_fitted="bigint",
        fitted_total="double",
        n_held_out="bigint",
        held_out_total="double",
    )


def _array_column(
    models: Sequence[Model],
    compute: Callable[[Model, Batch], np.ndarray],
    get_width: Callable[[Model], int],
    block_values: int = BLOCK_VALUES,
    exploded: bool = True,
) -> Column:
    """Build an array column from ``compute``, which returns a (width x rows) matrix per model."""
    inputs, to_model_batches = _combine_model_inputs(models)
    widths = [get_width(model) for model in models]

    @arrow_udf("array<double>")
    def apply_models(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in blocks(batches, block_values // max(sum(widths), 1)):
            values = np.empty((len(vectors), sum(widths)))
            outputs = np.split(values.T, np.cumsum(widths))
            for model, batch, output in zip(models, to_model_batches(vectors), outputs):
                output[:] = compute(model, batch)
            yield matrix_to_lists(values)

    return (prevent_udf_duplication(apply_models) if exploded else apply_models)(
        expr(inputs)
    )


def _combine_model_inputs(
    models: Sequence[Model],
) -> tuple[str, Callable[[pa.Array], list[Batch]]]:
    """Return a SQL array of all distinct features and a function that splits it per model."""
    inputs = list(
        dict.fromkeys(
            feature_value_expr(m, name) for m in models for name in m.features
        )
    )
    slots_by_model = [
        {name: inputs.index(feature_value_expr(m, name)) for name in m.features}
        for m in models
    ]

    def to_model_batches(vectors: pa.Array) -> list[Batch]:
        columns = np.ascontiguousarray(lists_to_matrix(vectors).T)
        return [
            {name: columns[slot] for name, slot in slots.items()}
            for slots in slots_by_model
        ]

    return array_expr(inputs), to_model_batches


def _filter_path_pairs(
    model: Model, pairs: Sequence[shapley.Pair]
) -> tuple[list[int], list[shapley.Pair]]:
    """Return the indices and pairs that share a tree path. All others have zero interaction."""
    path_pairs = set(shapley.path_pairs(model))
    slots = [slot for slot, pair in enumerate(pairs) if pair in path_pairs]
    return slots, [pairs[slot] for slot in slots]
