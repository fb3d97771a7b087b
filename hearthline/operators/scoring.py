"""Predictions, errors and evaluation metrics for one or more models."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from hearthline.columns import TARGET
from hearthline.functions import model_columns
from hearthline.functions.ensemble import Model
from hearthline.functions.sql import to_columns, literal, unpivot_arrays
from hearthline.operators.distribution import create_small_df
from hearthline.operators.ranking import with_position, with_rank

EARLY_STOPPING_ROUNDS = 50

_RESIDUAL_EXPR = "(actual_defect_rate - predicted_defect_rate)"
_ERROR_EXPRS = (
    f"abs({_RESIDUAL_EXPR}) AS absolute_error",
    f"{_RESIDUAL_EXPR} * {_RESIDUAL_EXPR} AS squared_error",
)


def score_lots(lots: DataFrame, model: Model) -> DataFrame:
    """Add the model's ``scaled_score`` and the ``predicted_defect_rate`` it stands for."""
    return lots.withColumn(
        "scaled_score", model_columns.scaled_score(model)
    ).selectExpr(
        "*", f"scaled_score / {literal(model.scale_factor)} AS predicted_defect_rate"
    )


def lot_errors(
    lots: DataFrame, models: Sequence[Model], keep: Sequence[str] = ("row_id", "lot_no")
) -> DataFrame:
    """Return the actual and predicted rate and the absolute and squared error per row and model.

    All models are applied in a single pass over the rows.
    """
    unpivot_expr = unpivot_arrays(
        experiment_id=literal([model.experiment_id for model in models]),
        model_name=literal([model.model_name for model in models]),
        predicted_defect_rate="predictions",
    )
    return (
        lots.withColumn("predictions", model_columns.predictions_column(*models))
        .selectExpr(*keep, f"{TARGET} AS actual_defect_rate", unpivot_expr)
        .selectExpr(
            *keep,
            "experiment_id",
            "model_name",
            "actual_defect_rate",
            "predicted_defect_rate",
            *_ERROR_EXPRS,
        )
    )


def regression_metrics(errors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute MAE, RMSE and R-squared for each group of ``lot_errors`` output.

    R-squared is null when all actual rates are equal. Rows without an actual rate are ignored.
    """
    has_variance_expr = "min(actual_defect_rate) < max(actual_defect_rate)"
    unexplained_variance_expr = (
        "try_divide(avg(squared_error), var_pop(actual_defect_rate))"
    )
    return errors.groupBy(*by).agg(
        *to_columns(
            "count(absolute_error) AS n_rows",
            "avg(absolute_error) AS mae",
            "sqrt(avg(squared_error)) AS rmse",
            f"if({has_variance_expr}, 1 - {unexplained_variance_expr}, NULL) AS r2",
        )
    )


def actual_vs_predicted(errors: DataFrame) -> DataFrame:
    """Number ``lot_errors`` rows by actual rate, for plotting actual against predicted values."""
    rates_df = errors.select(
        "row_id", "lot_no", "actual_defect_rate", "predicted_defect_rate"
    )
    ranked_df = with_position(rates_df, [], ["actual_defect_rate", "lot_no", "row_id"])
    return ranked_df.select("position", *rates_df.columns)


def compare_models(
    lots: DataFrame, model_groups: Iterable[Sequence[Model]], current: Model
) -> DataFrame:
    """Return the metrics, the RMSE gap to the current model and the rank per model and split."""
    errors = reduce(
        DataFrame.union,
        (lot_errors(lots, models, ["split_name"]) for models in model_groups),
    )
    current_rmse_expr = (
        f"max(if(experiment_id = {literal(current.experiment_id)}, rmse, NULL))"
    )
    metrics_df = regression_metrics(errors, ["experiment_id", "split_name"]).selectExpr(
        "*", f"rmse - {current_rmse_expr} OVER (PARTITION BY split_name) AS rmse_gap"
    )
    return with_rank(metrics_df, ["split_name"], "rmse, experiment_id")


def learning_curves(lots: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute each model's train and validation RMSE after every boosting round."""
    model_rounds = [
        (model.experiment_id, round_no)
        for model in models
        for round_no in model.round_numbers()
    ]
    rounds_df = create_small_df(
        lots.sparkSession,
        ((slot, *model_round) for slot, model_round in enumerate(model_rounds)),
        "slot int, experiment_id string, round_no int",
    )
    rmse_exprs = (
        "sqrt(try_divide(sum(fitted_total), sum(n_fitted))) AS train_rmse",
        "sqrt(try_divide(sum(held_out_total), sum(n_held_out))) AS validation_rmse",
    )
    train_validation_df = lots.filter("split_name IN ('train', 'validation')")
    error_sums_df = model_columns.sum_squared_errors_by_round(
        train_validation_df, models, TARGET, fitted="split_name = 'train'"
    )
    rmse_df = error_sums_df.groupBy("slot").agg(*to_columns(*rmse_exprs))
    return rounds_df.join(rmse_df, "slot", "left").drop("slot")


def with_early_stopping(
    curves: DataFrame, patience: int = EARLY_STOPPING_ROUNDS
) -> DataFrame:
    """Flag the boosting rounds ``reached`` under early stopping, and the one ``chosen`` as best.

    Training stops at the first round that is at least ``patience`` rounds after the best so far.
    Without validation rows, training runs to completion and the last round is chosen.
    """
    partition_clause = "PARTITION BY experiment_id"
    sort_key_expr = "struct(validation_rmse, if(validation_rmse IS NULL, -round_no, round_no), round_no)"
    best_so_far_expr = (
        f"(min({sort_key_expr}) OVER ({partition_clause} ORDER BY round_no)).round_no"
    )
    stop_round_expr = f"min(if(round_no - best_so_far >= {patience}, round_no, NULL)) OVER ({partition_clause})"
    best_round_expr = f"max(if(reached, best_so_far, NULL)) OVER ({partition_clause})"
    return (
        curves.selectExpr("*", f"{best_so_far_expr} AS best_so_far")
        .selectExpr("*", f"coalesce(round_no <= {stop_round_expr}, true) AS reached")
        .selectExpr("* EXCEPT (best_so_far)", f"round_no = {best_round_expr} AS chosen")
    )
