"""Jobs that evaluate stored models against the actual defect rates from inspection."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hearthline.columns import LotLayout, require_columns, normalize_split_name
from hearthline.functions.ensemble import Model
from hearthline.functions.sql import literal, quote_identifier
from hearthline.operators import attribution, scoring, selection
from hearthline.operators.lots import lots_from_log
from hearthline.operators.splitting import filter_by_split
from hearthline.session import materialize, run_concurrently
from hearthline.sources.file_order import ORIGIN, file_name, numbered
from hearthline.sources.registry import ModelRegistry
from hearthline.sources.splits import SplitLocations, read_lot_files
from hearthline.sources.store import REPORT_KEYS, ExperimentStore

N_TOP_DRIVERS = 5


def evaluate(
    lots: DataFrame,
    registry: ModelRegistry,
    store: ExperimentStore,
    experiment_id: str | None = None,
    model_name: str | None = None,
    split: str = "validation",
    with_drivers: bool = True,
) -> DataFrame:
    """Evaluate a model on a split and return the per-lot errors.

    Writes the error, metrics and actual-vs-predicted reports, and optionally the top drivers.
    """
    split = normalize_split_name(split)
    model = registry.load(experiment_id, model_name)
    split_df = filter_by_split(lots, split)
    shap_df = attribution.with_shap_values(split_df, model) if with_drivers else None
    return _write_evaluation(split_df, shap_df, model, store, split)["lot_errors"]


def evaluate_stored_split(
    locations: SplitLocations,
    registry: ModelRegistry,
    store: ExperimentStore,
    experiment_id: str | None = None,
    split: str = "test",
) -> DataFrame:
    """Run ``evaluate`` on a split read from its own file or directory. Other splits need not exist."""
    lots = locations.read_splits([split], row_ids=True)
    return evaluate(lots, registry, store, experiment_id, split=split)


def compare_stored_splits(
    locations: SplitLocations,
    registry: ModelRegistry,
    store: ExperimentStore,
    experiment_id: str | None = None,
    splits: Sequence[str] = ("validation", "test"),
) -> DataFrame:
    """Evaluate several splits from their own locations and compare each with the first.

    Returns one row per split and feature with the split's metrics and ``attribution.feature_shifts``.
    Each split is read once, and its SHAP values are reused for the top drivers and the comparison.
    """
    splits, model = [normalize_split_name(split) for split in splits], registry.load(
        experiment_id
    )

    def evaluate_split(split: str) -> tuple[DataFrame, DataFrame]:
        lots = locations.read_splits([split], row_ids=True)
        split_df = materialize(attribution.with_shap_values(lots, model))
        metrics = _write_evaluation(split_df, split_df, model, store, split)["metrics"]
        raw_feature_cols = (
            quote_identifier(name)
            for name in model.features
            if name not in model.formulas
        )
        return split_df.select("split_name", "phis", *raw_feature_cols), metrics

    results = run_concurrently(
        store.spark, (partial(evaluate_split, split) for split in splits)
    )
    shap_df, metrics = (reduce(DataFrame.union, dfs) for dfs in zip(*results))
    return (
        attribution.feature_shifts(shap_df, model, baseline=splits[0])
        .join(metrics, "split_name")
        .select(
            *("split_name", "feature", "n_rows", "mae", "rmse", "r2", "mean_predicted"),
            *("mean_value", "mean_phi", "mean_abs_phi", "phi_shift"),
        )
    )


def top_drivers(shap_df: DataFrame, model: Model) -> DataFrame:
    """Return each lot's most influential features, ordered by lot and rank."""
    patterns = attribution.aggregate_lot_patterns(shap_df, model)
    patterns = materialize(attribution.keep_top_drivers(patterns, model, N_TOP_DRIVERS))
    return attribution.lot_drivers(patterns.orderBy("lot_no"), model, N_TOP_DRIVERS)


def write_error_reports(
    lots: DataFrame,
    models: Sequence[Model],
    store: ExperimentStore,
    splits: Sequence[str],
) -> None:
    """Write the errors and metrics for several models and splits in a single scan."""
    filtered_df = lots.filter(
        f"array_contains({literal([normalize_split_name(s) for s in splits])}, split_name)"
    )
    errors = materialize(
        scoring.lot_errors(filtered_df, models, ("row_id", "lot_no", "split_name"))
    )
    store.write_keyed_report("lot_errors", errors)
    store.write_keyed_report("metrics", scoring.regression_metrics(errors, REPORT_KEYS))


def score_new_lots(
    log_df: DataFrame,
    inspections: DataFrame,
    registry: ModelRegistry,
    store: ExperimentStore,
    experiment_id: str | None = None,
) -> DataFrame:
    """Build lots from the raw tables, then write and return each lot's error and top driver."""
    model = registry.load(experiment_id)
    shap_df = attribution.with_shap_values(lots_from_log(log_df, inspections), model)
    driver_cols = ("top_driver", "top_phi")
    scored_df = scoring.lot_errors(
        attribution.with_top_driver(shap_df, model), [model], ("lot_no", *driver_cols)
    ).select(
        "lot_no",
        "actual_defect_rate",
        "predicted_defect_rate",
        "absolute_error",
        *driver_cols,
    )
    return store.write_reports(model, "new", {"scored_lots": scored_df})["scored_lots"]


def score_lot_files(
    spark: SparkSession,
    path: str,
    registry: ModelRegistry,
    experiment_id: str | None = None,
    file_format: str = "csv",
    layout: LotLayout = LotLayout(),
) -> DataFrame:
    """Score a file or directory of lot tables that have no ordering column, using file order.

    Returns every record without its feature columns, adding ``row_no`` (ordered by file name, then
    position in the file), ``file_name``, the prediction and the ``selection.with_lot_order`` columns.
    """
    model = registry.load(experiment_id)
    lots = read_lot_files(spark, path, file_format, layout).drop("row_no", "file_name")
    require_columns(
        lots, (name for name in model.features if name not in model.formulas), path
    )
    scored_df = scoring.score_lots(lots, model).drop("scaled_score", *model.features)
    numbered_df = numbered(scored_df, "row_no").selectExpr(
        "row_no",
        f"{file_name(f'{ORIGIN}.file')} AS file_name",
        f"* EXCEPT (row_no, {ORIGIN})",
    )
    return selection.with_lot_order(numbered_df, "row_no")


def _write_evaluation(
    split_df: DataFrame,
    shap_df: DataFrame | None,
    model: Model,
    store: ExperimentStore,
    split: str,
) -> dict[str, DataFrame]:
    errors = materialize(scoring.lot_errors(split_df, [model]))
    reports = {
        "lot_errors": errors,
        "metrics": scoring.regression_metrics(errors),
        "actual_vs_predicted": scoring.actual_vs_predicted(errors).orderBy("position"),
    }
    if shap_df is not None:
        reports["top_drivers"] = top_drivers(shap_df, model)
    return store.write_reports(model, split, reports)
