"""Queries for settings that lower the defect rate: searches, what-if scenarios and trial logs."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.columns import LINE_CHANNELS
from hearthline.operators import features, recipe, scenarios, selection, what_if
from hearthline.operators.splitting import filter_by_split
from hearthline.operators.trials import ScoredTrials
from hearthline.plans import recommend
from hearthline.queries.inputs import (
    read_lot_archive,
    load_current_model,
    create_empty_store,
)
from hearthline.session import new_unique_path
from hearthline.sources.registry import ModelRegistry
from hearthline.sources.store import REPORT_KEYS
from hearthline.sources.tables import read_table

# Temperatures at the dryer inlet, the furnace inlet and outlet, and the cooling bath.
GRID_SETTINGS = (
    "dryer_temp_1_mean",
    "quench_temp_1_mean",
    "quench_temp_4_mean",
    "bath_temp_1_mean",
)


def recommend_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best settings found by Bayesian search for each validation lot."""
    lots = read_lot_archive(spark, data_dir)
    registry = ModelRegistry.from_tables(spark, data_dir)
    return recommend.recommend(lots, registry, create_empty_store(spark)).drop(
        *REPORT_KEYS
    )


def recommend_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a temperature profile per lot: search level and spread, then derive min and max."""
    lots = read_lot_archive(spark, data_dir)
    registry = ModelRegistry.from_tables(spark, data_dir)
    options = recommend.SearchOptions(settings=None, move_extremes=True)
    recommendations = recommend.recommend(
        lots, registry, create_empty_store(spark), options=options
    )
    return recommendations.drop(*REPORT_KEYS)


def adaptive_search_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every Bayesian search trial on the test lots, for convergence analysis."""
    lots = read_lot_archive(spark, data_dir)
    registry = ModelRegistry.from_tables(spark, data_dir)
    options = recommend.SearchOptions(split="test")
    history = recommend.record_trials(
        lots, registry, create_empty_store(spark), options=options
    )
    return history.drop(*REPORT_KEYS)


def resolve_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each search request to a model and split, or report why it cannot be served."""
    requests = read_table(spark, data_dir, "search_requests")
    stored_models = ModelRegistry.from_tables(spark, data_dir).stored()
    return selection.resolve_requests(requests, stored_models).drop(
        "lot_nos", "max_lots"
    )


def select_requested_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lots for each search request, in the requested order and up to its limit."""
    requests = read_table(spark, data_dir, "search_requests")
    lots = read_lot_archive(spark, data_dir)
    registry = ModelRegistry.from_tables(spark, data_dir)
    selected_lots = recommend.select_lots(
        requests, lots, registry, create_empty_store(spark)
    )
    return selected_lots.drop("experiment_id", "model_name")


def serve_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend settings for every lot of every queued request, using the request's model."""
    requests = read_table(spark, data_dir, "search_requests")
    lots = read_lot_archive(spark, data_dir)
    registry = ModelRegistry.from_tables(spark, data_dir)
    return recommend.serve_requests(requests, lots, registry, create_empty_store(spark))


def what_if_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how each engineer-defined scenario changes each validation lot's defect rate."""
    model = load_current_model(spark, data_dir)
    scenario_df = scenarios.scenarios_from_overrides(
        read_table(spark, data_dir, "scenarios"), model.features
    )
    return scenarios.apply_scenarios(
        _get_validation_base_rows(read_lot_archive(spark, data_dir)), model, scenario_df
    )


def transfer_best_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each lot's best logged settings on all validation lots and flag the best overall."""
    scored_trials = _load_scored_trials(spark, data_dir)
    recipes = scored_trials.best().selectExpr(
        "lot_no",
        "trial_id",
        "predicted_defect_rate AS own_prediction",
        *LINE_CHANNELS.settings
    )
    target_lots = _get_validation_base_rows(read_lot_archive(spark, data_dir))
    return scenarios.scenario_means(target_lots, scored_trials.model, recipes)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best of all 625 combinations of four temperatures for each validation lot."""
    lots = read_lot_archive(spark, data_dir)
    model = load_current_model(spark, data_dir)
    bounds = features.get_search_bounds(filter_by_split(lots, "train"), GRID_SETTINGS)
    return what_if.grid_search(_get_validation_base_rows(lots), model, bounds)


def full_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all 24 settings at five levels for each validation lot, with a proven lower bound."""
    lots = read_lot_archive(spark, data_dir)
    registry = ModelRegistry.from_tables(spark, data_dir)
    return recommend.search_full_grid(lots, registry, create_empty_store(spark)).drop(
        *REPORT_KEYS
    )


def best_single_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best single setting to change for each validation lot, and its new value."""
    lots = read_lot_archive(spark, data_dir)
    model = load_current_model(spark, data_dir)
    bounds = features.observed_bounds(
        filter_by_split(lots, "train"), LINE_CHANNELS.settings
    )
    return what_if.find_best_single_change(
        _get_validation_base_rows(lots), model, bounds
    )


def line_recipe_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimize one recipe for the whole line, for when settings cannot vary between lots."""
    lots = read_lot_archive(spark, data_dir)
    model = load_current_model(spark, data_dir)
    bounds = features.get_search_bounds(
        filter_by_split(lots, "train"), LINE_CHANNELS.settings
    )
    return recipe.optimize_line_recipe(_get_validation_base_rows(lots), model, bounds)


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's best logged trial, as scored by the current model."""
    return _load_scored_trials(spark, data_dir).best()


def recommended_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of each setting across each lot's near-best trials."""
    return _load_scored_trials(spark, data_dir).ranges()


def guaranteed_setting_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lot's widest setting ranges in which every combination stays near its best."""
    trial_log = read_table(spark, data_dir, "search_trials")
    lots = read_lot_archive(spark, data_dir)
    registry = ModelRegistry.from_tables(spark, data_dir)
    return recommend.compute_guaranteed_ranges(
        trial_log, lots, registry, create_empty_store(spark)
    ).drop(*REPORT_KEYS)


def optimal_setting_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals around each lot's best settings in which its prediction is constant."""
    return _load_scored_trials(spark, data_dir).windows()


def resume_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the search on a copy of the trial log and return each logged lot's best settings."""
    log_path = new_unique_path(spark, "trial-log")
    read_table(spark, data_dir, "search_trials").write.parquet(log_path)
    lots = read_lot_archive(spark, data_dir)
    model = load_current_model(spark, data_dir)
    return recommend.resume_search(log_path, lots, model)


def _get_validation_base_rows(lots: DataFrame) -> DataFrame:
    return selection.get_base_rows(filter_by_split(lots, "validation"))


def _load_scored_trials(spark: SparkSession, data_dir: str) -> ScoredTrials:
    trial_log = read_table(spark, data_dir, "search_trials")
    lots = read_lot_archive(spark, data_dir)
    return ScoredTrials(
        trial_log, lots, load_current_model(spark, data_dir), LINE_CHANNELS.settings
    )
