"""Explainability queries for the current model: SHAP values and pairwise SHAP interactions."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.columns import LINE_CHANNELS
from hearthline.functions.ensemble import Model
from hearthline.operators import attribution, splitting, what_if
from hearthline.operators import interactions as pairs
from hearthline.plans import evaluate, explain
from hearthline.queries.inputs import (
    read_lot_archive,
    load_current_model,
    create_empty_store,
)
from hearthline.session import materialize
from hearthline.sources.registry import ModelRegistry
from hearthline.sources.store import REPORT_KEYS

_REPORT_SIZES = explain.ReportSizes()


def explain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis tables and return features ranked by mean absolute SHAP on train rows."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    ranking = explain.explain(
        read_lot_archive(spark, data_dir), registry, create_empty_store(spark)
    )
    return ranking.select("experiment_id", "feature", "mean_abs_phi", "rank")


def attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each train row's prediction into exact per-feature SHAP values."""
    return attribution.explode_attributions(
        *_compute_attributions(spark, data_dir, "train")
    )


def sampled_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feature ranking from a sample of at most 2,000 train rows."""
    model = load_current_model(spark, data_dir)
    sample = materialize(
        splitting.capped_sample(read_lot_archive(spark, data_dir, "train"))
    )
    return attribution.feature_ranking(
        attribution.with_shap_values(sample, model), model
    )


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary plot data: the value and SHAP value of each top feature per train row."""
    shap_df, model = _compute_attributions(spark, data_dir, "train")
    shap_df = materialize(shap_df)
    ranking = attribution.feature_ranking(shap_df, model)
    top_features = attribution.top_features(ranking, _REPORT_SIZES.summary_features)
    return attribution.summary_points(shap_df, model, top_features)


def lot_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SHAP values per validation lot, for comparison across lots."""
    return attribution.lot_attribution(
        *_compute_lot_patterns(spark, data_dir, "validation")
    )


def lot_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most influential features for each validation lot."""
    return attribution.lot_drivers(
        *_compute_lot_patterns(spark, data_dir, "validation"), evaluate.N_TOP_DRIVERS
    )


def lot_driver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of each train lot's top ten drivers."""
    patterns, model = _compute_lot_patterns(spark, data_dir, "train")
    table = explain.build_driver_table(patterns, model, _REPORT_SIZES.drivers_per_lot)
    stored = create_empty_store(spark).write_reports(
        model, "train", {"lot_drivers": table}
    )
    return stored["lot_drivers"].drop(*REPORT_KEYS)


def most_affected_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five train lots most affected by the process, each with its top ten drivers."""
    patterns, model = _compute_lot_patterns(spark, data_dir, "train")
    return attribution.most_affected_lots(
        patterns, model, _REPORT_SIZES.affected_lots, _REPORT_SIZES.drivers_per_lot
    )


def driver_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature importance across the stored models on the validation rows."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    rows = read_lot_archive(spark, data_dir, "validation")
    return attribution.driver_stability(
        rows, registry.load_groups(), current=registry.load()
    )


def best_setting_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the range of each setting that lowers the predicted rate most, with held-out rates."""
    registry = ModelRegistry.from_tables(spark, data_dir)
    bands = explain.write_setting_bands(
        read_lot_archive(spark, data_dir), registry, create_empty_store(spark)
    )
    return bands.drop(*REPORT_KEYS)


def response_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a typical lot's defect rate over a grid of the two most important features."""
    train = read_lot_archive(spark, data_dir, "train")
    model = load_current_model(spark, data_dir)
    ranking = attribution.feature_ranking(
        attribution.with_shap_values(train, model), model
    )
    return what_if.response_surface(train, model, *attribution.top_features(ranking, 2))


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test row's prediction into main effects and pairwise interactions."""
    return pairs.compute_interactions(
        read_lot_archive(spark, data_dir, "test"), load_current_model(spark, data_dir)
    )


def interaction_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all feature pairs by interaction strength on the train rows."""
    train = read_lot_archive(spark, data_dir, "train")
    return pairs.interaction_strength(train, load_current_model(spark, data_dir))


def top_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data for the ten features with the strongest interactions."""
    return pairs.top_interactions(
        interaction_strength(spark, data_dir), _REPORT_SIZES.matrix_features
    )


def dependence_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dependence plot data for each top feature and the feature it interacts with most."""
    train = read_lot_archive(spark, data_dir, "train")
    model = load_current_model(spark, data_dir)
    shap_df = materialize(attribution.with_shap_values(train, model))
    ranking = attribution.feature_ranking(shap_df, model)
    top_features = attribution.top_features(ranking, _REPORT_SIZES.dependence_features)
    strengths = pairs.interaction_strength(train, model, involving=top_features)
    return pairs.dependence_points(
        shap_df, model, pairs.find_strongest_partners(strengths, top_features)
    )


def interaction_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which high/low combinations of two settings raise or lower the defect rate."""
    train = read_lot_archive(spark, data_dir, "train")
    return pairs.interaction_direction(
        train, load_current_model(spark, data_dir), LINE_CHANNELS.settings
    )


def lot_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five strongest temperature feature interactions for each validation lot."""
    rows = read_lot_archive(spark, data_dir, "validation")
    model = load_current_model(spark, data_dir)
    temperature_features = [name for name in model.features if "temp" in name]
    return pairs.lot_top_pairs(rows, model, temperature_features, k=5)


def _compute_attributions(
    spark: SparkSession, data_dir: str, split: str
) -> tuple[DataFrame, Model]:
    model = load_current_model(spark, data_dir)
    return (
        attribution.with_shap_values(read_lot_archive(spark, data_dir, split), model),
        model,
    )


def _compute_lot_patterns(
    spark: SparkSession, data_dir: str, split: str
) -> tuple[DataFrame, Model]:
    shap_df, model = _compute_attributions(spark, data_dir, split)
    return attribution.aggregate_lot_patterns(shap_df, model), model
