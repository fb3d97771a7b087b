"""Job that explains a stored model: which features drive the defect rate, and how."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthline.columns import LINE_CHANNELS, normalize_split_name
from hearthline.functions.ensemble import Model
from hearthline.operators import attribution, bands, interactions, what_if
from hearthline.operators.splitting import capped_sample, filter_by_split
from hearthline.session import materialize
from hearthline.sources.registry import ModelRegistry
from hearthline.sources.store import ExperimentStore


@dataclass(frozen=True)
class ReportSizes:
    """Number of features and lots to include in each report.

    ``matrix_features=0`` disables interactions, the most expensive step: no interaction matrix is
    written, and dependence points have no partner feature.
    """

    summary_features: int = 15
    dependence_features: int = 5
    matrix_features: int = 10
    drivers_per_lot: int = 10
    affected_lots: int = 5


def explain(
    lots: DataFrame,
    registry: ModelRegistry,
    store: ExperimentStore,
    experiment_id: str | None = None,
    model_name: str | None = None,
    split: str = "train",
    sizes: ReportSizes = ReportSizes(),
    sample_rows: int | None = None,
) -> DataFrame:
    """Write a model's explanation reports and return its feature ranking.

    Defaults to the latest model. Uses the full split unless ``sample_rows`` is set for a faster run
    on a sample. SHAP values and interaction values are each computed once and reused across reports.
    """
    split = normalize_split_name(split)
    model = registry.load(experiment_id, model_name)
    split_df = filter_by_split(lots, split)
    input_df = (
        materialize(capped_sample(split_df, max_rows=sample_rows))
        if sample_rows
        else split_df
    )
    shap_df = materialize(attribution.with_shap_values(input_df, model))
    ranking_df = materialize(attribution.feature_ranking(shap_df, model).drop("n_rows"))
    ranked_features = attribution.top_features(ranking_df, len(model.features))
    if not ranked_features:
        raise ValueError(f"the {split} split has no rows to explain")
    patterns = attribution.aggregate_lot_patterns(shap_df, model)
    patterns = materialize(
        attribution.keep_top_drivers(patterns, model, sizes.drivers_per_lot)
    )
    reports = {
        "feature_ranking": ranking_df,
        "summary_points": attribution.summary_points(
            shap_df, model, ranked_features[: sizes.summary_features]
        ),
        "lot_drivers": build_driver_table(patterns, model, sizes.drivers_per_lot),
        "most_affected_lots": attribution.most_affected_lots(
            patterns, model, sizes.affected_lots, sizes.drivers_per_lot
        ),
    }
    if len(ranked_features) > 1:
        reports["response_surface"] = what_if.response_surface(
            split_df, model, *ranked_features[:2]
        )
    partners = dict.fromkeys(ranked_features[: sizes.dependence_features])
    if len(ranked_features) > 1 and sizes.matrix_features:
        strengths = materialize(interactions.interaction_strength(shap_df, model))
        partners = interactions.find_strongest_partners(strengths, list(partners))
        reports["interaction_matrix"] = interactions.top_interactions(
            strengths, sizes.matrix_features
        )
    reports["dependence_points"] = interactions.dependence_points(
        shap_df, model, partners
    )
    return store.write_reports(model, split, reports)["feature_ranking"]


def write_setting_bands(
    lots: DataFrame,
    registry: ModelRegistry,
    store: ExperimentStore,
    experiment_id: str | None = None,
    settings: Sequence[str] = LINE_CHANNELS.settings,
) -> DataFrame:
    """Write and return each setting's bands, flagging the best one according to the model."""
    model = registry.load(experiment_id)
    holdout_df = lots.filter("split_name IN ('validation', 'test')")
    bands_df = bands.setting_bands(
        filter_by_split(lots, "train"), holdout_df, model, settings
    )
    return store.write_reports(model, "train", {"setting_bands": bands_df})[
        "setting_bands"
    ]


def build_driver_table(patterns: DataFrame, model: Model, k: int) -> DataFrame:
    """Return each lot's top ``k`` drivers, ordered by lot and then by importance.

    The sort runs on one row per lot, before the drivers are exploded in rank order.
    """
    return attribution.lot_drivers(patterns.orderBy("lot_no"), model, k).drop("rank")
