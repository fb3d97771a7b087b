"""End-to-end experiments: train, explain, recommend and evaluate under one experiment ID.

The downstream stages depend only on the stored model, so they run concurrently. A stage is marked
complete only after all its reports are written, and a rerun with the same ID skips completed stages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from hearthline.columns import LotLayout, normalize_split_name
from hearthline.functions.sql import literal
from hearthline.operators import scoring
from hearthline.operators.boosting import BoostingParams
from hearthline.operators.ranking import with_position
from hearthline.operators.selection import get_base_rows
from hearthline.operators.splitting import SEED, filter_by_split
from hearthline.plans import prepare
from hearthline.plans.evaluate import evaluate
from hearthline.plans.explain import ReportSizes, explain
from hearthline.plans.recommend import SearchOptions, recommend
from hearthline.plans.train import MODEL_NAME, train
from hearthline.session import run_concurrently
from hearthline.sources import files
from hearthline.sources.registry import ModelRegistry
from hearthline.sources.splits import SplitFolders
from hearthline.sources.store import REPORT_KEYS, ExperimentStore, new_experiment_id

STAGES = ("explain", "recommend", "evaluate")

# Maps each main report to the stage that writes it and the column summed for its control total.
_MAIN_REPORTS = {
    "feature_ranking": ("explain", "mean_abs_phi"),
    "lot_drivers": ("explain", "mean_abs_phi"),
    "recommendations": ("recommend", "baseline_prediction"),
    "lot_errors": ("evaluate", "absolute_error"),
    "metrics": ("evaluate", "rmse"),
    "top_drivers": ("evaluate", "mean_abs_phi"),
}


@dataclass(frozen=True)
class ExperimentConfig:
    """Configuration for all stages. ``formulas`` maps derived features to Spark SQL expressions."""

    boosting: BoostingParams = BoostingParams()
    formulas: Mapping[str, str] | None = None
    reports: ReportSizes = ReportSizes()
    search: SearchOptions = SearchOptions()
    explain_split: str = "train"
    evaluate_split: str = "validation"
    layout: LotLayout = LotLayout()

    def __post_init__(self) -> None:
        # Fail fast on an invalid split name, before the model is trained.
        for split in (self.search.split, self.explain_split, self.evaluate_split):
            normalize_split_name(split)

    @classmethod
    def from_dict(cls, values: Mapping) -> "ExperimentConfig":
        """Create a config by overriding the defaults with a nested mapping, such as parsed JSON."""
        section_classes = {
            "boosting": BoostingParams,
            "reports": ReportSizes,
            "search": SearchOptions,
            "layout": LotLayout,
        }
        sections = {
            name: section_cls(**values.get(name, {}))
            for name, section_cls in section_classes.items()
        }
        return cls(**{**values, **sections})


def run_experiment(
    lots: DataFrame,
    store: ExperimentStore,
    experiment_id: str | None = None,
    model_name: str = MODEL_NAME,
    config: ExperimentConfig = ExperimentConfig(),
    stages: Sequence[str] = STAGES,
) -> str:
    """Train a model if none exists, run the downstream stages and return the experiment ID.

    ``config`` specifies each stage's split and, in ``search``, the lots and the lot limit. A rerun
    whose training arguments differ from those of the existing model is rejected.
    """
    model_key = (experiment_id or new_experiment_id(), model_name)
    train_args = (config.boosting, config.formulas, config.layout)
    store.pin_arguments(*model_key, "train", train_args)
    if store.registry().find(*model_key) is None:
        train(lots, store, *model_key, *train_args)
    store.finish_publishing(*model_key)
    return finish_experiment(lots, store.registry(), store, *model_key, config, stages)


def finish_experiment(
    lots: DataFrame,
    registry: ModelRegistry,
    store: ExperimentStore,
    experiment_id: str | None = None,
    model_name: str | None = None,
    config: ExperimentConfig = ExperimentConfig(),
    stages: Sequence[str] = STAGES,
) -> str:
    """Run any incomplete ``stages`` of a trained experiment (the latest by default)."""
    model = registry.load(experiment_id, model_name)
    model_key = (model.experiment_id, model.model_name)
    jobs = {
        "explain": (
            explain,
            normalize_split_name(config.explain_split),
            config.reports,
        ),
        "recommend": (recommend, config.search),
        "evaluate": (evaluate, normalize_split_name(config.evaluate_split)),
    }

    def run_stage(stage: str) -> None:
        job, *options = jobs[stage]
        action = partial(job, lots, registry, store, *model_key, *options)
        store.run_once(*model_key, stage, action, options)

    run_concurrently(store.spark, (partial(run_stage, stage) for stage in stages))
    return model.experiment_id


def run_from_raw_logs(
    log_df: DataFrame,
    inspections: DataFrame,
    store: ExperimentStore,
    experiment_id: str | None = None,
    model_name: str = MODEL_NAME,
    config: ExperimentConfig = ExperimentConfig(),
    seed: int = SEED,
) -> DataFrame:
    """Build the lot tables, train a model and recommend settings, skipping completed stages.

    Returns every lot with its prediction and, if it was searched, its recommendation.
    """
    experiment_id = experiment_id or new_experiment_id()
    model_key = (experiment_id, model_name)
    lots_path = files.partition_path(
        f"{store.root}/lots", experiment_id=experiment_id, model_name=model_name
    )
    splits = SplitFolders(store.spark, lots_path)
    build_dataset = partial(
        prepare.build_lot_dataset, log_df, inspections, splits, seed
    )
    store.pin_arguments(*model_key, "prepare", {"seed": seed})
    store.run_once(*model_key, "prepare", build_dataset, {"seed": seed})
    lots = splits.read_all()
    split = normalize_split_name(config.search.split)
    # Only the search split needs row IDs. Keep the splits separate so each step scans only its own.
    search_df = with_position(filter_by_split(lots, split), [], ["lot_no"], "row_id")
    combined_df = search_df.unionByName(
        lots.filter(lots.split_name != split), allowMissingColumns=True
    )
    run_experiment(combined_df, store, *model_key, config, stages=["recommend"])
    recommendations = store.read_report("recommendations", *model_key, split)
    return (
        scoring.lot_errors(
            lots, [store.registry().load(*model_key)], ("lot_no", "split_name")
        )
        .selectExpr(
            "lot_no",
            "split_name",
            "actual_defect_rate",
            "predicted_defect_rate AS baseline_prediction",
        )
        .join(
            recommendations.drop(*REPORT_KEYS, "baseline_prediction"), "lot_no", "left"
        )
    )


def build_lot_overview(
    store: ExperimentStore,
    experiment_id: str,
    model_name: str = MODEL_NAME,
    split: str = "validation",
) -> DataFrame:
    """Join the stored reports to get each searched lot's error, top driver and recommendation."""

    def read_report(name: str) -> DataFrame:
        return store.read_report(
            name, experiment_id, model_name, normalize_split_name(split)
        )

    errors = get_base_rows(read_report("lot_errors")).selectExpr(
        *("lot_no", "experiment_id", "row_id", "actual_defect_rate"),
        *("predicted_defect_rate AS baseline_prediction", "absolute_error"),
    )
    drivers = (
        read_report("top_drivers")
        .filter("rank = 1")
        .selectExpr("lot_no", "feature AS top_driver")
    )
    recommendations = read_report("recommendations").drop(
        *REPORT_KEYS, "baseline_prediction"
    )
    return errors.join(drivers, "lot_no").join(recommendations, "lot_no")


def compute_control_totals(store: ExperimentStore, experiment_id: str) -> DataFrame:
    """Read each main report back from the store and compute its row count and control total."""
    totals = (
        store.read_report(name, experiment_id).selectExpr(
            f"{literal(experiment_id)} AS experiment_id",
            f"'{stage}' AS stage",
            f"'{name}' AS report",
            "count(*) AS n_rows",
            f"sum({column}) AS total",
        )
        for name, (stage, column) in _MAIN_REPORTS.items()
    )
    return reduce(DataFrame.union, totals)
