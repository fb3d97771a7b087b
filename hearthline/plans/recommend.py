"""Jobs that search for better settings and store the results."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame

from hearthline.columns import LINE_CHANNELS, normalize_split_name
from hearthline.functions import extremes
from hearthline.functions.ensemble import Model
from hearthline.functions.sql import quote_identifier
from hearthline.operators import branching, search, selection, trials
from hearthline.operators.features import (
    TUNABLE_KEYWORDS,
    select_tunable_features,
    get_search_bounds,
)
from hearthline.operators.splitting import filter_by_split
from hearthline.operators.what_if import OUTCOME_COLUMNS
from hearthline.session import materialize
from hearthline.sources.registry import ModelRegistry
from hearthline.sources.store import REPORT_KEYS, ExperimentStore


@dataclass(frozen=True)
class SearchOptions:
    """Lot selection and search configuration.

    If ``lot_nos`` is unset, all lots in the split are searched. If ``settings`` is unset, the first
    ``max_settings`` features whose name contains one of the ``keywords`` are tuned. With
    ``move_extremes``, a channel's minimum, maximum and range are derived from its mean and spread
    instead of tuned independently, so that recommendations are physically feasible for a furnace.
    """

    split: str = "validation"
    lot_nos: Sequence[str] | None = None
    max_lots: int | None = None
    settings: Sequence[str] | None = LINE_CHANNELS.settings
    keywords: Sequence[str] = TUNABLE_KEYWORDS
    max_settings: int | None = None
    n_trials: int = search.N_TRIALS
    seed: int = search.SEARCH_SEED
    move_extremes: bool = False


def recommend(
    lots: DataFrame,
    registry: ModelRegistry,
    store: ExperimentStore,
    experiment_id: str | None = None,
    model_name: str | None = None,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Store and return each selected lot's best settings, lowest predicted defect rate first."""
    split = normalize_split_name(options.split)
    model = registry.load(experiment_id, model_name)
    search_results, settings = _run_search(lots, model, options)
    # Materialize first: orderBy samples its input, which would read all the trials twice.
    best_settings = materialize(search.recommendations(search_results, settings))
    report = best_settings.orderBy("predicted_defect_rate", "lot_no")
    return store.write_reports(model, split, {"recommendations": report})[
        "recommendations"
    ]


def record_trials(
    lots: DataFrame,
    registry: ModelRegistry,
    store: ExperimentStore,
    experiment_id: str | None = None,
    options: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Run the same search as ``recommend``, but store and return every trial."""
    split = normalize_split_name(options.split)
    model = registry.load(experiment_id)
    history = search.trial_history(*_run_search(lots, model, options))
    return store.write_reports(model, split, {"trial_history": history})[
        "trial_history"
    ]


def search_full_grid(
    lots: DataFrame,
    registry: ModelRegistry,
    store: ExperimentStore,
    experiment_id: str | None = None,
    model_name: str | None = None,
    split: str = "validation",
    settings: Sequence[str] = LINE_CHANNELS.settings,
    n_levels: int = 5,
    allowed_gap: float = branching.ALLOWED_GAP,
) -> DataFrame:
    """Store and return each lot's best grid point and optimality gap, lowest prediction first."""
    split = normalize_split_name(split)
    model = registry.load(experiment_id, model_name)
    bounds = get_search_bounds(
        filter_by_split(lots, "train"),
        select_tunable_features(model.features, settings),
    )
    base_rows = selection.get_base_rows(filter_by_split(lots, split))
    best_points = materialize(
        branching.find_best_grid_points(base_rows, model, bounds, n_levels, allowed_gap)
    )
    report = best_points.orderBy("predicted_defect_rate", "lot_no")
    return store.write_reports(model, split, {"grid_optima": report})["grid_optima"]


def compute_guaranteed_ranges(
    trial_log: DataFrame,
    lots: DataFrame,
    registry: ModelRegistry,
    store: ExperimentStore,
    experiment_id: str | None = None,
    model_name: str | None = None,
    allowed_rise: float = trials.NEAR_BEST_TOLERANCE,
    settings: Sequence[str] = LINE_CHANNELS.settings,
) -> DataFrame:
    """Store and return jointly valid setting ranges around each lot's best logged trial."""
    model = registry.load(experiment_id, model_name)
    bounds = get_search_bounds(
        filter_by_split(lots, "train"),
        select_tunable_features(model.features, settings),
    )
    scored_trials = trials.ScoredTrials(trial_log, lots, model, list(bounds))
    report = scored_trials.guaranteed_ranges(bounds, allowed_rise)
    return store.write_reports(model, "all", {"guaranteed_ranges": report})[
        "guaranteed_ranges"
    ]


def select_lots(
    requests: DataFrame,
    lots: DataFrame,
    registry: ModelRegistry,
    store: ExperimentStore,
) -> DataFrame:
    """Return the lots matching each request, and store unmatched requests with the reason."""
    resolved = materialize(selection.resolve_requests(requests, registry.stored()))
    selected = materialize(selection.select_requested_lots(resolved, lots))
    rejected = selection.find_rejected_requests(resolved, selected)
    store.add_new_rows("refused_requests", rejected, ["request_id"])
    return selected


def serve_requests(
    requests: DataFrame,
    lots: DataFrame,
    registry: ModelRegistry,
    store: ExperimentStore,
    settings: Sequence[str] = LINE_CHANNELS.settings,
) -> DataFrame:
    """Process a batch of search requests and store the results by experiment, model and split.

    Results of earlier batches are preserved, and resubmitted requests are deduplicated.
    Only the requested models are loaded.
    """
    selected = select_lots(requests, lots, registry, store)
    bounds = get_search_bounds(filter_by_split(lots, "train"), settings)
    model_groups = [] if selected.isEmpty() else registry.among(selected).load_groups()
    results = search.recommend_for_requests(
        selected, lots, chain.from_iterable(model_groups), bounds
    )
    dedup_keys = ["request_id", "position"]
    store.add_new_rows(
        "reports/requested_recommendations", results, dedup_keys, REPORT_KEYS
    )
    id_cols = ("request_id", "position", "lot_no", "experiment_id")
    return results.selectExpr(
        *id_cols, *OUTCOME_COLUMNS, *map(quote_identifier, bounds)
    )


def resume_search(
    log_path: str,
    lots: DataFrame,
    model: Model,
    settings: Sequence[str] = LINE_CHANNELS.settings,
) -> DataFrame:
    """Append the remaining trials of incomplete searches to the log and return each lot's best.

    Completed searches get no new trials, so the call is idempotent.
    """
    trial_log = lots.sparkSession.read.parquet(log_path)
    bounds = get_search_bounds(filter_by_split(lots, "train"), settings)
    searches = materialize(
        trials.ScoredTrials(trial_log, lots, model, settings).continued(bounds)
    )
    resumed = searches.filter("new_trials IS NOT NULL")
    if not resumed.isEmpty():
        last_trial_id = trial_log.selectExpr("max(trial_id)").first()[0]
        trials.build_new_log_rows(resumed, settings, last_trial_id).write.parquet(
            log_path, mode="append"
        )
    return trials.get_best_resumed_trials(searches, settings)


def _run_search(
    lots: DataFrame, model: Model, options: SearchOptions
) -> tuple[DataFrame, list[str]]:
    raw_features = [name for name in model.features if name not in model.formulas]
    candidates = [
        name
        for name in raw_features
        if not (options.move_extremes and extremes.is_extreme(name))
    ]
    settings = select_tunable_features(
        candidates, options.settings, options.keywords, options.max_settings
    )
    dependent_extremes = (
        extremes.find_dependent_extremes(settings, raw_features)
        if options.move_extremes
        else []
    )
    bounds = get_search_bounds(filter_by_split(lots, "train"), settings)
    rows = filter_by_split(lots, options.split)
    base_rows = materialize(
        selection.filter_lots(rows, options.lot_nos, options.max_lots)
    )
    if base_rows.isEmpty():
        raise ValueError("no lot is selected")
    search_results = search.search_lots(
        base_rows, model, bounds, options.n_trials, options.seed, dependent_extremes
    )
    return search_results, [*settings, *dependent_extremes]
