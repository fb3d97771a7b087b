"""Score and analyze the trials logged by earlier searches, and resume those searches.

A trial's candidate is its lot's base row overridden with the trial's settings. The log can be
heavily skewed by lot, so per-lot values are attached with salted joins rather than window functions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.functions import box_columns, model_columns
from hearthline.functions.ensemble import Model
from hearthline.functions.model_columns import Bounds
from hearthline.functions.sql import (
    array_expr,
    to_columns,
    literal,
    nan_to_null,
    nan_to_null_columns,
    quote_identifier,
    unpack_array,
    unpivot_arrays,
)
from hearthline.operators.distribution import (
    join_salted,
    join_broadcast_or_salted,
    create_small_df,
    repartition_if_needed,
)
from hearthline.operators.ranking import with_position
from hearthline.operators.search import N_TRIALS, search_lots, summarize_trial_history
from hearthline.operators.selection import get_base_rows
from hearthline.operators.what_if import IMPROVEMENT_EXPR, TIE_TOLERANCE
from hearthline.session import materialize

# Maximum margin above a lot's best prediction for a trial to count toward its recommended ranges.
NEAR_BEST_TOLERANCE = 0.00005


class ScoredTrials:
    """A trial log scored once with a single model, with methods to query the results.

    ``bases`` holds the base row of every searched lot. ``trials`` holds each trial of a known lot
    with its candidate's ``settings`` as an array and its ``predicted_defect_rate``.
    """

    def __init__(
        self,
        trial_log: DataFrame,
        lots: DataFrame,
        model: Model,
        settings: Sequence[str],
    ):
        self.model, self.settings = model, list(settings)
        searched_lots = get_base_rows(lots).join(
            trial_log.select("lot_no").distinct(), "lot_no", "semi"
        )
        self.bases = materialize(searched_lots)
        id_cols = ("lot_no", "trial_id", "trial_no")
        setting_cols = [quote_identifier(name) for name in settings]
        aliases = {name: f"tried_{i}" for i, name in enumerate(settings)}
        trials_df = trial_log.selectExpr(
            *id_cols, *(f"{nan_to_null(s)} AS {aliases[s]}" for s in settings)
        )
        coalesce_exprs = (
            f"coalesce({aliases[s]}, {nan_to_null(s)}) AS {quote_identifier(s)}"
            for s in settings
        )
        scored_df = materialize(
            join_salted(trials_df, self.bases, ["lot_no"])
            .selectExpr(f"* EXCEPT ({', '.join(setting_cols)})", *coalesce_exprs)
            .withColumn("predicted_defect_rate", model_columns.prediction_column(model))
            .selectExpr(*id_cols, "predicted_defect_rate", *setting_cols)
        )
        self.trials = scored_df.selectExpr(
            *id_cols, "predicted_defect_rate", f"{array_expr(setting_cols)} AS settings"
        )

    def best(self) -> DataFrame:
        """Return each lot's best trial with its improvement and settings; ties go to the earliest."""
        baselines = self.bases.select(
            "lot_no",
            model_columns.prediction_column(self.model).alias("baseline_prediction"),
        )
        return (
            self._winners()
            .join(baselines, "lot_no")
            .selectExpr(
                *("lot_no", "n_trials", "trial_id", "trial_no"),
                *("predicted_defect_rate", "baseline_prediction", IMPROVEMENT_EXPR),
                *unpack_array("settings", self.settings),
            )
        )

    def ranges(self, tolerance: float = NEAR_BEST_TOLERANCE) -> DataFrame:
        """Return the min and max of each setting across each lot's near-best trials."""
        indices = range(len(self.settings))
        lows, highs = (
            array_expr(f"{agg_func}(settings[{i}])" for i in indices)
            for agg_func in ("min", "max")
        )
        summary_exprs = ("count(*) AS n_trials", "min(lowest) AS best_prediction")
        unpivot_expr = unpivot_arrays(
            feature=literal(self.settings), lo="lows", hi="highs"
        )
        return (
            self._within(tolerance)
            .groupBy("lot_no")
            .agg(*to_columns(f"{lows} AS lows", f"{highs} AS highs", *summary_exprs))
            .selectExpr("lot_no", unpivot_expr, "n_trials", "best_prediction")
        )

    def windows(self) -> DataFrame:
        """Return, per lot and setting, the interval in which the best trial reaches the same leaves.

        The interval is (``above``, ``up_to``]: the tightest bounds on the setting along the
        decision paths to those leaves.
        """
        best_trials = materialize(
            self._best_candidates()
            .withColumn("leaves", model_columns.leaf_ids_column(self.model))
            .select("lot_no", "predicted_defect_rate", "settings", "leaves")
        )
        leaves_df = best_trials.selectExpr(
            "lot_no", "posexplode(leaves) AS (tree, leaf)"
        )
        bounds_df = (
            join_broadcast_or_salted(leaves_df, self._path_limits(), ["tree", "leaf"])
            .groupBy("lot_no", "slot")
            .agg(*to_columns("max(above) AS above", "min(up_to) AS up_to"))
        )
        return (
            best_trials.selectExpr("*", "posexplode(settings) AS (slot, value)")
            .join(bounds_df, ["lot_no", "slot"], "left")
            .selectExpr(
                "lot_no",
                f"{literal(self.settings)}[slot] AS feature",
                "value",
                *(
                    f"if(value IS NULL, NULL, {bound}) AS {bound}"
                    for bound in ("above", "up_to")
                ),
                "predicted_defect_rate",
            )
        )

    def guaranteed_ranges(
        self, bounds: Bounds, max_increase: float = NEAR_BEST_TOLERANCE
    ) -> DataFrame:
        """Return, per lot and setting, a range [``lo``, ``hi``] around the best trial's ``value``.

        For any combination of settings within their ranges, the prediction is at most ``worst_case``,
        which is at most ``max_increase`` above the best trial's. No range can be widened further
        within ``bounds``, which are extended to include the value. A missing value has no range.
        """
        if max_increase < 0:
            raise ValueError("the allowed rise cannot be negative")
        bounds = {name: bounds[name] for name in self.settings}
        range_cols = {"lo": "box.lows", "hi": "box.highs"}
        return (
            repartition_if_needed(self._best_candidates())
            .withColumn(
                "box", box_columns.widest_box_column(self.model, bounds, max_increase)
            )
            .selectExpr(
                "*",
                unpivot_arrays(
                    feature=literal(self.settings), value="settings", **range_cols
                ),
            )
            .selectExpr(
                *("lot_no", "feature", "value", *nan_to_null_columns(range_cols)),
                *("predicted_defect_rate AS best_prediction", "box.worst_case"),
            )
        )

    def continued(self, bounds: Bounds, n_trials: int = N_TRIALS) -> DataFrame:
        """Resume each lot's search and return its best logged trial with the ``new_trials``.

        One new trial is run for each trial number up to ``n_trials`` missing from the lot's log.
        """
        history_df = summarize_trial_history(self.trials, n_trials).join(
            self.bases, "lot_no"
        )
        search_results = search_lots(
            materialize(history_df), self.model, bounds, n_trials
        )
        new_trials = search_results.selectExpr("lot_no", "trials AS new_trials")
        return self._winners().join(new_trials, "lot_no", "left")

    def _within(self, tolerance: float) -> DataFrame:
        lot_stats = self.trials.groupBy("lot_no").agg(
            *to_columns("count(*) AS n_trials", "min(predicted_defect_rate) AS lowest")
        )
        return join_salted(self.trials, lot_stats, ["lot_no"]).filter(
            f"predicted_defect_rate <= lowest + {literal(tolerance)}"
        )

    def _winners(self) -> DataFrame:
        earliest_trial_expr = (
            "min(struct(trial_no, trial_id, predicted_defect_rate, settings)) AS best"
        )
        return (
            self._within(TIE_TOLERANCE)
            .groupBy("lot_no", "n_trials", "lowest")
            .agg(*to_columns(earliest_trial_expr))
            .select("lot_no", "n_trials", "lowest", "best.*")
        )

    def _best_candidates(self) -> DataFrame:
        """Return each lot's base row overridden with the settings of its best trial."""
        joined_df = self._winners().join(self.bases.drop(*self.settings), "lot_no")
        return joined_df.selectExpr("*", *unpack_array("settings", self.settings))

    def _path_limits(self) -> DataFrame:
        """Return each split on a setting along each leaf's decision path as a lower or upper bound."""
        rows = (
            (tree_index, leaf, self.settings.index(node.feature))
            + ((None, node.threshold) if is_left else (node.threshold, None))
            for tree_index, tree in enumerate(self.model.trees)
            for leaf, path in tree.paths()
            for node, is_left in path
            if node.feature in self.settings
        )
        schema = "tree int, leaf int, slot int, above double, up_to double"
        return create_small_df(self.trials.sparkSession, rows, schema)


def get_best_resumed_trials(
    resumed_df: DataFrame, settings: Sequence[str]
) -> DataFrame:
    """Return each lot's best trial, logged or new, from the output of ``ScoredTrials.continued``."""
    return (
        resumed_df.selectExpr("*", "array_min(new_trials) AS new")
        .selectExpr(
            "*",
            f"coalesce(new.predicted_defect_rate < lowest - {TIE_TOLERANCE}, false) AS from_new",
        )
        .selectExpr("*", "if(from_new, new.settings, settings) AS chosen")
        .selectExpr(
            "lot_no",
            "coalesce(array_size(new_trials), 0) AS n_new",
            "lowest AS logged_best",
            "if(from_new, new.predicted_defect_rate, lowest) AS predicted_defect_rate",
            "from_new",
            *unpack_array("chosen", settings),
        )
    )


def build_new_log_rows(
    resumed_df: DataFrame, settings: Sequence[str], last_trial_id: int
) -> DataFrame:
    """Convert the new trials from ``ScoredTrials.continued`` into trial log rows."""
    new_trials = resumed_df.selectExpr("lot_no", "inline(new_trials)")
    return with_position(new_trials, [], ["lot_no", "trial_no"]).selectExpr(
        f"{last_trial_id}L + position AS trial_id",
        "lot_no",
        "trial_no",
        *unpack_array("settings", settings),
        "localtimestamp() AS loaded_at",
    )
