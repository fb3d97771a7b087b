"""Apply a table of what-if scenarios to lots, where both inputs can be arbitrarily large.

A scenario is a row with one column per feature it can override. A missing value keeps the lot's
original value, and no other feature is recomputed. The remaining columns identify the scenario.
Neither input is collected to the driver or broadcast.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from hearthline.functions import model_columns
from hearthline.functions.arrow import lists_to_matrix
from hearthline.functions.box_columns import LeafCountAggregator
from hearthline.functions.ensemble import Model
from hearthline.functions.sql import (
    array_expr,
    to_columns,
    literal,
    nan_to_null,
    quote_identifier,
    unpack_array,
)
from hearthline.operators.distribution import (
    repartition_if_needed,
    cogroup_cross_blocks,
)
from hearthline.operators.what_if import IMPROVEMENT_EXPR, TIE_TOLERANCE
from hearthline.session import materialize

TILE_LOTS = 2_048
TILE_SCENARIOS = 256

# The leaf count histogram is collected and sent to every task, so it is skipped above this size.
MAX_HISTOGRAM_ENTRIES = 2_000_000

_PAIR_SCHEMA = "serial long, n_overrides int, baseline_prediction double, predicted_defect_rate double"


def scenarios_from_overrides(
    scenarios: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Pivot ``overrides`` lists into columns, keeping each known feature's last non-missing value."""
    override_predicate = "entry -> entry.feature = name AND NOT isnan(entry.value) AND entry.value IS NOT NULL"
    last_value_expr = (
        f"try_element_at(filter(overrides, {override_predicate}), -1).value"
    )
    changes_expr = f"explode(array(transform({literal(features)}, name -> {last_value_expr}))) AS changes"
    changes_df = scenarios.selectExpr("scenario_id", changes_expr)
    return changes_df.selectExpr("scenario_id", *unpack_array("changes", features))


def apply_scenarios(
    base_rows: DataFrame, model: Model, scenarios: DataFrame
) -> DataFrame:
    """Return ``n_overrides`` and the baseline and scenario predictions per lot and scenario."""
    return _score_lot_scenario_pairs(
        base_rows, model, _pack_scenarios(scenarios, model)
    ).selectExpr(
        *(
            "lot_no",
            "scenario.*",
            "n_overrides",
            "baseline_prediction",
            "predicted_defect_rate",
        ),
        IMPROVEMENT_EXPR,
    )


def scenario_means(
    base_rows: DataFrame, model: Model, scenarios: DataFrame
) -> DataFrame:
    """Compute the mean prediction over all lots with and without each scenario, and flag the best.

    The cost is O(lots + scenarios) rather than O(lots * scenarios), unless the trees are so deep
    that the ``LeafCountAggregator`` histogram is too large; all pairs are then scored in tiles.
    All scenarios tied for the lowest mean are flagged. The result is empty if there are no lots.
    """
    override_cols = _settings(scenarios, model)
    base_rows = materialize(base_rows)
    baseline_df = base_rows.select(
        model_columns.prediction_column(model).alias("prediction")
    )
    n_lots, baseline_mean = baseline_df.selectExpr(
        "count(*)", "avg(prediction)"
    ).first()
    aggregator = LeafCountAggregator(model, override_cols)
    if n_lots and aggregator.size <= MAX_HISTOGRAM_ENTRIES:
        task_counts_df = aggregator.task_counts(
            repartition_if_needed(base_rows)
        ).filter("n_lots > 0")
        slots, lot_counts = (
            task_counts_df.groupBy("slot").sum("n_lots").toArrow().columns
        )
        mean_col = aggregator.mean_prediction(
            np.bincount(slots, lot_counts, aggregator.size), n_lots
        )
        means_df = scenarios.select(
            expr(_scenario_struct_expr(scenarios, override_cols)),
            mean_col.alias("mean"),
        )
    else:
        grouped_pairs = _score_lot_scenario_pairs(
            base_rows, model, _pack_scenarios(scenarios, model)
        ).groupBy("serial")
        means_df = grouped_pairs.agg(
            *to_columns("first(scenario) scenario", "avg(predicted_defect_rate) mean")
        )
    means_df = materialize(means_df)
    min_mean = means_df.selectExpr("min(mean)").first()[0]
    return means_df.selectExpr(
        "scenario.*",
        f"{n_lots}L AS n_targets",
        "mean AS mean_predicted",
        f"double({literal(baseline_mean)}) AS mean_baseline",
        f"{literal(baseline_mean)} - mean AS mean_improvement",
        f"mean <= {literal(min_mean)} + {literal(TIE_TOLERANCE)} AS is_best",
    )


def _settings(scenarios: DataFrame, model: Model) -> list[str]:
    override_cols = [name for name in model.features if name in scenarios.columns]
    if not 0 < len(override_cols) < len(scenarios.columns):
        raise ValueError(
            "scenarios need a column of a feature and a column that identifies them"
        )
    return override_cols


def _scenario_struct_expr(scenarios: DataFrame, override_cols: Sequence[str]) -> str:
    id_cols = (
        quote_identifier(name)
        for name in scenarios.columns
        if name not in override_cols
    )
    return f"struct({', '.join(id_cols)}) AS scenario"


def _pack_scenarios(scenarios: DataFrame, model: Model) -> DataFrame:
    """Pack each row into a ``scenario`` struct and a ``changes`` array in model feature order."""
    override_cols = _settings(scenarios, model)
    changes_expr = array_expr(
        nan_to_null(name) if name in override_cols else "NULL"
        for name in model.features
    )
    return scenarios.selectExpr(
        _scenario_struct_expr(scenarios, override_cols), f"{changes_expr} AS changes"
    )


def _score_lot_scenario_pairs(
    base_rows: DataFrame, model: Model, scenarios: DataFrame
) -> DataFrame:
    """Score every lot under every packed scenario in tiles, without cross joining the input rows."""
    inputs_expr = model_columns.feature_array_expr(model, model.features)
    lots = base_rows.selectExpr("lot_no", f"{inputs_expr} AS inputs")
    key_fields = [lots.schema["lot_no"], scenarios.schema["scenario"]]
    schema = StructType([*key_fields, *StructType.fromDDL(_PAIR_SCHEMA)]).toNullable()

    def score_tile(lot_block: pa.Table, scenario_block: pa.Table) -> pa.Table:
        scenario_idx, lot_idx = np.indices(
            (len(scenario_block), len(lot_block))
        ).reshape(2, -1)
        n_overrides = np.empty(0, np.int32)
        baselines = np.empty(0)
        predictions = np.empty(0)
        if len(lot_idx):
            batch = model_columns.to_feature_batch(
                model, lot_block["inputs"].combine_chunks()
            )
            changes = lists_to_matrix(scenario_block["changes"].combine_chunks())
            n_overrides = (~np.isnan(changes)).sum(axis=1, dtype=np.int32)
            baselines = model.predict(batch)
            predictions = model_columns.predict_variants(model, batch, changes).ravel()
        scenario_keys = (
            scenario_block[name].take(scenario_idx) for name in ("scenario", "serial")
        )
        columns = [
            lot_block["lot_no"].take(lot_idx),
            *scenario_keys,
            n_overrides[scenario_idx],
            baselines[lot_idx],
            predictions,
        ]
        return pa.table(columns, schema.names)

    return cogroup_cross_blocks(
        lots, scenarios, TILE_LOTS, TILE_SCENARIOS
    ).applyInArrow(score_tile, schema)
