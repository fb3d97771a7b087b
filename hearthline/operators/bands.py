"""Find the range of each setting that most reduces the predicted defect rate across the line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthline.columns import TARGET
from hearthline.functions import model_columns
from hearthline.functions.ensemble import Model
from hearthline.functions.sql import to_columns, literal, unpivot_arrays
from hearthline.operators import attribution
from hearthline.operators.distribution import collect_small
from hearthline.operators.quantiles import exact_quantiles
from hearthline.operators.what_if import TIE_TOLERANCE

_DECILES = [k / 10 for k in range(1, 10)]


def setting_bands(
    train_df: DataFrame, holdout_df: DataFrame, model: Model, settings: Sequence[str]
) -> DataFrame:
    """Return the mean Shapley value and observed defect rates per setting and training decile band.

    A band's index is the number of distinct deciles below it. ``is_best`` flags each setting's band
    with the lowest ``mean_phi``; ``held_out_rate`` shows whether the holdout lots confirm it.
    """
    values_expr = model_columns.feature_array_expr(model, settings)
    explode_expr = f"posexplode({values_expr}) AS (slot, value)"
    deciles_df = exact_quantiles(
        train_df.selectExpr(explode_expr),
        ["slot"],
        _DECILES,
        train_df.count(),
        interpolate=False,
    )
    deciles_by_slot = {
        row["slot"]: row["quantiles"]
        for row in collect_small(deciles_df, "the deciles")
    }
    bin_edges = [
        sorted(set(deciles_by_slot.get(slot, ())) - {None})
        for slot in range(len(settings))
    ]
    edges_expr = f"CAST({literal(bin_edges)} AS array<array<double>>)[slot]"

    slots_expr = literal(range(len(settings)))
    phis_expr = attribution.select_phis_expr(model, settings)
    train_long_df = attribution.with_shap_values(train_df, model).selectExpr(
        TARGET,
        "true AS fitted",
        unpivot_arrays(slot=slots_expr, value=values_expr, phi=phis_expr),
    )
    holdout_long_df = holdout_df.selectExpr(
        TARGET, "false AS fitted", explode_expr, "double(NULL) AS phi"
    )
    agg_exprs = (
        "count_if(fitted) AS n_train",
        "min(value) FILTER (WHERE fitted) AS lo",
        "max(value) FILTER (WHERE fitted) AS hi",
        "avg(phi) AS mean_phi",
        f"avg({TARGET}) FILTER (WHERE fitted) AS train_rate",
        "count_if(NOT fitted) AS n_held_out",
        f"avg({TARGET}) FILTER (WHERE NOT fitted) AS held_out_rate",
    )
    return (
        train_long_df.unionByName(holdout_long_df)
        .filter("value IS NOT NULL")
        .selectExpr("*", f"size(filter({edges_expr}, edge -> edge < value)) AS band")
        .groupBy("slot", "band")
        .agg(*to_columns(*agg_exprs))
        .filter("n_train > 0")
        .selectExpr(
            "*",
            f"mean_phi <= min(mean_phi) OVER (PARTITION BY slot) + {TIE_TOLERANCE} AS lowest",
        )
        .selectExpr(
            f"{literal(settings)}[slot] AS feature",
            *("band", "lo", "hi", "n_train", "mean_phi", "train_rate"),
            *("n_held_out", "held_out_rate"),
            "band = min(if(lowest, band, NULL)) OVER (PARTITION BY slot) AS is_best",
        )
    )
