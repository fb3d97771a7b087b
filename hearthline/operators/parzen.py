"""Propose settings for all lots in parallel using Bayesian optimization.

This follows the tree-structured Parzen estimator (TPE) of Bergstra et al., "Algorithms for
Hyper-Parameter Optimization" (2011): it favors values where the density of a lot's good trials is
high and that of its other trials is low. Neither density is computed explicitly. A value is sampled
by adding noise to a random good trial, or occasionally from the uniform prior. It is resampled once
if it falls near a randomly chosen non-good trial, which is more likely where those are dense.
"""

from pyspark.sql import DataFrame

from hearthline.functions.model_columns import Bounds
from hearthline.functions.sql import array_expr, to_columns, literal

UNIFORM_TRIALS = 10

_GOOD_SHARE, _MAX_GOOD_TRIALS = 0.2, 6
# Weight of the prior relative to one good trial.
_PRIOR_WEIGHT = 0.25
# Noise amplitude and rejection radius, as fractions of the setting's range.
_NOISE, _NEAR = 0.2, 0.1


def propose_settings(
    pending_trials_df: DataFrame, bounds: Bounds, key: str
) -> DataFrame:
    """Propose ``settings`` for each ``key`` and ``trial_no``.

    Each pending trial has its lot's ``seed`` and ``ranking``, the previous trials from best to
    worst. With fewer than ``UNIFORM_TRIALS`` previous trials, only the prior is sampled. Random
    numbers are hashes of the trial number, so a resumed search does not repeat earlier samples.
    """

    def uniform_expr(stream_id: int) -> str:
        return f"(shiftrightunsigned(xxhash64(seed, trial_no, slot, {stream_id}), 11) * {2.0**-53}D)"

    def normalized_value_expr(rank: str) -> str:
        """Scale the value of the trial at ``rank`` to [0, 1]; null for no trial or a zero range."""
        return f"try_divide(get(ranking, int(floor({rank}))).settings[slot] - low, high - low)"

    def sample_expr(stream_id: int) -> str:
        center = normalized_value_expr(
            f"{uniform_expr(stream_id)} * (n_good + {_PRIOR_WEIGHT}D) - {_PRIOR_WEIGHT}D"
        )
        perturbed = f"{center} + {_NOISE}D * (2 * {uniform_expr(stream_id + 1)} - 1)"
        return f"coalesce(1 - abs(1 - abs({perturbed})), {uniform_expr(stream_id + 1)})"

    n_good = f"least(ceil({_GOOD_SHARE}D * size(ranking)), {_MAX_GOOD_TRIALS})"
    lows, highs = (
        literal([float(limit) for limit in limits]) for limits in zip(*bounds.values())
    )
    bad_trial_value = normalized_value_expr(
        f"n_good + {uniform_expr(0)} * (size(ranking) - n_good)"
    )
    proposal = f"if(n_good > 0 AND abs(first - {bad_trial_value}) < {_NEAR}D, {sample_expr(3)}, first)"
    settings_expr = array_expr(
        f"max(if(slot = {slot}, value, NULL))" for slot in range(len(bounds))
    )
    return (
        pending_trials_df.selectExpr(
            "*", f"if(size(ranking) >= {UNIFORM_TRIALS}, {n_good}, 0) AS n_good"
        )
        .selectExpr("*", f"posexplode({lows}) AS (slot, low)")
        .selectExpr("*", f"{highs}[slot] AS high")
        .selectExpr("*", f"{sample_expr(1)} AS first")
        .selectExpr(
            "*", f"least(greatest(low + {proposal} * (high - low), low), high) AS value"
        )
        .groupBy(key, "trial_no")
        .agg(*to_columns(f"{settings_expr} AS settings"))
    )
