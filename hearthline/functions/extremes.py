"""Recompute a channel's min, max and range when its mean and standard deviation change.

Each extreme keeps its original distance from the lot's mean in standard deviations, clamped to
[1, 6]. No set of readings can produce less than one, and more than six indicates a fault spike.
"""

from collections.abc import Mapping, Sequence

from hearthline.functions.sql import nan_to_null

_STATISTICS = ("min", "max", "range")
_LEAST_REACH = 1.0
_USUAL_REACH = 3.0
_MOST_REACH = 6.0


def is_extreme(feature: str) -> bool:
    return feature.rpartition("_")[2] in _STATISTICS


def find_dependent_extremes(
    settings: Sequence[str], features: Sequence[str]
) -> list[str]:
    """Return the min/max/range features whose channel has both mean and std in ``settings``."""
    return [
        name
        for name in filter(is_extreme, features)
        if {f"{name.rpartition('_')[0]}_{stat}" for stat in ("mean", "std")}
        <= set(settings)
    ]


def dependent_extreme_expr(
    feature: str, features: Sequence[str], overrides: Mapping[str, str]
) -> str:
    """Build SQL that recomputes ``feature`` from the mean and std expressions in ``overrides``."""
    channel, _, statistic = feature.rpartition("_")
    mean, std = f"{channel}_mean", f"{channel}_std"

    def adjusted_expr(extreme: str, sign: int) -> str:
        original = nan_to_null(extreme) if extreme in features else "NULL"
        distance = f"{sign} * ({original} - {nan_to_null(mean)})"
        n_stddevs = (
            f"coalesce(try_divide({distance}, {nan_to_null(std)}), {_USUAL_REACH})"
        )
        n_stddevs = f"least(greatest({n_stddevs}, {_LEAST_REACH}), {_MOST_REACH})"
        return f"({overrides[mean]} + {sign} * {n_stddevs} * {overrides[std]})"

    min_expr = adjusted_expr(f"{channel}_min", -1)
    max_expr = adjusted_expr(f"{channel}_max", 1)
    return {"min": min_expr, "max": max_expr, "range": f"{max_expr} - {min_expr}"}[
        statistic
    ]
