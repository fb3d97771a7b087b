"""Stratification, train/validation/test splits, folds and sampling for lot tables.

All randomness comes from hashing a row's key with the seed, so results do not depend on the order
or partitioning of the input.
"""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from hearthline.columns import SPLITS, TARGET, feature_columns, normalize_split_name
from hearthline.functions.sql import (
    array_expr,
    deterministic_uniform,
    to_columns,
    literal,
    nan_to_null,
    quote_identifier,
)
from hearthline.operators.distribution import join_salted
from hearthline.operators.quantiles import column_quantiles
from hearthline.operators.ranking import with_position

SEED = 42
SAMPLE_ROWS = 2_000

_QUARTILES = (0.25, 0.5, 0.75)


def filter_by_split(lots: DataFrame, split: str) -> DataFrame:
    """Return the rows of one split, given its name or any accepted alias."""
    return lots.filter(f"split_name = '{normalize_split_name(split)}'")


def with_strata(lots: DataFrame) -> DataFrame:
    """Add the row's defect-rate quartile as ``stratum``, with ``lower_edge`` and ``upper_edge``.

    Bins are right-closed and duplicate edges are merged, so equal rates share a stratum. A table
    with fewer than four distinct rates forms a single stratum.
    """
    quantiles = column_quantiles(lots, TARGET, (0.0, *_QUARTILES, 1.0)) or [0.0]
    # The first few rows almost always contain four distinct rates, which avoids a full shuffle.
    rates_df = lots.select(TARGET)
    has_enough_rates = (
        len(set(rates_df.take(100))) >= 4 or rates_df.distinct().limit(4).count() == 4
    )
    edges = (
        sorted(set(quantiles)) if has_enough_rates else [quantiles[0], quantiles[-1]]
    )
    return lots.selectExpr("*", f"{_stratum_expr(edges[1:-1])} AS stratum").selectExpr(
        "*",
        f"{literal(edges)}[stratum] AS lower_edge",
        f"{literal(edges)}[stratum + 1] AS upper_edge",
    )


def with_approximate_strata(lots: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Add ``stratum`` and three approximate quartile edges, with rank error 1 / ``accuracy``."""
    quartiles_expr = f"percentile_approx({TARGET}, {literal(_QUARTILES)}, {accuracy})"
    edges = lots.selectExpr(quartiles_expr).first()[0] or [0.0] * len(_QUARTILES)
    return lots.selectExpr(
        "*",
        f"{_stratum_expr(sorted(set(edges)))} AS stratum",
        *(
            f"{literal(edge)} AS edge_{100 * p:.0f}"
            for p, edge in zip(_QUARTILES, edges)
        ),
    )


def stratified_split(lots: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add ``stratum`` and ``new_split``, with exactly 20% test and 25% of the rest validation.

    Both sizes are rounded up and allocated proportionally across strata. ``key`` must be unique
    per row, and ``lots`` should be cheap to read more than once.
    """
    randomized_df = with_strata(lots).selectExpr(
        "*", f"{deterministic_uniform(seed, key)} AS _draw"
    )
    sizes = dict(randomized_df.groupBy("stratum").count().take(len(_QUARTILES) + 1))
    test_quotas = _allocate_quotas(sizes, one_in=5)
    validation_quotas = _allocate_quotas(
        {stratum: sizes[stratum] - test_quotas[stratum] for stratum in sizes}, one_in=4
    )
    held_out_quotas = {
        stratum: test_quotas[stratum] + validation_quotas[stratum] for stratum in sizes
    }

    # Sort only the keys, not the full rows, to find the cutoff row for each quota.
    cutoffs = {*test_quotas.items(), *held_out_quotas.items()}
    ranked_df = with_position(
        randomized_df.select("stratum", "_draw", key), ["stratum"], ["_draw", key]
    )
    is_cutoff_expr = _any_of_expr(
        f"stratum = {stratum} AND position = {count}" for stratum, count in cutoffs
    )
    cutoff_rows = ranked_df.filter(is_cutoff_expr).take(len(cutoffs))

    def within_quota_expr(quotas: Mapping[int, int]) -> str:
        return _any_of_expr(
            f"""stratum = {stratum} AND (_draw < {literal(cutoff_draw)}
                OR _draw = {literal(cutoff_draw)} AND {quote_identifier(key)} <= {literal(cutoff_key)})"""
            for stratum, cutoff_draw, cutoff_key, position in cutoff_rows
            if position == quotas[stratum]
        )

    split_expr = f"if({within_quota_expr(test_quotas)}, 'test', if({within_quota_expr(held_out_quotas)}, 'validation', 'train'))"
    return randomized_df.selectExpr(
        "* EXCEPT (lower_edge, upper_edge, _draw)", f"{split_expr} AS new_split"
    )


def stable_split(lots: DataFrame, seed: int = SEED) -> DataFrame:
    """Add a ``new_split`` of about 60/20/20 that depends only on the lot number and the seed."""
    split_labels_expr = literal(("train", "train", "train", "validation", "test"))
    return lots.selectExpr(
        "*",
        f"{split_labels_expr}[int(5 * {deterministic_uniform(seed, 'lot_no')})] AS new_split",
    )


def with_folds(lots: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 1-based ``fold``, assigning whole lots round-robin in random order for even folds."""
    randomized_df = (
        lots.select("lot_no")
        .distinct()
        .selectExpr("*", f"{deterministic_uniform(seed, 'lot_no')} AS _draw")
    )
    folds_df = with_position(randomized_df, [], ["_draw", "lot_no"]).selectExpr(
        "lot_no", f"int((position - 1) % {n_folds} + 1) AS fold"
    )
    return join_salted(lots, folds_df, ["lot_no"])


def capped_sample(
    lots: DataFrame, key: str = "row_id", max_rows: int = SAMPLE_ROWS, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``max_rows`` rows, or all rows if there are fewer.

    The sample consists of the rows with the lowest random draws. Prefiltering at ten standard
    deviations above the expected largest sampled draw keeps other rows out of the final merge.
    """
    # Rehash the key so these draws are independent of a split that uses the same seed.
    hashed_df = lots.selectExpr("*", f"xxhash64({quote_identifier(key)}) AS _hash")
    randomized_df = hashed_df.selectExpr(
        "* EXCEPT (_hash)", f"{deterministic_uniform(seed, '_hash')} AS _draw"
    )
    cutoff = (max_rows + 10 * math.sqrt(max_rows) + 100) / max(lots.count(), 1)
    candidates_df = randomized_df.filter(f"_draw <= {literal(cutoff)}")
    return candidates_df.orderBy("_draw", key).limit(max_rows).drop("_draw")


def get_held_out_rows(lots: DataFrame) -> DataFrame:
    """Return the validation and test rows of lots that do not appear in the train split."""
    train_lots_df = filter_by_split(lots, "train").select("lot_no").distinct()
    validation_test_df = lots.filter("split_name IN ('validation', 'test')")
    return join_salted(validation_test_df, train_lots_df, ["lot_no"], "anti")


def find_split_leakage(lots: DataFrame) -> DataFrame:
    """Find lots in multiple splits, counting rows per split and held-out duplicates of train rows."""
    features_expr = array_expr(map(nan_to_null, feature_columns(lots)))
    duplicate_count_expr = "sum(if(n_train > 0, n_validation + n_test, 0)) AS n_copied"
    return (
        lots.selectExpr("lot_no", "split_name", f"{features_expr} AS features")
        .groupBy("lot_no", "features")
        .agg(
            *to_columns(
                *(f"count_if(split_name = '{split}') AS n_{split}" for split in SPLITS)
            )
        )
        .groupBy("lot_no")
        .agg(
            *to_columns(
                *(f"sum(n_{split}) AS n_{split}" for split in SPLITS),
                duplicate_count_expr,
            )
        )
        .filter(" + ".join(f"sign(n_{split})" for split in SPLITS) + " >= 2")
    )


def _any_of_expr(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions) or "false"


def _stratum_expr(edges: Sequence[float]) -> str:
    return " + ".join(["0", *(f"int({TARGET} > {literal(edge)})" for edge in edges)])


def _allocate_quotas(sizes: Mapping[int, int], one_in: int) -> dict[int, int]:
    """Allocate ceil(total / ``one_in``) rows across strata using the largest remainder method."""
    total = sum(sizes.values())
    total_quota = -(-total // one_in)
    shares = {
        stratum: divmod(size * total_quota, total or 1)
        for stratum, size in sizes.items()
    }
    n_unallocated = total_quota - sum(quotient for quotient, _ in shares.values())
    rounded_up_strata = sorted(
        shares, key=lambda stratum: (-shares[stratum][1], stratum)
    )[:n_unallocated]
    return {
        stratum: quotient + (stratum in rounded_up_strata)
        for stratum, (quotient, _) in shares.items()
    }
