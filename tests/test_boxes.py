"""Tests for grid optima and guaranteed ranges, checked against exhaustive enumeration."""

import math
import random
from itertools import product

import numpy as np
import pytest

from hearthline.columns import LINE_CHANNELS
from hearthline.functions import boxes
from hearthline.operators import branching, what_if
from hearthline.operators.distribution import create_small_df
from hearthline.plans import recommend
from hearthline.queries import settings, settings_sql
from hearthline.queries.inputs import load_current_model
from hearthline.sources.registry import ModelNotFoundError
from tests import toy
from tests.support import run_duckdb_query, to_pandas, read_archive, collect_records
from tests.test_search import (
    SETTINGS,
    assert_predictions_match_model,
    get_first_row_per_lot,
)


def make_random_rows(seed, features, n_rows):
    """Generate rows with values on split thresholds, between them, outside [0, 1], or missing."""
    rng = random.Random(seed)

    def random_value():
        return rng.choice(
            [toy.NAN, rng.randint(1, 9) / 10, rng.random(), rng.uniform(-0.2, 1.2)]
        )

    return [{name: random_value() for name in features} for _ in range(n_rows)]


def rows_to_batch(rows):
    return {name: np.array([row[name] for row in rows]) for name in rows[0]}


def min_grid_prediction(model, row, grid):
    points = dict(zip(grid, np.array(list(product(*grid.values()))).T))
    return model.predict(rows_to_batch([row]) | points).min()


def worst_case(model, row, box):
    """Return an upper bound on the prediction, using each tree's largest leaf within the box."""

    def max_leaf_value(nodes, node_id, box):
        node = nodes[node_id]
        if node.feature is None:
            return node.leaf_value
        if node.feature not in box:
            goes_left = node.goes_left(np.float64(row[node.feature]))
            return max_leaf_value(
                nodes, node.left_id if goes_left else node.right_id, box
            )
        lo, hi = box[node.feature]
        child_bounds = {
            node.left_id: (lo, min(hi, node.threshold)),
            node.right_id: (max(lo, math.nextafter(node.threshold, math.inf)), hi),
        }
        reachable = (
            (child, bounds)
            for child, bounds in child_bounds.items()
            if bounds[0] <= bounds[1]
        )
        return max(
            max_leaf_value(nodes, child, box | {node.feature: bounds})
            for child, bounds in reachable
        )

    total = sum(max_leaf_value(tree.nodes, 0, box) for tree in model.trees)
    return (model.base_score + total) / model.scale_factor


def assert_safe_and_maximal(model, row, box, limits, worst_prediction, allowed_rise):
    max_allowed = toy.coalition_value(model, row) + allowed_rise
    assert worst_prediction == pytest.approx(worst_case(model, row, box), abs=1e-14)
    assert worst_prediction < max_allowed + 1e-14
    for name, (lo, hi) in box.items():
        lower_limit = min(limits[name][0], row[name])
        upper_limit = max(limits[name][1], row[name])
        assert lower_limit <= lo <= row[name] <= hi <= upper_limit
        for wider_bounds in {
            (max(lo - 1e-6, lower_limit), hi),
            (lo, min(hi + 1e-6, upper_limit)),
        } - {(lo, hi)}:
            assert worst_case(model, row, box | {name: wider_bounds}) > max_allowed


@pytest.mark.parametrize("seed", range(12))
def test_relaxed_bound_is_between_per_tree_bound_and_grid_minimum(seed):
    model = toy.make_random_model(seed, n_trees=12)
    rows = make_random_rows(seed, "abcdefg", 20)
    levels = branching.distinct_levels(model, dict.fromkeys("abcdg", (0.0, 1.0)), 6)
    grid = {name: np.array(values) for name, values in levels.items()}
    endpoints = np.random.default_rng(seed).integers(
        0, [len(values) for values in grid.values()], (20, 2, 5)
    )
    lows = endpoints.min(axis=1).T
    highs = endpoints.max(axis=1).T
    result = boxes.relax(boxes.LeafTable(model), rows_to_batch(rows), grid, lows, highs)
    assert ((lows <= result.point) & (result.point <= highs)).all()
    for lot, row in enumerate(rows):
        box = {
            x: grid[x][lo : hi + 1]
            for x, lo, hi in zip(grid, lows.T[lot], highs.T[lot])
        }
        bound = (model.base_score + result.bound[lot]) / model.scale_factor
        single_tree_models = (
            model._replace(trees=(tree,), base_score=0) for tree in model.trees
        )
        per_tree_bound = (
            sum(min_grid_prediction(tree, row, box) for tree in single_tree_models)
            + 0.4
        )
        assert (
            per_tree_bound - 1e-12
            <= bound
            <= min_grid_prediction(model, row, box) + 1e-12
        )
        slot = result.slot[lot]
        assert lows[slot, lot] <= result.cut[lot] < highs[slot, lot] or slot == -1
        assert (slot == -1) == (lows.T[lot] == highs.T[lot]).all()


@pytest.mark.parametrize("allowed_gap", [0, 0.03])
def test_branch_and_bound_matches_exhaustive_search(spark, monkeypatch, allowed_gap):
    # A single sweep gives loose bounds, which forces several rounds of branching.
    monkeypatch.setattr(boxes, "_SWEEPS", 1)
    model = toy.make_random_model(1, n_trees=25)
    rows = make_random_rows(1, "abcdefg", 40)
    bounds = dict.fromkeys("abcdg", (0.0, 1.0))
    schema = "lot_no string, " + ", ".join(f"{name} double" for name in rows[0])
    lot_numbers = [None, *(f"{lot:02d}" for lot in range(1, 40))]
    base_df = create_small_df(
        spark,
        [(lot_no, *row.values()) for lot_no, row in zip(lot_numbers, rows)],
        schema,
    )
    result_df = branching.find_best_grid_points(
        base_df, model, bounds, 4, allowed_gap
    ).orderBy("lot_no")
    grid = {name: what_if.levels(interval, 4) for name, interval in bounds.items()}
    for best, row in zip(result_df.collect(), rows, strict=True):
        optimum, point = min_grid_prediction(model, row, grid), {
            name: best[name] for name in grid
        }
        assert all(point[name] in grid[name] for name in grid)
        assert best.predicted_defect_rate == pytest.approx(
            toy.coalition_value(model, row | point)
        )
        assert best.baseline_prediction == pytest.approx(
            toy.coalition_value(model, row)
        )
        assert best.lower_bound - 1e-12 <= optimum <= best.predicted_defect_rate
        assert (
            best.gap
            == best.predicted_defect_rate - best.lower_bound
            <= allowed_gap + 1e-12
        )


def test_levels_between_the_same_thresholds_are_merged():
    bounds = {"a": (98.0, 102.0), "b": (0.0, 4.0), "c": (0.0, 1.0)}
    levels = branching.distinct_levels(toy.TWO_BY_TWO, bounds, 5)
    assert levels == {"a": [98, 101], "b": [0], "c": [0]}


def test_full_grid_search_is_within_optimality_gap(spark, tables):
    result = to_pandas(settings.full_grid_search(spark, tables))
    model = load_current_model(spark, tables)
    base_rows = get_first_row_per_lot(read_archive(tables, "validation"))
    train = read_archive(tables, "train")
    assert (
        sorted(result.lot_no) == sorted(base_rows.index)
        and list(result.columns[6:]) == SETTINGS
    )
    assert result.predicted_defect_rate.is_monotonic_increasing
    assert result.gap.between(0, branching.ALLOWED_GAP + 1e-12).all()
    assert_predictions_match_model(result, base_rows.loc[result.lot_no], model)
    best = {
        name: base_rows.loc[result.lot_no, name].to_numpy()
        for name in LINE_CHANNELS.features
    }
    best |= {name: result[name].to_numpy() for name in SETTINGS}
    for name in SETTINGS * 2:
        levels = np.array(what_if.levels((train[name].min(), train[name].max()), 5))
        assert result[name].isin(levels).all()
        best[name] = levels[
            model.predict(best | {name: levels[:, None]}).argmin(axis=0)
        ]
    assert (model.predict(best) > result.lower_bound - 1e-12).all()


@pytest.mark.parametrize("seed", range(12))
def test_widened_box_is_maximal_and_within_allowed_rise(seed):
    model = toy.make_random_model(seed, n_trees=8)
    rows = make_random_rows(seed, "abcdefg", 15)
    limits = dict.fromkeys("abcg", (0.05, 1.0))
    allowed_rise = seed / 100
    result = boxes.widen(
        boxes.LeafTable(model),
        rows_to_batch(rows),
        limits,
        allowed_rise * model.scale_factor,
    )
    for row, lows, highs, worst_score in zip(rows, *(array.T for array in result)):
        assert [math.isnan(row[name]) for name in limits] == np.isnan(
            lows + highs
        ).tolist()
        box = {
            name: (lo, hi)
            for name, lo, hi in zip(limits, lows, highs)
            if not math.isnan(lo)
        }
        assert_safe_and_maximal(
            model,
            row,
            box,
            limits,
            (model.base_score + worst_score) / 100,
            allowed_rise,
        )
        grid = {
            x: np.unique((np.arange(-1, 12) / 10).clip(*bounds))
            for x, bounds in box.items()
        }
        max_prediction = -min_grid_prediction(
            model._replace(scale_factor=-100), row, grid
        )
        assert max_prediction <= toy.coalition_value(model, row) + allowed_rise + 1e-12


def test_guaranteed_ranges_contain_best_trial_per_lot(spark, tables):
    result = to_pandas(settings.guaranteed_setting_ranges(spark, tables))
    best_trials = (
        run_duckdb_query(tables, settings_sql.BEST_TRIALS)
        .to_pandas()
        .set_index("lot_no")
    )
    model = load_current_model(spark, tables)
    train = read_archive(tables, "train")
    limits = {name: (train[name].min(), train[name].max()) for name in SETTINGS}
    base_rows = get_first_row_per_lot(read_archive(tables))
    assert sorted(zip(result.lot_no, result.feature)) == sorted(
        product(best_trials.index, SETTINGS)
    )
    assert (result.lo.isna() == result.value.isna()).all() and (
        result.hi > result.lo
    ).mean() > 0.9
    for lot_no, lot_ranges in result.groupby("lot_no"):
        row = {**base_rows.loc[lot_no], **best_trials.loc[lot_no]}
        np.testing.assert_array_equal(
            lot_ranges.value, [row[name] for name in lot_ranges.feature]
        )
        assert lot_ranges.best_prediction.iloc[0] == pytest.approx(
            row["predicted_defect_rate"]
        )
        box = {r.feature: (r.lo, r.hi) for r in lot_ranges.dropna().itertuples()}
        assert_safe_and_maximal(
            model, row, box, limits, lot_ranges.worst_case.iloc[0], 0.00005
        )


def test_grid_and_range_jobs_write_reports_and_require_model_and_train_ranges(
    spark, tmp_path
):
    store = toy.make_store(spark, tmp_path, toy.TWO_BY_TWO)
    lots = toy.make_lot_per_leaf(spark)
    trial_exprs = ("lot_no", "1L AS trial_id", "1 AS trial_no", "a", "0D AS b")
    trials_df = lots.where("lot_no = 'test-3'").selectExpr(*trial_exprs)

    def make_jobs(lots, **options):
        args, options = (lots, store.registry(), store), {"settings": "ab", **options}
        yield lambda: recommend.search_full_grid(*args, split="TEST", **options)
        yield lambda: recommend.compute_guaranteed_ranges(
            trials_df, *args, allowed_rise=15, **options
        )

    for job in make_jobs(lots):
        job()
    optima_df = store.read_report("grid_optima", split="test")
    assert collect_records(optima_df, "a", "b", "gap") == [(99, 859, 0)] * 4
    ranges = collect_records(
        store.read_report("guaranteed_ranges"), "feature", "lo", "hi", "worst_case"
    )
    assert ranges == [("a", 99, 101, 20), ("b", 0, 860, 20)]
    for job in make_jobs(lots, experiment_id="other"):
        pytest.raises(ModelNotFoundError, job)
    for job in make_jobs(lots.where("split_name != 'train'")):
        pytest.raises(ValueError, job).match("train range")


def test_relaxed_point_is_coordinate_wise_minimum():
    model = toy.make_random_model(3, n_trees=80)
    rows = make_random_rows(3, "abcdefg", 200)
    levels = branching.distinct_levels(model, dict.fromkeys("abcdg", (0.0, 1.0)), 5)
    grid = {name: np.array(values) for name, values in levels.items()}
    batch = rows_to_batch(rows)
    highs = np.array([[len(values) - 1] * len(rows) for values in grid.values()])
    result = boxes.relax(
        boxes.LeafTable(model), batch, grid, np.zeros_like(highs), highs
    )
    point = batch | {
        name: grid[name][indices] for name, indices in zip(grid, result.point)
    }
    for name, values in grid.items():
        assert (
            model.predict(point | {name: values[:, None]})
            > model.predict(point) - 1e-12
        ).all()
