"""Tests for predictions and Shapley values against brute-force enumeration of all coalitions."""

from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthline.functions import shapley
from hearthline.operators import attribution, interactions
from hearthline.queries import explanations
from hearthline.queries.inputs import read_lot_archive, load_current_model
from tests import toy
from tests.support import assert_same_rows, collect_records

_VALUES_STRATEGY = st.lists(
    st.sampled_from([toy.NAN, *(k / 10 for k in range(11))]), min_size=7, max_size=7
)


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(seed=st.integers(0, 10_000), depth=st.integers(1, 6), values=_VALUES_STRATEGY)
def test_shap_values_match_brute_force_reference(seed, depth, values):
    model = toy.make_random_model(seed, depth=depth, n_trees=2)
    row = dict(zip(model.features, values))
    batch = {name: np.array([value]) for name, value in row.items()}
    assert model.predict(batch)[0] == pytest.approx(
        toy.coalition_value(model, row), abs=1e-14
    )
    assert shapley.base_value(model) == pytest.approx(
        toy.coalition_value(model, row, ()), abs=1e-14
    )

    shap_values = {
        name: toy.shapley_index(model, row, [name]) for name in model.features
    }
    assert shapley.compute_shapley_values(model, batch)[:, 0] == pytest.approx(
        [*shap_values.values()], abs=1e-14
    )

    pairs = list(combinations_with_replacement(model.features, 2))
    pair_effects = {
        pair: toy.shapley_index(model, row, pair) / 2
        for pair in pairs
        if pair[0] != pair[1]
    }
    main_effects = {
        (a, a): phi - sum(v for p, v in pair_effects.items() if a in p)
        for a, phi in shap_values.items()
    }
    actual = dict(
        zip(pairs, shapley.compute_interaction_values(model, pairs, batch)[:, 0])
    )
    assert actual == pytest.approx(pair_effects | main_effects, abs=1e-14)
    assert not any(actual[pair] for pair in set(pairs) - set(shapley.path_pairs(model)))


def test_predictions_and_shap_additivity_for_trees_over_256_nodes():
    model = toy.make_random_model(3, features="abcdefghijklm", depth=11, n_trees=2)
    assert max(len(tree.nodes) for tree in model.trees) > 256
    matrix = np.random.default_rng(0).random((200, len(model.features)))
    expected = [
        toy.coalition_value(model, dict(zip(model.features, row))) for row in matrix
    ]
    batch = dict(zip(model.features, matrix.T))
    assert model.predict(batch) == pytest.approx(expected, abs=1e-14)
    total = shapley.base_value(model) + shapley.compute_shapley_values(
        model, batch
    ).sum(axis=0)
    assert total == pytest.approx(expected, abs=1e-13)


def test_worked_example_in_spark(spark):
    lots = toy.make_lot_per_leaf(spark).where("row_id = 2")
    model = toy.TWO_BY_TWO
    actual = attribution.explode_attributions(
        attribution.with_shap_values(lots, model), model
    ).collect()
    assert [row.phi for row in actual] == pytest.approx([13, -23, 0])
    assert {row.base_value for row in actual} == {30}
    assert [
        row.phi for row in interactions.compute_interactions(lots, model).collect()
    ] == pytest.approx([20, -7, -16])


def test_leaf_only_model_ranks_features_and_pairs_by_name(spark):
    model = toy.make_model([toy.leaf(3, 5)], features="cba")
    lots = toy.make_lot_per_leaf(spark).where("row_id = 0")
    patterns = attribution.aggregate_lot_patterns(
        attribution.with_shap_values(lots, model), model
    )
    drivers = attribution.lot_drivers(patterns, model, 2)
    assert collect_records(drivers, "rank", "feature", "mean_abs_phi") == [
        (1, "a", 0),
        (2, "b", 0),
    ]
    assert (
        collect_records(attribution.lot_attribution(patterns, model), "share")
        == [(None,)] * 3
    )
    pairs = interactions.lot_top_pairs(lots, model, model.features, 2)
    assert collect_records(pairs, "rank", "feature_a", "feature_b") == [
        (1, "a", "b"),
        (2, "a", "c"),
    ]
    assert interactions.compute_interactions(lots, model).isEmpty()


def test_sampled_ranking_is_exact_when_sample_includes_all_rows(spark, small):
    model = load_current_model(spark, small)
    shap_df = attribution.with_shap_values(
        read_lot_archive(spark, small, "train"), model
    )
    exact_ranking = attribution.feature_ranking(shap_df, model)
    assert_same_rows(explanations.sampled_attribution(spark, small), exact_ranking)


def test_capped_sample_estimates_ranking_within_sampling_error(spark, medium):
    abs_shap_df = explanations.attributions(spark, medium).selectExpr(
        "feature", "abs(phi) AS size"
    )
    magnitudes = abs_shap_df.toArrow().to_pandas().groupby("feature")["size"]
    means = magnitudes.mean()
    std_errors = magnitudes.std(ddof=0) / 2_000**0.5
    for row in explanations.sampled_attribution(spark, medium).collect():
        assert row.n_rows == 2_000
        assert abs(row.mean_abs_phi - means[row.feature]) <= 6 * std_errors[row.feature]
