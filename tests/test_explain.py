"""Tests for how often the explain job repartitions its input."""

from hearthline.operators import interactions
from hearthline.operators.splitting import filter_by_split
from hearthline.plans import explain
from hearthline.session import materialize
from hearthline.sources.store import REPORT_KEYS
from tests import toy
from tests.support import assert_same_rows


def test_repartitions_once_for_attributions_and_interactions(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        explain, "materialize", lambda df: df.explain() or materialize(df)
    )
    lots = toy.make_lot_per_leaf(spark)
    store = toy.make_store(spark, tmp_path, toy.TWO_BY_TWO)
    explain.explain(lots, store.registry(), store)
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 1
    strengths_df = interactions.interaction_strength(
        filter_by_split(lots, "train"), store.registry().load()
    )
    matrix_df = store.read_report("interaction_matrix").drop(*REPORT_KEYS)
    assert_same_rows(matrix_df, interactions.top_interactions(strengths_df, 10))
