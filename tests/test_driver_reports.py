"""Tests for the data that the per-lot top driver reports materialize and sort."""

from hearthline.operators import attribution
from hearthline.operators.splitting import filter_by_split
from hearthline.plans import evaluate, explain
from hearthline.session import materialize
from hearthline.sources.store import REPORT_KEYS
from tests import toy
from tests.support import to_pandas, collect_records


def test_only_top_drivers_per_lot_are_materialized(spark, tmp_path, monkeypatch):
    materialized_columns = []
    monkeypatch.setattr(
        explain,
        "materialize",
        lambda df: materialized_columns.extend(df.columns) or materialize(df),
    )
    lots = toy.make_lot_per_leaf(spark)
    store = toy.make_store(spark, tmp_path, toy.TWO_BY_TWO)
    sizes = explain.ReportSizes(matrix_features=0, drivers_per_lot=1)
    model = toy.TWO_BY_TWO
    explain.explain(lots, store.registry(), store, sizes=sizes)
    assert "lot_score" in materialized_columns and "pattern" not in materialized_columns
    patterns_df = attribution.aggregate_lot_patterns(
        attribution.with_shap_values(filter_by_split(lots, "train"), model), model
    )
    all_attributions = to_pandas(
        attribution.lot_attribution(patterns_df, model).drop("n_rows", "share")
    )
    ranked = all_attributions.sort_values(
        ["lot_no", "mean_abs_phi", "feature"], ascending=[True, False, True]
    )
    expected = [tuple(row) for row in ranked.groupby("lot_no").head(1).to_numpy()]
    assert (
        collect_records(store.read_report("lot_drivers").drop(*REPORT_KEYS)) == expected
    )


def test_top_drivers_are_sorted_without_pattern_column(spark, capsys):
    shap_df = attribution.with_shap_values(toy.make_lot_per_leaf(spark), toy.TWO_BY_TWO)
    report_df = evaluate.top_drivers(shap_df, toy.TWO_BY_TWO)
    report_df.explain()
    assert "pattern#" not in capsys.readouterr().out
    sort_keys = [(row.lot_no, row["rank"]) for row in report_df.collect()]
    assert sort_keys and sort_keys == sorted(sort_keys)
