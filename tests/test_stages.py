"""Tests for the formulas and the model as Spark ML pipeline stages, using synthetic data."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from hearthline.operators.distribution import create_small_df
from hearthline.operators.splitting import filter_by_split
from hearthline.operators.stages import DefectRegressor
from tests import toy
from tests.support import collect_records


@pytest.fixture(scope="module")
def lots(spark):
    """Lots with a high defect rate for large ``abs(a - b)``, which no single split can capture."""
    rng = np.random.default_rng(3)
    a, b, c = rng.random((3, 600))
    rates = 1e-4 * (2 + 5 * (abs(a - b) > 0.3) + rng.normal(0, 0.3, 600))
    c[::7], ids = np.nan, range(600)
    splits = ["train", "validation", "test"] * 200
    return create_small_df(
        spark, zip(ids, map(str, ids), splits, rates, a, b, c), toy.LOTS_SCHEMA
    )


def test_regressor_supports_spark_ml_pipelines_and_tuning(lots, tmp_path):
    regressor = DefectRegressor(
        inputCols=["scaled", "c"], maxTrees=2, predictionCol="rate"
    )
    assembler = VectorAssembler(inputCols=["a", "b"], outputCol="pair")
    scaler = StandardScaler(inputCol="pair", outputCol="scaled")
    tuner = TrainValidationSplit(
        estimator=Pipeline(stages=[assembler, scaler, regressor]),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(regressor.maxDepth, [1, 5])
        .build(),
        evaluator=RegressionEvaluator(labelCol="defect_rate", predictionCol="rate"),
        seed=1,
    )
    best_model = tuner.fit(lots).bestModel
    assert best_model.stages[-1].getOrDefault("maxDepth") == 5
    assert best_model.stages[-1].ensemble.features == ("scaled[0]", "scaled[1]", "c")
    best_model.save(f"{tmp_path}/best")
    scored = PipelineModel.load(f"{tmp_path}/best").transform(lots)
    assert scored.columns == [*lots.columns, "pair", "scaled", "rate"]
    assert collect_records(scored, "row_id", "rate") == collect_records(
        best_model.transform(lots), "row_id", "rate"
    )
