"""The engineers' formulas and the defect model as one workflow that can be handed to others."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from hearthline.columns import TARGET, LotLayout, feature_columns
from hearthline.functions import model_columns
from hearthline.functions.ensemble import Model
from hearthline.functions.sql import quote_identifier
from hearthline.operators.boosting import BoostingParams
from hearthline.operators.formula_graph import FormulaGraph
from hearthline.operators.stages import DefectRegressor, FormulaFeatures
from hearthline.plans.train import MODEL_NAME
from hearthline.sources.store import ExperimentStore, new_experiment_id, utc_now


def fit_workflow(
    lots: DataFrame,
    formulas: FormulaGraph,
    params: BoostingParams = BoostingParams(),
    layout: LotLayout = LotLayout(),
) -> PipelineModel:
    """Fit the usable formulas and the model to the train rows, stopping early on validation."""
    derived = FormulaFeatures(formulas)
    inputs = [*layout.features(lots), *derived.getOutputCols()]
    trees = DefectRegressor.of(
        params, inputCols=inputs, validationIndicatorCol="_validates"
    )
    rows = lots.filter("split_name IN ('train', 'validation')")
    marked = rows.selectExpr("*", "split_name = 'validation' AS _validates")
    return Pipeline(stages=[derived, trees]).fit(marked)


def workflow_to_model(
    workflow: PipelineModel, experiment_id: str, model_name: str = MODEL_NAME
) -> Model:
    """A fitted workflow as a model for the store, from where it can be explained and searched."""
    derived, trees = workflow.stages
    formulas = dict(
        zip(derived.getOutputCols(), derived.formulas().expressions().values())
    )
    names = {"experiment_id": experiment_id, "model_name": model_name}
    return trees.ensemble._replace(formulas=formulas, **names)


def package_model(
    lots: DataFrame,
    definitions: DataFrame,
    path: str,
    store: ExperimentStore,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Fit the workflow, save it at ``path`` and publish its node table in the store.

    Returns the proof that nothing was lost on the way: every row's prediction by the workflow as
    fitted, by the workflow as loaded again, and by the published node table.
    """
    started_at = utc_now()
    experiment_id = new_experiment_id()
    fitted = fit_workflow(
        lots, FormulaGraph.resolve(definitions, feature_columns(lots)), params
    )
    fitted.save(path)
    store.publish(workflow_to_model(fitted, experiment_id), started_at)
    published = store.registry().load(experiment_id)

    measured = [
        quote_identifier(name)
        for name in published.features
        if name not in published.formulas
    ]
    identity = f"struct(row_id, lot_no, split_name, {TARGET}) AS _row"
    scored = lots.selectExpr(identity, *measured)
    for name, workflow in (
        ("_fitted", fitted),
        ("_reloaded", PipelineModel.load(path)),
    ):
        predicted = workflow.transform(
            scored, {workflow.stages[-1].predictionCol: name}
        )
        scored = predicted.select(*map(quote_identifier, scored.columns), name)
    return scored.withColumn(
        "_table", model_columns.prediction_column(published)
    ).selectExpr(
        *("_row.row_id", "_row.lot_no", "_row.split_name"),
        f"{len(published.features)} AS n_features",
        f"{len(published.trees)} AS n_trees",
        f"_row.{TARGET} AS actual_defect_rate",
        *(
            f"_{source} AS {source}_prediction"
            for source in ("fitted", "reloaded", "table")
        ),
    )
