"""Spark ML pipeline stages for the formula features and the defect model.

The stages can be combined with any others in a ``Pipeline``, tuned with ``CrossValidator``, and
saved and loaded with the pipeline. A model is persisted as its metadata plus the node table of its
retained trees.
"""

from pyspark import ml
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasOutputCols,
    HasPredictionCol,
    HasSeed,
    HasValidationIndicatorCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, when

from hearthline.columns import NON_FEATURE_COLUMNS, TARGET, LotLayout, require_columns
from hearthline.functions import model_columns
from hearthline.functions.ensemble import Model, assemble_trees
from hearthline.functions.sql import nan_to_null, quote_identifier
from hearthline.operators.boosting import BoostingParams, fit_model
from hearthline.operators.distribution import collect_small
from hearthline.operators.formula_graph import FormulaGraph
from hearthline.operators.trees import to_node_table

# Maps each Spark ML param name to the corresponding BoostingParams field.
_BOOSTING_PARAM_NAMES = {
    "maxTrees": "max_trees",
    "maxDepth": "max_depth",
    "learningRate": "learning_rate",
    "rowShare": "row_share",
    "featureShare": "feature_share",
    "minLeafRows": "min_leaf_rows",
    "maxBins": "max_bins",
    "patience": "patience",
    "scaleFactor": "scale_factor",
    "seed": "seed",
}


def _make_param(name: str, doc: str, converter=TypeConverters.toInt) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class FormulaFeatures(
    ml.Transformer, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Transformer that adds a graph's valid formulas to lot rows as the ``outputCols`` columns.

    The formulas are stored in a param, so a saved stage does not depend on the formula table.
    """

    graph = _make_param(
        "graph", "the resolved formulas, as JSON", TypeConverters.toString
    )

    def __init__(self, graph: FormulaGraph = FormulaGraph((), ())):
        super().__init__()
        output_cols = graph.column_names([*graph.features, *NON_FEATURE_COLUMNS])
        self._set(graph=graph.to_json(), outputCols=output_cols)

    def formulas(self) -> FormulaGraph:
        return FormulaGraph.from_json(self.getOrDefault(self.graph))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.formulas().add_columns(dataset, self.getOutputCols())


class _DefectParams(
    HasInputCols, HasLabelCol, HasPredictionCol, HasValidationIndicatorCol, HasSeed
):
    maxTrees = _make_param("maxTrees", "the most trees to fit")
    maxDepth = _make_param("maxDepth", "the greatest depth of a tree")
    learningRate = _make_param(
        "learningRate", "the weight of each new tree", TypeConverters.toFloat
    )
    rowShare = _make_param(
        "rowShare", "the share of rows drawn for a tree", TypeConverters.toFloat
    )
    featureShare = _make_param(
        "featureShare", "the share of features tried", TypeConverters.toFloat
    )
    minLeafRows = _make_param("minLeafRows", "the fewest rows in a leaf")
    maxBins = _make_param("maxBins", "the most bins that a feature is cut into")
    patience = _make_param(
        "patience", "trees without a better validation error; 0 keeps all trees"
    )
    scaleFactor = _make_param(
        "scaleFactor", "the label's factor in fitting", TypeConverters.toFloat
    )

    def __init__(self) -> None:
        super().__init__()
        defaults = {
            name: getattr(BoostingParams(), field)
            for name, field in _BOOSTING_PARAM_NAMES.items()
        }
        self._setDefault(labelCol=TARGET, **defaults)


class DefectRegressor(
    ml.Estimator, _DefectParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Gradient-boosted tree estimator with label scaling, missing value handling and early stopping.

    ``inputCols`` are numeric columns, where null and NaN count as missing, or vector columns from
    other stages. Rows flagged in ``validationIndicatorCol`` are excluded from training and used for
    early stopping. Any param can be passed as a keyword argument.
    """

    def __init__(self, **params: object):
        super().__init__()
        self._set(**params)

    @classmethod
    def of(cls, boosting: BoostingParams, **params: object) -> "DefectRegressor":
        """Create an estimator from the hyperparameters in ``boosting``."""
        hyperparams = {
            name: getattr(boosting, field) or 0
            for name, field in _BOOSTING_PARAM_NAMES.items()
        }
        return cls(**hyperparams, **params)

    def _fit(self, dataset: DataFrame) -> "DefectRegressionModel":
        input_cols = self.getInputCols()
        label_col = self.getLabelCol()
        require_columns(dataset, [*input_cols, label_col], "the lot table")
        hyperparams = {
            field: self.getOrDefault(name)
            for name, field in _BOOSTING_PARAM_NAMES.items()
        }
        boosting = BoostingParams(
            **hyperparams | {"patience": hyperparams["patience"] or None}
        )
        vector_sizes = {name: _vector_size(dataset, name) for name in input_cols}
        has_validation = self.isSet(self.validationIndicatorCol)
        is_validation = (
            f"{quote_identifier(self.getValidationIndicatorCol())} <=> true"
            if has_validation
            else "false"
        )

        def select_split(condition: str) -> DataFrame:
            lot_expr = "lot_no" if "lot_no" in dataset.columns else "'' AS lot_no"
            columns = (
                lot_expr,
                f"{nan_to_null(label_col)} AS {TARGET}",
                *map(quote_identifier, _feature_names(vector_sizes)),
            )
            return _expand_vector_columns(
                dataset.filter(condition), vector_sizes
            ).selectExpr(*columns)

        splits = select_split(f"NOT ({is_validation})"), (
            select_split(is_validation) if has_validation else None
        )
        layout = LotLayout(label=label_col, excluded=())
        ensemble = fit_model(*splits, "", "", boosting, layout=layout)
        return self._copyValues(DefectRegressionModel(ensemble, vector_sizes))


class DefectRegressionModel(ml.Model, _DefectParams, MLReadable, MLWritable):
    """Model fitted by ``DefectRegressor``. Predicts in unscaled label units using only ``inputCols``.

    ``ensemble`` holds the retained trees, the scale factor and the feature list, in which element
    ``i`` of a vector column ``v`` is named ``v[i]``.
    """

    def __init__(self, ensemble: Model, vector_sizes: dict[str, int | None]):
        super().__init__()
        self.ensemble = ensemble
        self.vector_sizes = vector_sizes

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.vector_sizes, "the lot table")
        prediction = model_columns.prediction_column(self.ensemble)
        element_cols = set(self.ensemble.features) - set(self.vector_sizes)
        expanded_df = _expand_vector_columns(dataset, self.vector_sizes)
        return expanded_df.withColumn(self.getPredictionCol(), prediction).drop(
            *element_cols
        )


class _ModelWriter(MLWriter):
    def __init__(self, stage: DefectRegressionModel):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        ensemble = self._stage.ensemble
        to_node_table(self.sparkSession, ensemble).coalesce(1).write.parquet(
            f"{path}/data"
        )
        extra_metadata = {
            "ensemble": ensemble._replace(trees=())._asdict(),
            "vectorSizes": self._stage.vector_sizes,
            "numNodes": sum(len(tree.nodes) for tree in ensemble.trees),
        }
        DefaultParamsWriter.saveMetadata(
            self._stage, path, self.sparkSession, extra_metadata
        )


class _ModelReader(MLReader):
    def load(self, path: str) -> DefectRegressionModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        nodes = self.sparkSession.read.parquet(f"{path}/data")
        trees = assemble_trees(collect_small(nodes, "the model", metadata["numNodes"]))
        ensemble = Model(**metadata["ensemble"])
        ensemble = ensemble._replace(features=tuple(ensemble.features), trees=trees)
        stage = DefectRegressionModel(ensemble, metadata["vectorSizes"])._resetUid(
            metadata["uid"]
        )
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


def _vector_size(dataset: DataFrame, name: str) -> int | None:
    """Return the size of a column's vectors, or None if it is not a vector column."""
    if not isinstance(dataset.schema[name].dataType, VectorUDT):
        return None
    first_row = (
        dataset.select(col(quote_identifier(name)).alias("vector")).dropna().first()
    )
    return first_row.vector.size if first_row else 0


def _feature_names(vector_sizes: dict[str, int | None]) -> list[str]:
    return [
        feature
        for name, size in vector_sizes.items()
        for feature in (
            [name] if size is None else (f"{name}[{i}]" for i in range(size))
        )
    ]


def _expand_vector_columns(
    dataset: DataFrame, vector_sizes: dict[str, int | None]
) -> DataFrame:
    """Add one column per element of each vector column. A null vector yields null elements."""
    element_cols = {}
    for name, size in vector_sizes.items():
        if size:
            vector = col(quote_identifier(name))
            values = when(vector.isNotNull(), vector_to_array(vector))
            element_cols |= {f"{name}[{i}]": get(values, i) for i in range(size)}
    return dataset.withColumns(element_cols)
