"""Look up and load stored models.

A stored model is a finished experiment with at least one tree. The current model is the one
recorded as latest in the claim log. If there is no claim, it is the most recently finished stored
model, excluding candidates marked ``held_back``.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hearthline.columns import LINE_CHANNELS, TARGET
from hearthline.functions.ensemble import Model, assemble_trees
from hearthline.functions.sql import literal
from hearthline.operators.distribution import collect_small
from hearthline.operators.trees import NODE_FIELDS_SCHEMA

EXPERIMENT_SCHEMA = (
    "experiment_id string, model_name string, started_at timestamp_ntz, "
    "finished_at timestamp_ntz, scale_factor double, base_score double"
)
_TREE_SCHEMA = f"tree_id bigint, experiment_id string, round_no int, nodes array<struct<{NODE_FIELDS_SCHEMA}>>"

# Models are sent to every task, so they are loaded in groups of bounded size. For reference,
# 400 full trees of depth 6 have 50,800 nodes.
MAX_LOADED_NODES = 2_000_000
NODES_PER_GROUP = 200_000


class ModelNotFoundError(LookupError):
    """Raised when no stored model matches the requested experiment id or name."""


@dataclass(frozen=True)
class ModelRegistry:
    """An experiments table, a flattened table of tree nodes, and the key of the latest model."""

    experiments: DataFrame
    nodes: DataFrame
    latest: tuple[str, str] | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, base_dir: str) -> "ModelRegistry":
        """Build a registry from the plant's ``experiments`` and ``model_trees`` tables."""
        experiments_df = spark.read.schema(EXPERIMENT_SCHEMA).parquet(
            f"{base_dir}/experiments.parquet"
        )
        trees_df = spark.read.schema(_TREE_SCHEMA).parquet(
            f"{base_dir}/model_trees.parquet"
        )
        return cls(
            experiments_df, trees_df.selectExpr("* EXCEPT (nodes)", "inline(nodes)")
        )

    def stored(self) -> DataFrame:
        """Return the finished experiments that have at least one tree."""
        return self._finished().join(
            self.nodes.filter("node_id = 0"), self._keys(), "semi"
        )

    def stored_nodes(self) -> DataFrame:
        """Return the nodes of all stored models, joined with their experiment columns."""
        return self.nodes.join(self._finished(), self._keys())

    def load(
        self, experiment_id: str | None = None, model_name: str | None = None
    ) -> Model:
        """Load the latest stored model matching the id and name, or the current model by default."""
        model = self.find(experiment_id, model_name)
        if model is None:
            requested = [
                repr(name) for name in (experiment_id, model_name) if name is not None
            ]
            raise ModelNotFoundError(" ".join(["no stored model", *requested]))
        return model

    def find(
        self, experiment_id: str | None = None, model_name: str | None = None
    ) -> Model | None:
        """Like ``load``, but return None if no model matches."""
        for experiment in reversed(self._in_finishing_order(experiment_id, model_name)):
            if experiment["held_back"] and experiment_id is None:
                continue
            nodes_df = self.nodes.filter(
                _build_filter_sql(**{key: experiment[key] for key in self._keys()})
            )
            if nodes := collect_small(nodes_df, "the model", MAX_LOADED_NODES):
                return _model(experiment, nodes)
        return None

    def among(self, keys_df: DataFrame) -> "ModelRegistry":
        """Return a registry filtered to models whose experiment id and name appear in ``keys_df``."""
        join_keys = ["experiment_id", "model_name"]
        matched_df = self.experiments.join(
            keys_df.select(*join_keys).distinct(), join_keys, "semi"
        )
        return ModelRegistry(matched_df, self.nodes, self.latest)

    def load_groups(self) -> Iterator[list[Model]]:
        """Yield all stored models in groups of about ``NODES_PER_GROUP`` nodes, current model last."""
        get_key = itemgetter(*self._keys())
        count_rows = collect_small(
            self.stored_nodes().groupBy(*self._keys()).count(), "the models"
        )
        node_counts = {get_key(row): row["count"] for row in count_rows}
        if not node_counts:
            raise ModelNotFoundError("no stored model")
        group, n_nodes = [], 0
        for experiment in (
            row for row in self._in_finishing_order() if get_key(row) in node_counts
        ):
            if group and n_nodes + node_counts[get_key(experiment)] > NODES_PER_GROUP:
                yield self._load_group(group)
                group, n_nodes = [], 0
            group.append(experiment)
            n_nodes += node_counts[get_key(experiment)]
        yield self._load_group(group)

    def load_all(self) -> list[Model]:
        """Flatten ``load_groups`` into a single list. Use only when the store is known to be small."""
        return [model for group in self.load_groups() for model in group]

    def _load_group(self, experiments: list[dict]) -> list[Model]:
        get_key = itemgetter(*self._keys())
        nodes_by_key = defaultdict(list)
        in_group = self.nodes.experiment_id.isin(
            [row["experiment_id"] for row in experiments]
        )
        for node in collect_small(
            self.nodes.filter(in_group), "the model", MAX_LOADED_NODES
        ):
            nodes_by_key[get_key(node)].append(node)
        return [
            _model(experiment, nodes_by_key[get_key(experiment)])
            for experiment in experiments
        ]

    def _in_finishing_order(
        self, experiment_id: str | None = None, model_name: str | None = None
    ) -> list[dict]:
        matched_df = self._finished().filter(
            _build_filter_sql(experiment_id=experiment_id, model_name=model_name)
        )
        finished_rows = collect_small(matched_df, "the experiment table")
        sorted_rows = sorted(
            finished_rows, key=itemgetter("finished_at", "experiment_id")
        )
        return sorted(
            sorted_rows, key=lambda row: (row["is_latest"], not row["held_back"])
        )

    def _finished(self) -> DataFrame:
        held_back_sql = (
            "held_back <=> true" if "held_back" in self.experiments.columns else "false"
        )
        is_latest = expr(f"array(experiment_id, model_name) <=> {literal(self.latest)}")
        flag_columns = {
            "is_latest": is_latest,
            "held_back": expr(held_back_sql) & ~is_latest,
        }
        return self.experiments.filter("finished_at IS NOT NULL").withColumns(
            flag_columns
        )

    def _keys(self) -> list[str]:
        return [
            key for key in ("experiment_id", "model_name") if key in self.nodes.columns
        ]


def _model(experiment: dict, node_rows: Iterable[dict]) -> Model:
    return Model(
        experiment_id=experiment["experiment_id"],
        model_name=experiment["model_name"],
        features=tuple(experiment.get("features") or LINE_CHANNELS.features),
        formulas=dict(experiment.get("formulas") or ()),
        base_score=experiment["base_score"],
        scale_factor=experiment["scale_factor"],
        trees=assemble_trees(node_rows),
        label=experiment.get("label") or TARGET,
    )


def _build_filter_sql(**values: str | None) -> str:
    predicates = [
        f"{key} = {literal(value)}"
        for key, value in values.items()
        if value is not None
    ]
    return " AND ".join(predicates) or "true"
