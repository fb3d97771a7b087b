"""Resolve user-defined formulas that reference each other as a dependency graph.

A definition has a ``formula_name`` and either a ``kind`` with ``inputs`` (see ``formulas``) or a
free-form ``expression`` (see ``functions.arithmetic``). An input resolves to a feature first, then
to another formula. Definition order does not matter. Each formula gets the first matching status:

- ``invalid``: it is malformed, is defined twice or has an unknown input
- ``cycle``: it depends on itself, directly or transitively
- ``blocked``: it depends on a formula that is not ok
- ``ok``: it is computed, and is null on rows where any of its inputs is missing
"""

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthline.functions.arithmetic import ExpressionError, translate
from hearthline.functions.sql import (
    array_expr,
    literal,
    nan_to_null,
    unpack_array,
    unpivot_arrays,
)
from hearthline.operators.distribution import collect_small, create_small_df
from hearthline.operators.formulas import (
    KINDS,
    MAX_FORMULAS,
    as_new_columns,
    check_formulas,
)


class Formula(NamedTuple):
    """A parsed definition. ``template`` has placeholders ``{0}``, ``{1}``, ... for the ``inputs``.

    ``depth`` is 1 plus the maximum depth of the inputs, where features have depth 0. A formula that
    is not ok has a ``cause`` instead.
    """

    name: str
    status: str
    depth: int | None = None
    cause: str | None = None
    inputs: Sequence[str] = ()
    template: str | None = None


@dataclass(frozen=True)
class FormulaGraph:
    """Resolved formulas over a set of features. Usable ones come first, sorted by depth and name."""

    features: Sequence[str]
    formulas: Sequence[Formula]

    @classmethod
    def resolve(
        cls, definitions_df: DataFrame, features: Sequence[str]
    ) -> "FormulaGraph":
        """Validate the formula definitions and sort them in topological order."""
        parsed = _parse_definitions(definitions_df, features)
        dependencies = _build_dependency_graph(parsed.values(), features)
        depths = _compute_depths(
            dependencies, {name for name, f in parsed.items() if f.status == "invalid"}
        )

        def resolve_status(formula: Formula) -> Formula:
            if formula.name in depths or formula.status == "invalid":
                return formula._replace(depth=depths.get(formula.name))
            if cycle := _find_shortest_cycle(formula.name, dependencies):
                return formula._replace(status="cycle", cause=" -> ".join(cycle))
            blockers = ", ".join(
                name for name in dependencies[formula.name] if name not in depths
            )
            return formula._replace(status="blocked", cause=f"needs {blockers}")

        formulas = sorted(map(resolve_status, parsed.values()))
        return cls(
            list(features), sorted(formulas, key=lambda f: f.depth or len(parsed) + 1)
        )

    @classmethod
    def from_json(cls, text: str) -> "FormulaGraph":
        features, formulas = json.loads(text)
        return cls(features, [Formula(*fields) for fields in formulas])

    def to_json(self) -> str:
        return json.dumps([self.features, self.formulas])

    @property
    def usable(self) -> list[Formula]:
        return [formula for formula in self.formulas if formula.status == "ok"]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per formula with its status, depth and failure cause."""
        schema = "formula_name string, status string, depth int, cause string"
        return create_small_df(
            spark, (formula[:4] for formula in self.formulas), schema
        )

    def column_names(self, existing_columns: Iterable[str]) -> list[str]:
        """Return a column name per usable formula, extending its name to avoid collisions."""
        return list(
            as_new_columns(
                {formula.name: "" for formula in self.usable}, existing_columns
            )
        )

    def add_columns(
        self, lots_df: DataFrame, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Add a column per usable formula. Explicit ``names`` overwrite existing columns."""
        names = self.column_names(lots_df.columns) if names is None else names
        # The generator makes Spark evaluate the formulas once instead of per column and filter.
        values_df = lots_df.selectExpr(
            "*", f"explode(array({self._values(self.usable)})) AS _values"
        )
        return values_df.drop(*names).selectExpr(
            "* EXCEPT (_values)", *unpack_array("_values", names)
        )

    def long_values(self, lots_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the status, depth and ``value`` per lot row and formula, including unusable ones."""

        def field_array_expr(field: str, data_type: str) -> str:
            values = literal([getattr(formula, field) for formula in self.formulas])
            return f"CAST({values} AS array<{data_type}>)"

        unpivot_expr = unpivot_arrays(
            formula_name=field_array_expr("name", "string"),
            status=field_array_expr("status", "string"),
            depth=field_array_expr("depth", "int"),
            value=self._values(self.usable),
        )
        return lots_df.selectExpr(*keep, unpivot_expr)

    def expressions(self) -> dict[str, str]:
        """Return each usable formula as SQL that references only features, the form a model stores."""
        dependencies = _build_dependency_graph(self.usable, self.features)

        def standalone_expr(name: str) -> str:
            required_names = {name, *_trace_dependencies(name, dependencies)}
            formulas = [
                formula for formula in self.usable if formula.name in required_names
            ]
            return f"{self._values(formulas)}[{len(formulas) - 1}]"

        return {name: standalone_expr(name) for name in dependencies}

    def _values(self, formulas: Sequence[Formula]) -> str:
        """Build a SQL array of the values of ``formulas``, which must include all their dependencies.

        The array is extended one depth level at a time, so each formula is evaluated once and deep
        dependency chains do not cause deeply nested or duplicated SQL.
        """
        exprs_by_name = {
            formula.name: f"_known[{index}]" for index, formula in enumerate(formulas)
        }
        exprs_by_name |= {name: nan_to_null(name) for name in self.features}

        def formula_expr(formula: Formula) -> str:
            input_exprs = [exprs_by_name[name] for name in formula.inputs]
            any_null = " OR ".join(f"{expr} IS NULL" for expr in input_exprs) or "false"
            return f"if({any_null}, NULL, {formula.template.format(*input_exprs)})"

        levels = [
            array_expr(map(formula_expr, level))
            for _, level in groupby(formulas, lambda f: f.depth)
        ]
        initial_expr = f"CAST({levels[0] if levels else 'array()'} AS array<double>)"
        if len(levels) < 2:
            return initial_expr
        when_clauses = " ".join(
            f"WHEN {step} THEN {level}" for step, level in enumerate(levels[1:], 1)
        )
        merge_expr = f"(_known, _step) -> concat(_known, CASE _step {when_clauses} END)"
        return (
            f"aggregate(sequence(1, {len(levels) - 1}), {initial_expr}, {merge_expr})"
        )


def merge_definitions(definitions_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` into ``definitions_df`` by ``formula_name``."""
    unchanged_df = definitions_df.join(updates_df, "formula_name", "anti")
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)


def _parse_definitions(
    definitions_df: DataFrame, features: Sequence[str]
) -> dict[str, Formula]:
    """Parse each named definition as ``ok`` or ``invalid``, ignoring its dependencies' statuses."""
    named_df = definitions_df.filter("formula_name IS NOT NULL")
    name_rows = collect_small(
        named_df.select("formula_name"), "the formula table", MAX_FORMULAS
    )
    name_counts = Counter(row["formula_name"] for row in name_rows)
    known_names = {*features, *name_counts}
    empty_df = create_small_df(
        named_df.sparkSession, [], "kind string, inputs array<string>"
    )
    checked_df = check_formulas(
        named_df.unionByName(empty_df, allowMissingColumns=True), sorted(known_names)
    )

    def parse_row(row: dict) -> Formula:
        name, inputs, problem = row["formula_name"], row["inputs"] or [], row["problem"]
        template = (
            None
            if problem
            else KINDS[row["kind"]]([f"{{{i}}}" for i in range(len(inputs))])
        )
        if row.get("expression") is not None:
            try:
                template, inputs = translate(row["expression"])
                problem = None if known_names.issuperset(inputs) else "unknown_feature"
            except ExpressionError as error:
                inputs, problem = [], f"bad_expression: {error}"
        if problem == "unknown_feature":
            problem += (
                f": {', '.join(str(ref) for ref in inputs if ref not in known_names)}"
            )
        if name_counts[name] > 1:
            inputs, problem = [], "defined_twice"
        return Formula(
            name, "invalid" if problem else "ok", None, problem, inputs, template
        )

    return {
        row["formula_name"]: parse_row(row)
        for row in collect_small(checked_df, "the formula table")
    }


def _build_dependency_graph(
    formulas: Iterable[Formula], features: Sequence[str]
) -> dict[str, list[str]]:
    """Map each formula to the formulas it depends on directly."""
    inputs_by_name = {formula.name: formula.inputs for formula in formulas}
    unshadowed_names = inputs_by_name.keys() - set(features)
    return {
        name: sorted(unshadowed_names.intersection(inputs))
        for name, inputs in inputs_by_name.items()
    }


def _compute_depths(
    dependencies: Mapping[str, Sequence[str]], invalid_names: set[str]
) -> dict[str, int]:
    """Return the depth of each valid formula that is not blocked by an invalid one or a cycle."""
    sorter = TopologicalSorter(dependencies)
    depths = {}
    # After a CycleError, the sorter still returns every node that does not depend on a cycle.
    with suppress(CycleError):
        sorter.prepare()
    while ready := sorter.get_ready():
        for name in set(ready) - invalid_names:
            depths[name] = 1 + max(
                (depths[dep] for dep in dependencies[name]), default=0
            )
            sorter.done(name)
    return depths


def _trace_dependencies(
    start: str, dependencies: Mapping[str, Sequence[str]]
) -> dict[str, str]:
    """Map each transitive dependency of ``start`` to its predecessor in a breadth-first search."""
    predecessors, queue = {}, [start]
    for current in queue:
        unvisited = [name for name in dependencies[current] if name not in predecessors]
        predecessors |= dict.fromkeys(unvisited, current)
        queue += unvisited
    return predecessors


def _find_shortest_cycle(
    start: str, dependencies: Mapping[str, Sequence[str]]
) -> list[str]:
    """Return the shortest cycle through ``start``, or an empty list if there is none."""
    predecessors = _trace_dependencies(start, dependencies)
    reversed_path = [start, predecessors[start]] if start in predecessors else []
    while reversed_path and reversed_path[-1] != start:
        reversed_path.append(predecessors[reversed_path[-1]])
    return reversed_path[::-1]
