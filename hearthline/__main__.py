"""Command line for the batch jobs: ``python -m hearthline <job> --help``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hearthline.columns import SPLITS
from hearthline.operators.branching import ALLOWED_GAP
from hearthline.operators.formula_graph import FormulaGraph
from hearthline.operators.scoring import regression_metrics
from hearthline.operators.splitting import SEED
from hearthline.operators.trials import NEAR_BEST_TOLERANCE
from hearthline.operators.what_if import OUTCOME_COLUMNS
from hearthline.plans import (
    evaluate,
    experiment,
    explain,
    package,
    prepare,
    promotion,
    recommend,
    train,
)
from hearthline.session import scratch_scope, apply_default_config
from hearthline.sources import files
from hearthline.sources.csv_files import normalize_columns
from hearthline.sources.plant_files import (
    ParsedFeed,
    read_inspection_files,
    read_sensor_files,
)
from hearthline.sources.splits import SplitFolders, SplitLocations
from hearthline.sources.store import REPORT_KEYS, ExperimentStore

logger = logging.getLogger("hearthline")

_MODEL_JOBS = {
    "train": "fit a model and publish it as the latest experiment",
    "explain": "write the analysis tables of a model",
    "recommend": "search the settings that lower each lot's predicted defect rate",
    "evaluate": "write a model's errors, metrics and top drivers",
    "run": "train, explain, recommend and evaluate, skipping stages that are done",
    "grid": "find each lot's best point on a grid over all settings, with a proven gap",
    "ranges": "widen each lot's best logged settings into ranges that hold all together",
    "package": "fit formulas and model as one Spark ML workflow and save it",
    "promote": "make a stored model the latest if it beats the latest on the validation lots",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on the active Spark session, or on the one that ``spark-submit`` configures."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = apply_default_config(
        SparkSession.builder.appName("hearthline").getOrCreate()
    )
    with scratch_scope(spark):
        (_run_model_job if args.job in _MODEL_JOBS else _run_file_job)(spark, args)


def _run_file_job(spark: SparkSession, args: argparse.Namespace) -> None:
    match args.job:
        case "ingest":
            tables = prepare.ingest_plant_files(
                spark, args.readings, args.inspections, args.output
            )
            print(json.dumps({name: table.count() for name, table in tables.items()}))
        case "prepare":
            splits = SplitFolders(spark, args.lots, args.format)
            readings = _read_input(spark, args.readings, read_sensor_files)
            inspections = _read_input(spark, args.inspections, read_inspection_files)
            print(
                json.dumps(
                    prepare.build_lot_dataset(readings, inspections, splits, args.seed)
                )
            )
        case "score":
            model_args = ExperimentStore(spark, args.store).registry(), args.experiment
            read_args = args.format, _load_config(args).layout
            evaluate.score_lot_files(
                spark, args.lots, *model_args, *read_args
            ).write.parquet(args.output)


def _run_model_job(spark: SparkSession, args: argparse.Namespace) -> None:
    config = _load_config(args)
    lots = _lots(spark, args, config)
    store = ExperimentStore(spark, args.store, args.csv_reports)
    graph = _load_formula_graph(spark, args.formula_table, lots, config)
    if graph.usable:
        config = replace(
            config, formulas={**(config.formulas or {}), **graph.expressions()}
        )
    train_args = (lots, store, args.experiment, args.model or train.MODEL_NAME)
    model_args = (lots, store.registry(), store, args.experiment, args.model)
    match args.job:
        case "train":
            model = train.train(
                *train_args, config.boosting, config.formulas, config.layout
            )
            print(model.experiment_id)
        case "explain":
            split = args.split or config.explain_split
            ranking = explain.explain(
                *model_args, split, config.reports, args.sample_rows
            )
            ranking.orderBy("rank").show(truncate=False)
        case "recommend":
            best = recommend.recommend(*model_args, config.search)
            best.select("lot_no", *OUTCOME_COLUMNS).orderBy(*OUTCOME_COLUMNS).show(
                truncate=False
            )
        case "evaluate":
            errors = evaluate.evaluate(
                *model_args, config.evaluate_split, not args.no_drivers
            )
            regression_metrics(errors, REPORT_KEYS).show(truncate=False)
        case "run":
            print(experiment.run_experiment(*train_args, config))
        case "grid":
            grid_args = (
                config.search.split,
                config.search.settings,
                args.levels,
                args.gap,
            )
            best = recommend.search_full_grid(*model_args, *grid_args)
            best.select("lot_no", *OUTCOME_COLUMNS, "gap").orderBy(
                *OUTCOME_COLUMNS
            ).show(truncate=False)
        case "ranges":
            trials = spark.read.parquet(args.trials)
            options = (args.rise, config.search.settings)
            recommend.compute_guaranteed_ranges(trials, *model_args, *options).show(
                truncate=False
            )
        case "package":
            package.fit_workflow(lots, graph, config.boosting, config.layout).save(
                args.output
            )
        case "promote":
            model = store.registry().load(args.experiment, args.model)
            model_key = (model.experiment_id, model.model_name)
            print(
                json.dumps(
                    {"promoted": promotion.promote_if_better(lots, store, model_key)}
                )
            )


def _load_formula_graph(
    spark: SparkSession,
    path: str | None,
    lots: DataFrame,
    config: experiment.ExperimentConfig,
) -> FormulaGraph:
    """Load formula definitions from Parquet or JSON Lines, logging a warning per invalid one."""
    if path is None:
        return FormulaGraph((), ())
    definitions = spark.read.load(
        path, "json" if ".json" in Path(path).suffix else "parquet"
    )
    graph = FormulaGraph.resolve(definitions, config.layout.features(lots))
    for formula in graph.formulas[len(graph.usable) :]:
        logger.warning(
            "left out formula %r, %s: %s", formula.name, formula.status, formula.cause
        )
    return graph


def _lots(
    spark: SparkSession, args: argparse.Namespace, config: experiment.ExperimentConfig
) -> DataFrame:
    """Read the splits the job needs. A per-split path option takes precedence over ``--lots``."""
    paths = SplitFolders(spark, args.lots).paths() if args.lots else {}
    paths |= {split: getattr(args, split) for split in SPLITS if getattr(args, split)}
    locations = SplitLocations(spark, paths, args.format, config.layout)
    split_by_job = {
        "explain": args.split or config.explain_split,
        "evaluate": config.evaluate_split,
    }
    if args.job in split_by_job:
        return locations.read_splits([split_by_job[args.job]], row_ids=True)
    return locations.read_all(row_ids=True)


def _load_config(args: argparse.Namespace) -> experiment.ExperimentConfig:
    """Load the config file and apply command-line overrides."""
    values = json.loads(args.config.read_text(encoding="utf-8")) if args.config else {}
    config = experiment.ExperimentConfig.from_dict(values)
    options = {"split": args.split, "lot_nos": args.lot_nos, "max_lots": args.max_lots}
    overrides = {name: value for name, value in options.items() if value is not None}
    search = replace(config.search, **overrides)
    return replace(
        config, search=search, evaluate_split=args.split or config.evaluate_split
    )


def _read_input(
    spark: SparkSession, path: str, read_feed: Callable[..., ParsedFeed]
) -> DataFrame:
    if path.lower().endswith(".csv") or files.exists(spark, f"{path}/*.{{csv,CSV}}"):
        return read_feed(spark, path).whole()
    return normalize_columns(spark.read.parquet(path))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthline", description=__doc__)
    parser.set_defaults(split=None, lot_nos=None, max_lots=None, formula_table=None)
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, help_text: str, lots_help: str | None = None
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(name, help=help_text, description=help_text)
        if lots_help:
            job.add_argument("--lots", required=name not in _MODEL_JOBS, help=lots_help)
            job.add_argument("--format", choices=("parquet", "csv"), default="parquet")
        if name in ("ingest", "prepare"):
            job.add_argument(
                "--readings", required=True, help="file or folder of the sensor log"
            )
            job.add_argument(
                "--inspections", required=True, help="file or folder of piece counts"
            )
        else:
            job.add_argument(
                "--store", required=name != "package", help="the models and reports"
            )
            job.add_argument(
                "--experiment", help="experiment id; by default a new or the latest"
            )
            job.add_argument(
                "--config", type=Path, help="JSON file of parameters; see the README"
            )
        if name in ("ingest", "score", "package"):
            job.add_argument("--output", required=True, help="folder for the result")
        return job

    add_job("ingest", "load the plant's CSV exports into typed tables")
    job = add_job(
        "prepare", "build the split lot tables", lots_help="folder for the splits"
    )
    job.add_argument("--seed", type=int, default=SEED)
    add_job(
        "score",
        "predict the lots of some files, in their order",
        lots_help="file or folder",
    )

    for name, help_text in _MODEL_JOBS.items():
        job = add_job(name, help_text, lots_help="folder of all the splits")
        job.add_argument("--model", help="model name within the experiment")
        job.add_argument(
            "--csv-reports", action="store_true", help="write the main reports as CSV"
        )
        for split in SPLITS:
            job.add_argument(
                f"--{split}", metavar="PATH", help=f"the {split} lots, if elsewhere"
            )
        if name in ("train", "run", "package"):
            job.add_argument(
                "--formula-table", help="further features, as Parquet or JSON lines"
            )
        if name in ("explain", "recommend", "evaluate", "run", "grid"):
            job.add_argument("--split", help="train, validation or test")
        if name in ("recommend", "run"):
            job.add_argument(
                "--lot", action="append", dest="lot_nos", help="may be repeated"
            )
            job.add_argument("--max-lots", type=int)
        if name == "explain":
            job.add_argument(
                "--sample-rows", type=int, help="explain only a sample of this size"
            )
        if name == "evaluate":
            job.add_argument(
                "--no-drivers", action="store_true", help="skip the Shapley values"
            )
        if name == "grid":
            job.add_argument(
                "--levels", type=int, default=5, help="levels of each setting"
            )
            job.add_argument(
                "--gap", type=float, default=ALLOWED_GAP, help="0 for the optimum"
            )
        if name == "ranges":
            job.add_argument(
                "--trials", required=True, help="the Parquet log of search trials"
            )
            job.add_argument(
                "--rise",
                type=float,
                default=NEAR_BEST_TOLERANCE,
                help="allowed above the best",
            )
    return parser


if __name__ == "__main__":
    main()
