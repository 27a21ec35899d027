"""The command line: run a study, label new records with its classifier, or run a ready job."""

import argparse
import importlib
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from colsieve.learning.classifier import RecordClassifier
from colsieve.learning.scorers import CentroidScorer, NetworkScorer
from colsieve.learning.search import SearchSettings
from colsieve.operators.cleaning import TableSpec
from colsieve.session import start_session
from colsieve.sources.commits import CommitLog
from colsieve.sources.delimited import read_csv
from colsieve.study import StudySettings, study_table, study_workbooks

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(start_session("colsieve"), options)


def _study(spark: SparkSession, options: argparse.Namespace) -> None:
    spec = TableSpec(options.target, options.id, options.deny, options.categorical)
    search = SearchSettings(
        *(getattr(options, field.name) for field in fields(SearchSettings))
    )
    scorer_kwargs = {
        "network": {"scorer": NetworkScorer(seed=search.seed)},
        "network-per-run": {"scorer_for_run": NetworkScorer(seed=search.seed).for_run},
        "centroid": {"scorer": CentroidScorer()},
    }[options.scorer]
    settings = StudySettings(
        search,
        **scorer_kwargs,
        fit_on_train=options.fit_on_train,
        state_folder=options.state,
    )
    if options.format == "xlsx":
        results = study_workbooks(spark, options.input, spec, options.output, settings)
    else:
        results = study_table(
            _read_input(spark, options), spec, options.output, settings
        )
    results["ranking.csv"].show(_MAX_DISPLAY_ROWS, truncate=False)
    results["class_report"].show(_MAX_DISPLAY_ROWS, truncate=False)
    results["summary"].show(truncate=False, vertical=True)
    print(f"All results are in {options.output}")
    print(f"This run's edition stays in {CommitLog(spark, options.output).latest()}")


def _run_classify(spark: SparkSession, options: argparse.Namespace) -> None:
    path = f"{CommitLog(spark, options.study).latest()}/classifier"
    pred_df = RecordClassifier.load(spark, path).predict(
        _read_input(spark, options), options.id
    )
    pred_df.write.parquet(options.output)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = options.job(spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)


def _read_input(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.format == "csv":
        return read_csv(spark, options.input, schema=None, line_end=None)
    if options.format == "table":
        return spark.read.table(options.input)
    return spark.read.load(options.input, options.format)


def _resolve_job(name: str):
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"colsieve.plans.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no colsieve.plans.{name}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="colsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    formats = ["parquet", "orc", "json", "csv", "table"]
    column_opts = {"nargs": "+", "default": (), "metavar": "COLUMN"}

    study = subparsers.add_parser(
        "study", help="find the columns that matter in a labelled table"
    )
    study.set_defaults(command=_study)
    study.add_argument("input", help="a file, a folder or a table name")
    study.add_argument("output", help="the folder for the results")
    study.add_argument("--format", choices=[*formats, "xlsx"], default="parquet")
    study.add_argument(
        "--target", required=True, help="the column that holds the class"
    )
    study.add_argument("--id", **column_opts, help="the columns that name a row")
    study.add_argument("--deny", **column_opts, help="columns that give the class away")
    study.add_argument(
        "--categorical", **column_opts, help="number columns that are codes"
    )
    study.add_argument(
        "--scorer",
        choices=["network", "network-per-run", "centroid"],
        default="network",
    )
    study.add_argument(
        "--fit-on-train", action="store_true", help="fit fills on train rows only"
    )
    study.add_argument(
        "--state", help="a folder in which the search saves and finds its progress"
    )
    search_group = study.add_argument_group("search settings")
    type_opts = {int: {"type": int}, bool: {"action": argparse.BooleanOptionalAction}}
    for field in fields(SearchSettings):
        flag = f"--{field.name.replace('_', '-')}"
        opts = type_opts.get(field.type, {"type": float})
        search_group.add_argument(
            flag, **opts, default=field.default, help="default: %(default)s"
        )

    classify = subparsers.add_parser(
        "classify", help="label records with a study's classifier"
    )
    classify.set_defaults(command=_run_classify)
    classify.add_argument("study", help="the output folder of a study")
    classify.add_argument("input", help="a file, a folder or a table name")
    classify.add_argument("output", help="a new folder for the predictions")
    classify.add_argument("--format", choices=formats, default="parquet")
    classify.add_argument(
        "--id", **column_opts, required=True, help="the columns to pass through"
    )

    job = subparsers.add_parser("job", help="run one of the ready-made jobs")
    job.set_defaults(command=_run_job)
    job.add_argument(
        "job", type=_resolve_job, help="module and name, as in trials.best_subsets"
    )
    job.add_argument("tables", help="the folder of the tables")
    job.add_argument(
        "--output", help="a new folder for the result; otherwise it is shown"
    )
    return parser
