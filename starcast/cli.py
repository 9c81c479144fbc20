"""Predict users' star ratings of businesses from CSV, JSON Lines or Parquet input."""

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from starcast.models.boosting import HYBRID_BOOSTING, STANDALONE_BOOSTING
from starcast.models.hybrid import DEFAULT_SETTINGS, HybridModel, HybridSettings
from starcast.models.tree_growth import BoostingParams
from starcast.operators.evaluation import accuracy_report, with_ground_truth
from starcast.operators.features import PRESETS
from starcast.operators.item_cf import N_NEIGHBOURS
from starcast.operators.similarity import WeightingStrategy
from starcast.plans import catalog, collaborative, hybrid, trees
from starcast.plans.delivery import deliver
from starcast.plans.inputs import DataFolder, Inputs
from starcast.session import get_or_create_session
from starcast.sources.predictions_csv import read_predictions, require_only_runs
from starcast.sources.schemas import SCHEMAS
from starcast.sources.scratch import scratch_scope

_PATH_ARGUMENTS = {
    "folder": "folder of the input tables",
    "ratings": "CSV of user, business and stars",
    "request_pairs": "CSV of user and business, with or without stars",
    "holdout_ratings": "CSV of user, business and true stars",
    "predictions": "folder of predictions written earlier",
    "model": "folder of the saved model",
    "csv_output": "folder for the predictions; each run commits a numbered subfolder",
}

_BOOSTING_OPTIONS = ["n_trees", "max_depth", "learning_rate", "l1", "trees_per_grid"]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and clean up its intermediate tables."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in catalog.discover_jobs().items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig()
    logging.getLogger("starcast").setLevel(logging.INFO)
    spark = get_or_create_session(f"starcast {args.command}", dict(args.conf))
    if "csv_output" in args:
        require_only_runs(spark, args.csv_output)
    with scratch_scope(spark):
        args.handler(spark, args)


def _run_hybrid(spark: SparkSession, args: Namespace) -> None:
    """Predict with the hybrid model and report accuracy where ground truth is available."""
    params = _build_boosting_params(args)
    settings = _resolve_settings(spark, args)
    _print_report(
        hybrid.hybrid_evaluation_job(
            spark, _build_data_folder(args), args.csv_output, params, settings
        )
    )


def _run_tree_model(spark: SparkSession, args: Namespace) -> None:
    """Predict with boosted trees only and report accuracy."""
    predictions = trees.tree_model_job(
        spark, _build_data_folder(args), args.csv_output, _build_boosting_params(args)
    )
    _print_report(accuracy_report(predictions))


def _run_item_cf(spark: SparkSession, args: Namespace) -> None:
    """Predict with item-based collaborative filtering only."""
    data_folder = _build_data_folder(args)
    weighting = args.weighting or WeightingStrategy.CORATED
    collaborative.item_cf_job(
        spark, data_folder, args.csv_output, weighting, args.k, args.min_support
    )


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the hybrid model."""
    inputs = Inputs(spark, _build_data_folder(args))
    settings = _resolve_settings(spark, args)
    profiles = inputs.profiles(settings.features)
    HybridModel.fit(
        inputs.ratings, profiles, _build_boosting_params(args), settings
    ).save(spark, args.model)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Predict with a saved hybrid model. Requires the profiles but not the ratings."""
    inputs = Inputs(spark, _build_data_folder(args))
    model = HybridModel.load(spark, args.model, only_for=inputs.requests)
    profiles = inputs.profiles(model.settings.features)
    deliver(model.predict(inputs.requests, profiles), args.csv_output)


def _run_evaluate(spark: SparkSession, args: Namespace) -> None:
    """Report the accuracy of saved predictions."""
    predictions = read_predictions(spark, args.predictions)
    _print_report(
        accuracy_report(
            with_ground_truth(
                predictions, Inputs(spark, _build_data_folder(args)).truth
            )
        )
    )


def _run_job(spark: SparkSession, args: Namespace) -> None:
    """Run a job by name and show its result or write it to Parquet."""
    job = catalog.discover_jobs()[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} writes nothing of its own; use --result to keep its rows"
        )
    result = (
        job(spark, _build_data_folder(args), output=args.output)
        if args.output
        else job(spark, _build_data_folder(args))
    )
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(50, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    key_value_kwargs = {"action": "append", "default": [], "type": _parse_key_value}

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_ARGUMENTS[path_arg])
        subparser.add_argument(
            "--table",
            metavar="NAME=PATH",
            help="a table kept elsewhere",
            **key_value_kwargs,
        )
        subparser.add_argument(
            "--field",
            metavar="TABLE.FIELD=NAME",
            help="a field's name in the files",
            **key_value_kwargs,
        )
        subparser.add_argument(
            "--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_kwargs
        )
        return subparser

    hybrid_parser = add_command(
        "hybrid", _run_hybrid, "folder", "request_pairs", "csv_output"
    )
    _add_boosting_options(hybrid_parser, HYBRID_BOOSTING)
    _add_hybrid_options(hybrid_parser)

    tree_parser = add_command(
        "tree-model", _run_tree_model, "folder", "request_pairs", "csv_output"
    )
    _add_boosting_options(tree_parser, STANDALONE_BOOSTING)

    cf_parser = add_command(
        "item-cf", _run_item_cf, "ratings", "request_pairs", "csv_output"
    )
    _add_weighting_option(cf_parser)
    cf_parser.add_argument(
        "-k", type=int, default=N_NEIGHBOURS, help="number of neighbours"
    )
    cf_parser.add_argument(
        "--min-support", type=int, help="fewest common raters of two businesses"
    )

    train_parser = add_command("train", _run_train, "folder", "model")
    _add_boosting_options(train_parser, HYBRID_BOOSTING)
    _add_hybrid_options(train_parser)

    add_command("score", _score, "model", "folder", "request_pairs", "csv_output")
    add_command("evaluate", _run_evaluate, "predictions", "holdout_ratings")

    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "job",
        choices=catalog.discover_jobs(),
        metavar="job",
        help="see the command jobs",
    )
    run_parser.add_argument("folder", help=_PATH_ARGUMENTS["folder"])
    run_parser.add_argument(
        "--output", help="where the job keeps the files or tables that it writes"
    )
    run_parser.add_argument(
        "--result", help="a new folder for the returned rows, as Parquet"
    )

    subparsers.add_parser("jobs", help="List the jobs that the command run knows.")
    return parser


def _add_boosting_options(
    parser: argparse.ArgumentParser, defaults: BoostingParams
) -> None:
    for name in _BOOSTING_OPTIONS:
        default = getattr(defaults, name)
        flag = "--" + name.replace("_", "-")
        parser.add_argument(
            flag, type=type(default), default=default, help=f"default {default}"
        )
    parser.add_argument(
        "--exact", action="store_true", help="try every split, tree after tree"
    )


def _add_weighting_option(parser: argparse.ArgumentParser) -> None:
    names = ", ".join(weighting.value for weighting in WeightingStrategy)
    parser.add_argument(
        "--weighting", type=WeightingStrategy, help=f"{names}; default the first"
    )


def _add_hybrid_options(parser: argparse.ArgumentParser) -> None:
    _add_weighting_option(parser)
    parser.add_argument(
        "--preset", choices=PRESETS, help="the feature set; default final"
    )
    parser.add_argument(
        "--cf-weight", type=float, help="the collaborative share; default 0.1"
    )
    parser.add_argument(
        "--settings", help="stored settings that replace these three defaults"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_data_folder(args: Namespace) -> DataFolder:
    """Resolve a command's input tables. Ground truth is read from the request file by default."""
    path_overrides = {
        name: path for name, path in vars(args).items() if name in SCHEMAS
    }
    if "request_pairs" in path_overrides:
        path_overrides["holdout_ratings"] = path_overrides["request_pairs"]
    field_mappings: dict[str, dict[str, str]] = {}
    for qualified_field, source_name in args.field:
        table, _, field = qualified_field.partition(".")
        field_mappings.setdefault(table, {})[field] = source_name
    return DataFolder(
        getattr(args, "folder", "."), path_overrides | dict(args.table), field_mappings
    )


def _build_boosting_params(args: Namespace) -> BoostingParams:
    options = {name: getattr(args, name) for name in _BOOSTING_OPTIONS}
    return BoostingParams(**options, overlap=not (args.exact or args.trees_per_grid))


def _resolve_settings(spark: SparkSession, args: Namespace) -> HybridSettings:
    defaults = (
        HybridSettings.load(spark, args.settings) if args.settings else DEFAULT_SETTINGS
    )
    overrides = {
        field.name: getattr(args, field.name) for field in fields(HybridSettings)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _print_report(report: DataFrame) -> None:
    print(json.dumps(report.first().asDict()))
