"""Command line: train a model, score new telemetry, or run a ready-made query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlife.models.forest_training import ForestSettings
from fleetlife.operators.features import ROLL_WINDOW, SLOPE_WINDOW, WindowSizes
from fleetlife.plans.scoring import run_scoring, run_scoring_with_truth
from fleetlife.plans.training_job import run_training
from fleetlife.queries import evaluation, features, modelling, quality, scoring, streams
from fleetlife.session import local_session
from fleetlife.sources.data_files import Input, source_of


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that `arguments`, by default those of the process, name."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fleetlife").setLevel(logging.INFO)
    options.run(options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetlife", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="use settings that suit one machine"
    )
    commands = parser.add_subparsers(required=True)

    train = commands.add_parser(
        "train", help="fit a model on train files and write its report"
    )
    train.add_argument(
        "--input",
        required=True,
        nargs="+",
        help="files, or a folder of train_<source>.txt",
    )
    train.add_argument(
        "--model", required=True, help="folder in which the model becomes current"
    )
    train.add_argument(
        "--report",
        required=True,
        help="folder for the report; finished tables are kept",
    )
    train.add_argument("--trees", type=int, default=ForestSettings.trees)
    train.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
    train.add_argument(
        "--min-leaf-rows", type=int, default=ForestSettings.min_leaf_rows
    )
    train.add_argument(
        "--roll-window",
        type=int,
        default=ROLL_WINDOW,
        help="rows of the rolling statistics",
    )
    train.add_argument(
        "--slope-window", type=int, default=SLOPE_WINDOW, help="rows that a slope spans"
    )
    train.set_defaults(run=_train)

    score = commands.add_parser("score", help="predict remaining life for test files")
    score.add_argument(
        "--input",
        required=True,
        nargs="+",
        help="files, or a folder of test_<source>.txt",
    )
    score.add_argument("--model", required=True, help="folder with a saved model")
    score.add_argument("--output", required=True, help="folder for the results")
    score.add_argument(
        "--with-truth",
        nargs="*",
        help="evaluate against these files, or the input folder's RUL_<source>.txt",
    )
    score.set_defaults(run=_score)

    query = commands.add_parser(
        "query", help="run a query over a folder of fleet tables"
    )
    query.add_argument(
        "name", choices=_queries(), metavar="name", help="see the command `list`"
    )
    query.add_argument("--data", required=True, help="folder with the Parquet tables")
    query.add_argument(
        "--output", help="folder for the models, reports or checkpoints that it writes"
    )
    query.add_argument(
        "--result", help="new folder for its rows, which are otherwise only shown"
    )
    query.set_defaults(run=_query)

    commands.add_parser("list", help="describe the queries").set_defaults(run=_list)
    return parser


def _train(options: argparse.Namespace) -> None:
    settings = ForestSettings(options.trees, options.max_depth, options.min_leaf_rows)
    sizes = WindowSizes(options.roll_window, options.slope_window)
    files = _input(options.input)
    overview = run_training(
        _session(options), files, options.model, options.report, settings, sizes
    )
    overview.show(vertical=True, truncate=False)


def _score(options: argparse.Namespace) -> None:
    arguments = (
        _session(options),
        _input(options.input),
        options.model,
        options.output,
    )
    if options.with_truth is None:
        run_scoring(*arguments)
    else:
        run_scoring_with_truth(
            *arguments, _input(options.with_truth) if options.with_truth else None
        )


def _input(paths: list[str]) -> Input:
    files = {source_of(path): path for path in paths}
    if len(files) < len(paths):
        raise SystemExit(
            "Files are told apart by their names, and two of these have the same."
        )
    return paths[0] if len(paths) == 1 else files


def _query(options: argparse.Namespace) -> None:
    query = _queries()[options.name]
    saves = "output_dir" in inspect.signature(query).parameters
    if options.output and not saves:
        raise SystemExit(
            f"{options.name} writes nothing itself; use --result to keep its rows."
        )
    if saves and not options.output:
        raise SystemExit(
            f"{options.name} saves what it makes; name a folder for that with --output."
        )
    extra = {"output_dir": options.output} if options.output else {}
    rows = query(_session(options), options.data, **extra)
    if options.result:
        rows.write.parquet(options.result)
    else:
        rows.show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:28}{inspect.getdoc(query)}" for name, query in _queries().items()
        )
    )


def _queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in (quality, features, modelling, scoring, evaluation, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def _session(options: argparse.Namespace) -> SparkSession:
    return (
        local_session()
        if options.local
        else SparkSession.builder.appName("fleetlife").getOrCreate()
    )
