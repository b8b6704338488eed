"""Command-line interface. See ``python -m gangway --help``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from gangway import plans, streaming
from gangway.learning.families import MODEL_FAMILIES
from gangway.learning.tuning import SearchPlan
from gangway.plans.imputation import Imputation
from gangway.plans.prediction import (
    ListFormat,
    predict_from_raw_lists,
    score_list,
    train_ensemble,
    train_model,
)
from gangway.plans.voting import write_predictions
from gangway.session import get_or_create_session
from gangway.sources.passenger_lists import FORMATS
from gangway.sources.workspace import Workspace


def _is_job(candidate: object) -> bool:
    if not inspect.isfunction(candidate) or candidate.__name__.startswith("_"):
        return False
    parameters = inspect.signature(candidate).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"]


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public ``plans`` and ``streaming`` functions requiring only ``spark`` and ``data_dir``."""
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
        if job.__module__ == module.__name__
    }


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(find_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    spark = get_or_create_session(options.job)
    job = find_jobs()[options.job]
    job_kwargs = dict(options.arguments)
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = options.output
    table = Workspace.open(spark, options.output).result(f"results/{options.job}")
    table.replace(job(spark, options.data, **job_kwargs))
    print(table.latest())


def _preprocessing_options(
    options: argparse.Namespace,
) -> dict[str, ListFormat | Imputation]:
    return {
        "lists": ListFormat(options.format, options.family_width),
        "imputation": Imputation(options.neighbours, options.impute),
    }


def _submission_path(options: argparse.Namespace) -> str:
    return options.submission or f"{options.output.rstrip('/')}/submission"


def _predict(options: argparse.Namespace) -> None:
    predict_from_raw_lists(
        get_or_create_session("predict"),
        options.train,
        options.test,
        options.output,
        SearchPlan(options.trials, options.folds, options.seed, options.max_trees),
        single_file=options.single_file,
        submission_path=_submission_path(options),
        **_preprocessing_options(options),
    )
    print(_submission_path(options))


def _train(options: argparse.Namespace) -> None:
    train = (
        partial(train_model, model_name=options.model)
        if options.model
        else train_ensemble
    )
    spark = get_or_create_session("train")
    preprocessing = _preprocessing_options(options)
    print(
        train(
            spark,
            options.train,
            options.output,
            settings=options.settings,
            **preprocessing,
        )
    )


def _score(options: argparse.Namespace) -> None:
    spark = get_or_create_session("score")
    predictions = score_list(
        spark, options.test, options.model, options.output, options.format
    )
    write_predictions(predictions, _submission_path(options), options.single_file)
    print(_submission_path(options))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gangway", description="Passenger lists to predictions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(action=handler)
        return command_parser

    predict = add_command(
        "predict", _predict, "fill, tune, blend and write a prediction file"
    )
    train = add_command(
        "train", _train, "fit one classifier, or the five-model vote, and save it"
    )
    score = add_command(
        "score", _score, "predict a list with a saved classifier or ensemble"
    )
    run = add_command("run", _run, "run one job on a data folder and store its result")
    add_command("jobs", _list_jobs, "list the jobs")

    for subparser in (predict, train):
        subparser.add_argument("--train", required=True, help="the labelled list")
        subparser.add_argument(
            "--family-width", type=int, default=ListFormat.family_width
        )
        subparser.add_argument("--neighbours", type=int, default=Imputation.neighbours)
        subparser.add_argument(
            "--impute", nargs="+", default=Imputation.columns, metavar="MEASURE"
        )
    for subparser in (predict, score):
        subparser.add_argument("--test", required=True, help="the list to predict")
        subparser.add_argument(
            "--single-file", action="store_true", help="write one CSV file"
        )
        subparser.add_argument(
            "--submission", help="where the CSV goes; default: OUTPUT/submission"
        )
    for subparser in (predict, train, score):
        subparser.add_argument(
            "--format", choices=FORMATS, help="default: by the path's ending"
        )
    for subparser in (predict, train, score, run):
        subparser.add_argument(
            "--output", required=True, help="give the same folder again to resume"
        )

    predict.add_argument(
        "--trials", type=int, default=SearchPlan.trials, help="per model"
    )
    predict.add_argument("--folds", type=int, default=SearchPlan.folds)
    predict.add_argument("--seed", type=int, default=SearchPlan.seed)
    predict.add_argument("--max-trees", type=int, help="limit the trees of every fit")
    train.add_argument(
        "--model", choices=list(MODEL_FAMILIES), help="default: the vote of all"
    )
    train.add_argument(
        "--settings", type=json.loads, help='JSON, such as {"trees": 200}'
    )
    score.add_argument("--model", required=True, help="the folder of a saved model")
    run.add_argument("job", choices=sorted(find_jobs()), metavar="job")
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument(
        "--arguments", type=json.loads, default={}, help="further ones, as JSON"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gangway").setLevel(logging.INFO)
    options.action(options)
