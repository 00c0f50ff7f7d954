"""Command-line interface: ``python -m kerbside --help``."""

from __future__ import annotations

import argparse
import datetime
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside import plans, streaming
from kerbside.models.boosting import Boosting
from kerbside.plans.duration_job import JobSettings, run_duration_job
from kerbside.plans.retraining import TEST_START, retrain
from kerbside.plans.training import score_with_model_at
from kerbside.session import build_session
from kerbside.sources.outputs import MODES, ModelRegistry, SavedModel
from kerbside.streaming.landing import ingest_new_files


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that map ``(spark, data_dir)`` to a DataFrame, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
        if not module_info.name.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_table_job(function)
    }


def _is_table_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    returns_dataframe = signature.return_annotation == "DataFrame"
    return (
        required == ["spark", "data_dir"]
        and returns_dataframe
        and function.__name__[0] != "_"
    )


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kerbside")
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    defaults = JobSettings()
    train_parser = add_command("train", _train)
    train_parser.add_argument(
        "root", help="the folder that holds data/<mode> and receives output/"
    )
    train_parser.add_argument("--mode", choices=MODES, default="dev")
    train_parser.add_argument("--sample", type=float, default=defaults.sample_fraction)
    train_parser.add_argument("--seed", type=int, default=defaults.seed)
    train_parser.add_argument("--neighbours", type=int, default=defaults.neighbours)
    train_parser.add_argument("--trees", type=int, default=defaults.boosting.rounds)
    train_parser.add_argument("--ties", choices=("id", "rank"), default=defaults.ties)
    train_parser.add_argument(
        "--drop-gaps", action="store_true", help="drop trips with an empty slot"
    )

    score_parser = add_command("score", _score)
    score_parser.add_argument("model", help="the path of a saved model")
    score_parser.add_argument(
        "data_dir", help="the folder with trips.parquet and accidents.parquet"
    )
    score_parser.add_argument("predictions_dir")
    score_parser.add_argument(
        "--since", type=datetime.date.fromisoformat, default=datetime.date.min
    )

    ingest_parser = add_command("land", _land)
    for name in ("trip_folder", "accident_folder", "store_dir"):
        ingest_parser.add_argument(name)

    retrain_parser = add_command("retrain", _retrain)
    for name in ("data_dir", "trip_folder", "accident_folder", "store_dir"):
        retrain_parser.add_argument(name)
    retrain_parser.add_argument(
        "--test-start", type=datetime.date.fromisoformat, default=TEST_START
    )
    retrain_parser.add_argument(
        "--current", help="a saved model to start from if the store has none in use"
    )

    job_parser = add_command("job", _job)
    job_parser.add_argument(
        "name",
        choices=discover_table_jobs(),
        metavar="name",
        help="see the command 'jobs'",
    )
    job_parser.add_argument("data_dir", help="the folder with the input tables")
    job_parser.add_argument(
        "--result", help="write the result here as Parquet instead of showing it"
    )
    job_parser.add_argument(
        "--output-dir", help="where a job that stores tables or models keeps them"
    )
    job_parser.add_argument(
        "--features-path", help="a stored feature table, for the jobs that fit models"
    )

    add_command("jobs", _jobs)
    return parser


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master)


def _train(options: argparse.Namespace) -> None:
    """Train, evaluate and save the duration model from folders of CSV files."""
    settings = JobSettings(
        sample_fraction=options.sample,
        seed=options.seed,
        neighbours=options.neighbours,
        ties=options.ties,
        drop_gaps=options.drop_gaps,
        boosting=Boosting(rounds=options.trees, seed=options.seed),
    )
    run_duration_job(_create_session(options), options.root, options.mode, settings)


def _score(options: argparse.Namespace) -> None:
    """Predict trip durations with a saved model."""
    score_with_model_at(
        _create_session(options),
        options.data_dir,
        options.model,
        options.predictions_dir,
        options.since,
    )


def _land(options: argparse.Namespace) -> None:
    """Incrementally ingest new CSV files."""
    ingest_new_files(
        _create_session(options),
        options.trip_folder,
        options.accident_folder,
        options.store_dir,
    )


def _retrain(options: argparse.Namespace) -> None:
    """Add new CSV files to the history, retrain, and promote the better model."""
    spark = _create_session(options)
    registry = ModelRegistry(spark, f"{options.store_dir}/models")
    if options.current and not registry.in_use():
        registry.put_in_use(SavedModel(options.current))
    folders = options.trip_folder, options.accident_folder, options.store_dir
    retrain(spark, options.data_dir, *folders, options.test_start)


def _job(options: argparse.Namespace) -> None:
    """Run one job on the input tables."""
    job = discover_table_jobs()[options.name]
    paths = {name: vars(options)[name] for name in ("output_dir", "features_path")}
    job_kwargs = {name: path for name, path in paths.items() if path}
    if unsupported := sorted(
        job_kwargs.keys() - inspect.signature(job).parameters.keys()
    ):
        raise SystemExit(f"{options.name} takes no {' and no '.join(unsupported)}")
    result = job(_create_session(options), options.data_dir, **job_kwargs)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=False)


def _jobs(options: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in sorted(discover_table_jobs().items()):
        print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")
