"""The ``millwatch`` CLI: train or import models, run the streaming application, or run a built-in job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from millwatch.model import ModelError
from millwatch.operators.parsing import InputError
from millwatch.plans.catalog import JOBS, Job
from millwatch.settings import SettingsError, StreamSettings, TrainingSettings
from millwatch.sources.mllib_models import read_mllib_models
from millwatch.sources.registry import Registry
from millwatch.sources.tables import PlantData
from millwatch.streaming.application import Application
from millwatch.trainer import train_from_folder


def main(argv: Sequence[str] | None = None) -> None:
    _execute_command(_build_parser().parse_args(argv))


def run_job_cli(
    jobs: Mapping[str, Job], prog: str, argv: Sequence[str] | None = None
) -> None:
    """Run a CLI equivalent to ``millwatch run`` for a custom set of ``jobs``."""
    parser = argparse.ArgumentParser(prog=prog)
    _add_job_subcommands(parser, jobs)
    _execute_command(parser.parse_args(argv))


def _execute_command(options: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millwatch").setLevel(logging.INFO)
    try:
        options.command(options)
    except (InputError, ModelError, SettingsError) as error:
        raise SystemExit(f"millwatch: {error}") from error


def _train(options: argparse.Namespace) -> None:
    settings = TrainingSettings.from_file(options.settings)
    train_from_folder(
        _get_spark_session("training"), options.input_dir, settings, options.by_line
    ).show(truncate=False)


def _import_models(options: argparse.Namespace) -> None:
    spark = _get_spark_session("import")
    for model in read_mllib_models(spark, options.models_dir, options.thresholds_dir):
        Registry(spark, options.registry_dir).publish(model)


def _run_streaming(options: argparse.Namespace) -> None:
    settings = StreamSettings.from_file(options.settings)
    Application(
        _get_spark_session("streaming"),
        settings.until_caught_up() if options.once else settings,
    ).run()


def _run_job(options: argparse.Namespace) -> None:
    job = options.jobs[options.job]
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    data = PlantData(options.data_dir, options.models_from, options.history_from)
    result_df = job(_get_spark_session(options.job), data, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=80)


def _get_spark_session(app_name_suffix: str) -> SparkSession:
    """Get or create a session, leaving the master and all tuning options to ``spark-submit``."""
    return SparkSession.builder.appName(f"millwatch {app_name_suffix}").getOrCreate()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millwatch", description="Anomaly detection for machine telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    train_parser = subparsers.add_parser(
        "train", help="train a model on a folder of JSON files and publish it"
    )
    train_parser.add_argument("settings", help="TOML file with a [training] table")
    train_parser.add_argument("input_dir", help="folder of JSON files")
    train_parser.add_argument(
        "--by-line",
        action="store_true",
        help="read one document per line, not one per file",
    )
    train_parser.set_defaults(command=_train)

    import_parser = subparsers.add_parser(
        "import", help="publish k-means models that were saved by MLlib"
    )
    import_parser.add_argument(
        "models_dir", help="folder with one saved KMeansModel per model name"
    )
    import_parser.add_argument(
        "thresholds_dir",
        help="folder with one table of cluster and threshold per model name",
    )
    import_parser.add_argument("registry_dir", help="registry to publish them in")
    import_parser.set_defaults(command=_import_models)

    stream_parser = subparsers.add_parser(
        "stream", help="land and score the topics until stopped"
    )
    stream_parser.add_argument("settings", help="TOML file with a [streaming] table")
    stream_parser.add_argument(
        "--once",
        action="store_true",
        help="work off the messages that are there, then stop",
    )
    stream_parser.set_defaults(command=_run_streaming)

    _add_job_subcommands(
        subparsers.add_parser("run", help="run a ready-made job on a data folder"), JOBS
    )
    return parser


def _add_job_subcommands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Job]
) -> None:
    parser.set_defaults(command=_run_job, jobs=jobs)
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add the common arguments and one option per keyword-only parameter of ``job``, typed from its default."""
    parser.add_argument("data_dir", help="folder with the Parquet tables")
    parser.add_argument(
        "--models-from",
        metavar="REGISTRY",
        help="prefer the models published in this registry",
    )
    parser.add_argument(
        "--history-from",
        metavar="TABLE",
        help="read the landed PLC readings from this table",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder, not to the console",
    )
    for parameter in _get_job_parameters(job):
        default = parameter.default
        if isinstance(default, bool):
            option_kwargs = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, tuple):
            option_kwargs = {"type": float, "nargs": "+"}
        elif isinstance(default, datetime):
            option_kwargs = {"type": datetime.fromisoformat}
        elif default is None:
            option_kwargs = {
                "type": int if parameter.annotation == "int | None" else str
            }
        else:
            option_kwargs = {"type": type(default)}
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **option_kwargs
        )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
