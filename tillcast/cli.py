"""Command-line interface for running jobs: ``python -m tillcast JOB --data DIR [--output DIR] [job options]``."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from tillcast.models.settings import (
    BoostingSettings,
    InvalidSettings,
    StoppingRule,
    TreeLimits,
    parse_settings,
)
from tillcast.plans import (
    accuracy,
    area_models,
    charts,
    features,
    ingest,
    maintenance,
    profiles,
    series,
    significance,
    stages,
    state_models,
    store_models,
)
from tillcast.session import build_session
from tillcast.streaming import jobs as streams
from tillcast.workspace import save_table

logger = logging.getLogger(__name__)

JOB_MODULES = (
    ingest,
    stages,
    features,
    profiles,
    significance,
    charts,
    series,
    accuracy,
    area_models,
    state_models,
    store_models,
    maintenance,
    streams,
)


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name. Every public function defined in a job module is a job."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _settings_file(path: str) -> BoostingSettings:
    try:
        return parse_settings(Path(path).read_text(encoding="utf-8"))
    except (OSError, InvalidSettings) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


# Job parameters of these types are exposed as CLI options.
_OPTION_KWARGS_BY_TYPE = {
    int: {"type": int, "help": "default: %(default)s"},
    float: {"type": float, "help": "default: %(default)s"},
    str | None: {},
    Sequence[str]: {"nargs": "+", "metavar": "NAME", "help": "default: %(default)s"},
    BoostingSettings: {
        "type": _settings_file,
        "metavar": "JSON_FILE",
        "help": "default: %(default)s",
    },
    BoostingSettings | None: {"type": _settings_file, "metavar": "JSON_FILE"},
}

# Job parameters of these types are expanded into one CLI option per field.
_OPTION_GROUPS = (StoppingRule, TreeLimits)


def _get_option_specs(parameter: inspect.Parameter) -> list[tuple[str, type, object]]:
    """Return the name, type and default of each CLI option derived from a job parameter."""
    if parameter.annotation in _OPTION_GROUPS:
        return [
            (name, type(value), value)
            for name, value in parameter.default._asdict().items()
        ]
    if (
        parameter.annotation in _OPTION_KWARGS_BY_TYPE
        and parameter.name != "output_dir"
    ):
        return [(parameter.name, parameter.annotation, parameter.default)]
    return []


def _get_job_arguments(options: argparse.Namespace) -> dict[str, object]:
    """Build the selected job's keyword arguments from the parsed CLI options."""
    option_values, job_kwargs = vars(options), {}
    for name, parameter in inspect.signature(options.job).parameters.items():
        if parameter.annotation in _OPTION_GROUPS:
            job_kwargs[name] = parameter.annotation(
                *(option_values[field] for field in parameter.annotation._fields)
            )
        elif name in option_values:
            job_kwargs[name] = option_values[name]
    return job_kwargs


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--output",
            dest="output_dir",
            help="folder for the job's files and its result",
        )
        for parameter in inspect.signature(job).parameters.values():
            for option, option_type, default in _get_option_specs(parameter):
                job_parser.add_argument(
                    "--" + option.replace("_", "-"),
                    default=default,
                    **_OPTION_KWARGS_BY_TYPE[option_type],
                )
        job_parser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job and show its first rows. With ``--output DIR``, also save the full result to ``DIR/result``."""
    options = _build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    spark = build_session()
    start_time = time.monotonic()
    result_df = options.job(spark, **_get_job_arguments(options))
    if options.output_dir:
        result_df = save_table(result_df, f"{options.output_dir}/result")
    result_df.show()
    logger.info("%s took %.1f s.", options.job.__name__, time.monotonic() - start_time)
