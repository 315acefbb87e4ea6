"""Command-line interface: ``python -m tillstream JOB --source FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from tillstream.jobs import JOBS
from tillstream.session import create_session
from tillstream.settings import Settings
from tillstream.sinks.output import Output

_COMMON_PARAMETERS = ("spark", "source", "output", "settings")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If it does not write its own output, save the result as a table named after the job."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    job_name, source, output, settings_file = (
        args.pop(key) for key in ("job", "source", "output", "settings")
    )
    overrides = {
        setting.name: args.pop(setting.name)
        for setting in fields(Settings)
        if setting.name in args
    }
    try:
        settings = Settings.load(settings_file, **overrides)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    parameters = inspect.signature(JOBS[job_name]).parameters
    args |= {
        key: value
        for key, value in {"output": output, "settings": settings}.items()
        if key in parameters
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    spark = create_session(job_name)
    result_df = JOBS[job_name](spark, source, **args)
    if "output" not in parameters:
        Output(spark, output).save(job_name, result_df)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source", required=True, metavar="FOLDER", help="the folder of input tables"
    )
    common_parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where the job keeps its tables and progress",
    )
    common_parser.add_argument(
        "--settings", metavar="FILE", help="a TOML file of settings"
    )
    overrides = common_parser.add_argument_group("settings, which override the file")
    for setting in fields(Settings):
        _add_option(
            overrides.add_argument,
            setting.name,
            setting.default,
            setting.metadata["description"],
        )

    parser = argparse.ArgumentParser(
        prog="tillstream", description="Analytics for retail order feeds."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            usage="%(prog)s --source FOLDER --output FOLDER [options]",
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            _add_option(
                job_parser.add_argument,
                parameter.name,
                parameter.default,
                "an option of this job",
            )
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        value
        for name, value in inspect.signature(job).parameters.items()
        if name not in _COMMON_PARAMETERS
    ]


def _add_option(
    add_argument: Callable[..., argparse.Action],
    name: str,
    default: object,
    description: str,
) -> None:
    """Add an option whose type is inferred from ``default``. It appears in the parsed arguments only if passed."""
    type_kwargs = {"type": type(default)}
    if isinstance(default, tuple):
        type_kwargs = {"type": type(default[0]) if default else str, "nargs": "*"}
    flag = "--" + name.replace("_", "-")
    add_argument(
        flag,
        default=argparse.SUPPRESS,
        help=f"{description} (default: {default!r})",
        **type_kwargs,
    )
