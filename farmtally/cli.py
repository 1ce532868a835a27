"""Command-line interface: ``python -m farmtally JOB ...``. Arguments are derived from each job's signature."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from farmtally.jobs import get_all_jobs
from farmtally.session import build_session
from farmtally.sources.csv_tables import DIALECT

_FORMATS = {"parquet": {}, "csv": DIALECT, "json": {"ignoreNullFields": False}}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    jobs = jobs or get_all_jobs()
    arguments = vars(_build_parser(jobs).parse_args(argv))
    name, save_to, save_as, show = (
        arguments.pop(key) for key in ("job", "save_to", "save_as", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("farmtally").setLevel(logging.INFO)
    result = jobs[name](build_session(f"farmtally {name}"), **arguments)
    if save_to:
        result.write.format(save_as).options(**_FORMATS[save_as]).save(save_to)
    else:
        result.show(show, truncate=100)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farmtally", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save-to", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--save-as",
            choices=_FORMATS,
            default="parquet",
            help="default: %(default)s",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print otherwise",
        )
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        param_type = parameter.annotation
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if param_type is bool:
            arg_options = {"action": argparse.BooleanOptionalAction}
        elif param_type in (str, int, float):
            arg_options = {"type": param_type}
        elif typing.get_origin(param_type) is Sequence:
            arg_options = {"type": typing.get_args(param_type)[0], "nargs": "*"}
        else:
            raise TypeError(
                f"The command line can't supply {parameter.name} of {job.__name__}"
            )
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **arg_options)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **arg_options,
            )
