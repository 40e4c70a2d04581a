"""Run a job from the command line: ``python -m skyledger JOB SOURCE [--output FOLDER] [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from skyledger.catalog import discover_jobs
from skyledger.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Flight and ground operations as Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job).replace("``", "")
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        arg_type = parameter.annotation if parameter.annotation in (int, float) else str
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, type=arg_type)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    subparser.set_defaults(job=job)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    result = job(build_session(), **options)
    if result is not None and output_dir:
        result.write.parquet(output_dir)
    elif result is not None:
        result.show(truncate=60)
