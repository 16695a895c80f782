"""The command line: one command per job, with one option per keyword parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from earlytally.catalog import TOPICS, Job
from earlytally.plans.elections import NoElectionError
from earlytally.reports.reconcile import ReconciliationError
from earlytally.session import build_session
from earlytally.sources.conform import SchemaError

_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


class Program(NamedTuple):
    """A command, with the jobs that it offers under each topic."""

    name: str
    description: str
    topics: Mapping[str, Sequence[Job]]

    def jobs(self) -> dict[str, Job]:
        """All its jobs by name."""
        return {job.__name__: job for jobs in self.topics.values() for job in jobs}


RETURNS = Program(
    "earlytally", "Early and mail voting returns on Apache Spark.", TOPICS
)


def main(argv: Sequence[str] | None = None, program: Program = RETURNS) -> None:
    """Runs the job that the arguments name. Faults in the inputs end it with a one-line message."""
    arguments = vars(build_parser(datetime.now(), program).parse_args(argv))
    name = arguments.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("earlytally").setLevel(logging.INFO)
    try:
        run_job(
            build_session(f"{program.name} {name}"), program.jobs()[name], **arguments
        )
    except (NoElectionError, ReconciliationError, SchemaError) as error:
        raise SystemExit(f"{name}: {error}") from error


def run_job(
    spark: SparkSession,
    job: Job,
    location: str,
    save: str | None,
    save_format: str,
    show: int,
    **options: Any,
) -> None:
    """Runs one job, and saves its result or prints the first rows."""
    result = job(spark, location, **options)
    if save is None:
        result.show(show)
    else:
        result.write.options(header=True, ignoreNullFields=False).save(
            save, format=save_format
        )


def build_parser(now: datetime, program: Program = RETURNS) -> argparse.ArgumentParser:
    """The parser for all jobs. `now` is the default of every option that stands for the clock."""
    parser = argparse.ArgumentParser(
        prog=program.name,
        description=program.description,
        epilog=_format_job_list(program),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in program.jobs().items():
        command = commands.add_parser(
            name,
            description=inspect.getdoc(job),
            formatter_class=parser.formatter_class,
        )
        _add_arguments(command, job, {"now": now, "today": now.date()})
    return parser


def _add_arguments(
    command: argparse.ArgumentParser, job: Job, clock: dict[str, date]
) -> None:
    _, location, *options = inspect.signature(job).parameters.values()
    command.add_argument("location", metavar=location.name.upper())
    for option in options:
        shown = "the clock" if option.name in clock else str(option.default)
        command.add_argument(
            f"--{option.name.replace('_', '-')}",
            default=clock.get(option.name, argparse.SUPPRESS),
            help=(
                None
                if option.default is None
                else f"default: {shown}".replace("%", "%%")
            ),
            **_argparse_kwargs(option.annotation),
        )
    command.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    command.add_argument(
        "--save-format", choices=("parquet", "json", "csv"), default="parquet"
    )
    command.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """How argparse reads an option of this type. A sequence is given by repeating the option."""
    origin = typing.get_origin(annotation)
    parts = typing.get_args(annotation)
    if origin is UnionType:
        return _argparse_kwargs(next(part for part in parts if part is not NoneType))
    if origin is Sequence:
        return {"action": "append", **_argparse_kwargs(parts[0])}
    if origin is tuple:
        return {"nargs": len(parts), **_argparse_kwargs(parts[0])}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": _PARSERS[annotation]}


def _format_job_list(program: Program) -> str:
    def entry(job: Job) -> str:
        return f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}"

    sections = (
        [f"{topic}:", *map(entry, jobs)] for topic, jobs in program.topics.items()
    )
    return "\n\n".join("\n".join(lines) for lines in sections)
