"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from chartloom.jobs import JOBS
from chartloom.service import SETTING_PREFIX, ServiceConfig
from chartloom.session import build_session
from chartloom.sources.landing import MissingInputError

log = logging.getLogger("chartloom")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_argument_options(annotation: type) -> dict:
    """Return the `add_argument` options for parsing a parameter with this type annotation."""
    arg_type = (get_args(annotation) or (annotation,))[0]
    if get_origin(arg_type) is list:
        return {"nargs": "+"}
    return {
        "type": {date: date.fromisoformat, datetime: _parse_timestamp}.get(
            arg_type, arg_type
        )
    }


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = argparse.ArgumentParser(prog="chartloom", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0].replace("%", "%%"),
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                **_get_argument_options(parameter.annotation),
                default=parameter.default,
                required=required,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
            )
        subparser.add_argument(
            "--save", metavar="NEW_DIR", help="write the result there as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
        service_group = subparser.add_argument_group("the service's spelling")
        for setting, default in asdict(ServiceConfig()).items():
            escaped = default.replace("%", "%%")
            service_group.add_argument(
                "--" + setting.replace("_", "-"), help=f"default: {escaped}"
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("save")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"chartloom {job_name}")
    for setting in asdict(ServiceConfig()):
        if (value := options.pop(setting)) is not None:
            spark.conf.set(SETTING_PREFIX + setting, value)
    try:
        result_df = jobs[job_name](spark, **options)
    except MissingInputError as error:
        log.error("%s", error)
        return 1
    if output_dir:
        result_df.write.parquet(output_dir)
        result_df = spark.read.parquet(output_dir)
    if show_rows > 0:
        result_df.show(show_rows)
    return 0
