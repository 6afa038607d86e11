"""Run one job from the command line. Job parameters after ``spark`` and ``data_dir`` become CLI options."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from cityreach.catalog import Job, get_all_jobs
from cityreach.session import session_builder
from cityreach.sources.inputs import SourceError

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    """Run the job named in ``argv`` and return the exit status: 0 on success, 1 if an input cannot be read."""
    jobs = jobs or get_all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cityreach").setLevel(logging.INFO)
    try:
        result = job(session_builder().getOrCreate(), **options)
    except SourceError as error:
        log.error("%s", error)
        return 1
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=False)
    return 0


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cityreach", description="Urban accessibility analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--result-dir",
            help="new folder for the returned rows, which are otherwise previewed",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    value_type = parameter.annotation if parameter.annotation in (int, float) else str
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=value_type, required=True)
    else:
        parser.add_argument(
            flag,
            type=value_type,
            default=parameter.default,
            help="default: %(default)s",
        )
