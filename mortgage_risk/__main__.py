"""Run a job from the command line: ``python -m mortgage_risk JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from mortgage_risk import plans, streaming
from mortgage_risk.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]

JOBS: Jobs = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}


def _add_job_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a job parameter, inferring its type from the annotation."""
    annotation = parameter.annotation.replace("Months", "Sequence[date]")
    converters = {"date": date.fromisoformat, "int": int}
    flag = f"--{parameter.name.replace('_', '-')}"
    required = parameter.default is parameter.empty
    if annotation == "bool":
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    parser.add_argument(
        flag,
        type=next(
            (convert for name, convert in converters.items() if name in annotation), str
        ),
        nargs="+" if "Sequence" in annotation else None,
        required=required,
        default=None if required else parameter.default,
        help=None if required or parameter.default is None else "default: %(default)s",
    )


def build_parser(
    jobs: Jobs = JOBS, package: str = "mortgage_risk"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog=f"python -m {package}", description="Run one job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, input_dir_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument(input_dir_param.name, help="the folder to read from")
        subparser.add_argument(
            "--save", help="a new folder to write the result to, as Parquet"
        )
        for parameter in option_params:
            _add_job_argument(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS, package: str = "mortgage_risk"
) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(build_parser(jobs, package).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("mortgage_risk").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
