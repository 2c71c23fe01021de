"""Run one training-data job on a directory of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from tallyfit.llm import jobs
from tallyfit.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tallyfit.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        parameters = inspect.signature(job).parameters
        if job.__module__ != jobs.__name__ or "data_dir" not in parameters:
            continue
        command = commands.add_parser(name, help=inspect.getdoc(job))
        command.set_defaults(job=job)
        command.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the tables"
        )
        command.add_argument(
            "--output", help="new folder for the result; else rows are printed"
        )
        if "folder" in parameters:
            command.add_argument(
                "--folder", help="new folder in which to keep the job's files"
            )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
