"""Command-line interface to list jobs, run a single job, or run the full study on CSV files."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallyfit.plans.catalog import discover_jobs
from tallyfit.plans.study import run_study
from tallyfit.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyfit").setLevel(logging.INFO)
    options.command(options)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    if options.folder and "folder" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} keeps nothing between runs, so it takes no --folder"
        )
    job_kwargs = {"folder": options.folder} if options.folder else {}
    result = job(build_session(), options.data, **job_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _run_study(options: argparse.Namespace) -> None:
    results = run_study(
        build_session(), options.csv, options.folder, header=options.header
    )
    if not results.read("training_summary").first().n_usable:
        raise SystemExit(f"No row was usable; see {results.latest()}/set_aside")
    results.read("comparison").orderBy("model").show(truncate=False)
    print(f"All tables are in {results.latest()}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfit", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="name and describe every job").set_defaults(
        command=_list_jobs
    )

    run = commands.add_parser("run", help="run one job on a folder of Parquet tables")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="folder that holds the input tables")
    run.add_argument(
        "--output", help="new folder for the result; without it, print the first rows"
    )
    run.add_argument(
        "--folder", help="where the job keeps its tables, models or stream progress"
    )

    study = commands.add_parser(
        "study", help="run the whole income study on census CSV files"
    )
    study.set_defaults(command=_run_study)
    study.add_argument("--csv", required=True, help="a CSV file or a folder of them")
    study.add_argument(
        "--folder", required=True, help="where to publish the result tables"
    )
    study.add_argument(
        "--header",
        required=True,
        action=argparse.BooleanOptionalAction,
        help="whether each file starts with a header line",
    )
    return parser
