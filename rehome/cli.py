"""Command-line interface: ``rehome list``, ``rehome describe <job>`` and ``rehome run <job> <source>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from rehome.config import MigrationConfig
from rehome.jobs import JOBS, PACKAGES
from rehome.runtime import build_session
from rehome.streaming.feeds import FolderFeed


def _assignment(text: str) -> tuple[str, object]:
    """Parse 'name=value', decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rehome", description="Move a versioned content site to a new schema."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    describe_parser = subparsers.add_parser(
        "describe", help="explain one job and its parameters"
    )
    describe_parser.add_argument("job", choices=JOBS, metavar="job")

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "source", help="what the job reads: a folder, catalog:<database> or a JDBC URL"
    )
    run_parser.add_argument(
        "--target", help="where the job's tables go; without it the run is a rehearsal"
    )
    run_parser.add_argument(
        "--config", type=Path, help="a JSON file of migration settings"
    )
    run_parser.add_argument(
        "--feed", help="for a streaming job, the folder in which new rows arrive"
    )
    run_parser.add_argument(
        "--poll-seconds", type=int, help="keep following the feed at this interval"
    )
    run_parser.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        help="another parameter, as name=value",
    )
    run_parser.add_argument(
        "--output",
        help="a new folder for the returned rows; without it the first few are printed",
    )
    return parser


def _build_job_arguments(args: argparse.Namespace) -> dict[str, object]:
    job_kwargs = dict(args.set)
    if args.target:
        job_kwargs["target"] = args.target
    if args.config:
        job_kwargs["config"] = MigrationConfig.from_json(
            args.config.read_text(encoding="utf-8")
        )
    if args.feed:
        job_kwargs["feed"] = FolderFeed(args.feed, poll_seconds=args.poll_seconds)
    return job_kwargs


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _format_job_list() -> str:
    lines = []
    for package in PACKAGES:
        lines.append(f"\n{package.__name__}: {_get_doc_summary(package)}")
        lines.extend(
            f"  {name:32}{_get_doc_summary(JOBS[name])}" for name in package.__all__
        )
    return "\n".join(lines)


def _describe_job(name: str) -> str:
    _, *parameters = inspect.signature(JOBS[name]).parameters.values()
    parameter_lines = [
        f"  {parameter.replace(annotation=parameter.empty)}" for parameter in parameters
    ]
    return "\n".join([inspect.getdoc(JOBS[name]), "", "Parameters:", *parameter_lines])


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(_format_job_list())
        return
    if args.command == "describe":
        print(_describe_job(args.job))
        return

    job = JOBS[args.job]
    job_kwargs = _build_job_arguments(args)
    try:
        inspect.signature(job).bind(None, args.source, **job_kwargs)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rehome").setLevel(logging.INFO)
    result = job(build_session(), args.source, **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
