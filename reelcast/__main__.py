"""Run one job: `python -m reelcast JOB DATA_DIR [--out FOLDER] [--set NAME=VALUE ...]`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from reelcast.jobs import Job, all_jobs
from reelcast.runtime import create_local_session
from reelcast.sources.workspace import Workspace


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the command line, run the job, write its result and show the first rows."""
    jobs = jobs or all_jobs()
    jobs_help = "\n".join(
        f"  {name:32}{inspect.getdoc(job_fn).splitlines()[0]}"
        for name, job_fn in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="reelcast",
        description="Run one job on a folder of tables and store its result.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder with the input tables"
    )
    parser.add_argument(
        "--out",
        help="output folder; give the same one again to resume (default: a fresh one)",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=VALUE",
        help="a job option",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine rather than under spark-submit",
    )
    args = parser.parse_args(argv)

    job_fn, options = jobs[args.job], dict(args.set)
    parameters = inspect.signature(job_fn).parameters
    allowed_options = [
        name
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
    if not options.keys() <= set(allowed_options):
        parser.error(
            f"{args.job} takes these options: {', '.join(allowed_options) or 'none'}"
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("reelcast").setLevel(logging.INFO)
    spark = (
        create_local_session(args.local)
        if args.local
        else SparkSession.builder.appName(args.job).getOrCreate()
    )
    workspace = Workspace(spark, args.out)
    if "out" in parameters:
        options["out"] = workspace.root
    workspace.write("result", job_fn(spark, args.data_dir, **options)).show()
    print(f"Result: {workspace.location('result')}")


def _parse_option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
