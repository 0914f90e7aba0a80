"""CLI entry point: ``python -m reelforge JOB DATA_DIR [--out-dir DIR] [--set NAME=VALUE ...]``."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from reelforge.jobs import JOBS
from reelforge.session import build_session
from reelforge.sources.stores import replace_store


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    job_summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(jobs.items())
    )
    parser = argparse.ArgumentParser(
        prog="reelforge",
        description="Run one job on a folder of input tables.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="the folder that holds the NAME.parquet tables",
    )
    parser.add_argument(
        "--out-dir", help="where the job's tables go, and its result as results/JOB"
    )
    parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further argument of the job, as JSON or plain text",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job, write its result if an output directory is set, and show the first rows."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, options = jobs[args.job], dict(args.set)
    job_params = list(inspect.signature(job).parameters)[2:]
    unknown = sorted(set(options) - set(job_params))
    if unknown:
        parser.error(
            f"{args.job} has no argument {', '.join(unknown)}; it takes: {', '.join(job_params) or 'none'}"
        )
    if "out_dir" in job_params:
        options.setdefault("out_dir", args.out_dir)
    result_df = job(build_session(), args.data_dir, **options)
    if args.out_dir:
        result_df = replace_store(result_df, f"{args.out_dir}/results/{args.job}")
    result_df.show(truncate=40)


if __name__ == "__main__":
    main()
