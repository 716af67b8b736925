"""Run a job from the command line: ``python -m seaquilt JOB DATA_DIR [NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from typing import Any

from seaquilt.jobs import Job, get_job_registry
from seaquilt.session import build_session


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` pairs into kwargs. Values are read as JSON, falling back to strings."""
    option_params = dict(list(inspect.signature(job).parameters.items())[2:])
    options = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in option_params:
            raise ValueError(
                f"{job.__name__} takes {', '.join(option_params) or 'no options'}, not {name}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        options[name] = _merge_with_default(option_params[name].default, value)
    return options


def _merge_with_default(default: Any, value: Any) -> Any:
    """Recursively merge a dict into a named tuple default. Other values replace the default."""
    if isinstance(value, dict) and hasattr(default, "_replace"):
        fields = {
            key: _merge_with_default(getattr(default, key, None), item)
            for key, item in value.items()
        }
        return default._replace(**fields)
    return value


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_job_registry()
    summaries = (
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="seaquilt",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the input tables"
    )
    parser.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="options such as out_dir"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to a new path"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_intermixed_args(argv)
    job = jobs[args.job]
    try:
        options = parse_job_options(job, args.options)
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("seaquilt").setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.data_dir, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
