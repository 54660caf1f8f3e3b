"""Run a lakehouse job and show the first rows of its result."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from moraine.jobs import find_jobs
from moraine.maintenance import cluster_bronze, compact_tables, unused_folders
from moraine.session import build_session
from moraine.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_to = options.pop("save_to", None)
    if "interval" in options:
        options["pace"] = Pace(
            options.pop("interval"), options.pop("max_files_per_batch")
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("moraine").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if isinstance(result, list):
        print(*result, sep="\n")
    elif save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="moraine", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(find_jobs().items()):
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the stored tables")
        subparser.add_argument(
            "--save-to",
            help="write the whole result to this new Parquet folder instead",
        )
        _add_job_options(subparser, job)
    for task in (cluster_bronze, compact_tables, unused_folders):
        subparser = subparsers.add_parser(
            task.__name__, help=task.__doc__.splitlines()[0], description=task.__doc__
        )
        subparser.set_defaults(job=task)
        subparser.add_argument("data_dir")
        subparser.add_argument("output_dir")
        _add_job_options(subparser, task)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add CLI options for the job's optional parameters."""
    for parameter in inspect.signature(job).parameters.values():
        if isinstance(parameter.default, Pace):
            subparser.add_argument(
                "--interval",
                help="keep running, with a batch this often, such as '1 minute'",
            )
            subparser.add_argument("--max-files-per-batch", type=int)
        elif parameter.default is not parameter.empty:
            arg_type = str if parameter.default is None else type(parameter.default)
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=arg_type,
                default=parameter.default,
            )


if __name__ == "__main__":
    main()
