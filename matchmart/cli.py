"""Run any job from the command line: ``python -m matchmart JOB FOLDER [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from matchmart.analytics import jobs as analytics
from matchmart.estimates import jobs as estimates
from matchmart.learning import jobs as learning
from matchmart.load import jobs as load
from matchmart.matching import jobs as matching
from matchmart.plans import (
    apply_feed,
    end_to_end,
    history,
    merge,
    rebuild,
    team_merge,
    upkeep,
)
from matchmart.quality import jobs as quality
from matchmart.ratings import jobs as ratings
from matchmart.reports import jobs as reports
from matchmart.scratch import scratch_scope
from matchmart.session import build_session
from matchmart.sources.csv_import import import_csv_folder
from matchmart.streaming import jobs as streaming

Job = Callable[..., DataFrame]


def get_public_functions(*modules: ModuleType) -> list[Job]:
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    ]


JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        import_csv_folder,
        rebuild.rebuild_match_model,
        merge.merge_export_into_model,
        merge.insert_new_officials,
        team_merge.merge_team_spellings,
        history.match_version_history,
        *get_public_functions(
            end_to_end, apply_feed, upkeep, load, reports, quality, analytics
        ),
        *get_public_functions(matching, ratings, estimates, learning, streaming),
    )
}


def _parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchmart", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.add_argument("folder", help="the folder to read")
        if output_param := inspect.signature(job).parameters.get("output_dir"):
            job_parser.add_argument(
                "--output-dir",
                required=output_param.default is not None,
                help="where the job writes",
            )
        job_parser.add_argument(
            "--set",
            action="append",
            default=[],
            type=_parameter,
            metavar="NAME=VALUE",
            help="a parameter of the job",
        )
        job_parser.add_argument(
            "--save", metavar="PATH", help="a new Parquet table for the result"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] = JOBS,
) -> None:
    args = build_parser(jobs).parse_args(argv)
    parameters = dict(args.set)
    if getattr(args, "output_dir", None):
        parameters["output_dir"] = args.output_dir

    logging.basicConfig(format="%(message)s")
    logging.getLogger("matchmart").setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_scope(spark):
        result = jobs[args.job](spark, args.folder, **parameters)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.show, truncate=False)
