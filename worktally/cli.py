"""Command-line interface: ``python -m worktally JOB --input FOLDER --output FOLDER ...``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.errors import PySparkRuntimeError
from pyspark.sql import DataFrame, SparkSession

from worktally.catalog import jobs
from worktally.config import Settings, Vocabulary
from worktally.scratch import resolve_output_folder, staging_scope
from worktally.session import build_session
from worktally.sources.publish import publish_table
from worktally.sources.workbook import Tab, Workbook
from worktally.streaming.runner import MicroBatchConfig

logger = logging.getLogger(__name__)

RESULTS = "results"


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def minutes(text: str) -> timedelta:
    """Parse a duration given in minutes."""
    return timedelta(minutes=float(text))


def vocabulary(path: str) -> Vocabulary:
    """A local JSON file with those of the tracker's names that differ from the defaults."""
    try:
        return Vocabulary(**json.loads(Path(path).read_text("utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# ``add_argument`` options for a job's keyword-only parameters, keyed by type annotation.
ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    datetime: {"type": instant, "metavar": "INSTANT"},
    timedelta: {"type": minutes, "metavar": "MINUTES"},
    Sequence[str]: {"nargs": "+"},
    Sequence[date]: {"nargs": "+", "type": date.fromisoformat, "metavar": "DATE"},
}
ARGPARSE_KWARGS_BY_TYPE |= {
    arg_type | None: ARGPARSE_KWARGS_BY_TYPE[arg_type]
    for arg_type in (str, int, datetime)
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Exit before starting Spark if settings are missing or invalid."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job_name, input_dir, output_dir, as_csv = (
        options.pop(key, None) for key in ("job", "input", "output", "csv")
    )
    job = jobs()[job_name]
    parameters = inspect.signature(job).parameters
    try:
        if "settings" in parameters:
            options["settings"] = _pop_dataclass_options(options, Settings)
        if "pace" in parameters:
            options["pace"] = _pop_dataclass_options(options, MicroBatchConfig)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(message)s")
    logging.getLogger("worktally").setLevel(logging.INFO)
    owns_session = not _has_session()
    spark = build_session()
    with spark if owns_session else nullcontext(), staging_scope():
        output_dir = resolve_output_folder(spark, output_dir)
        if "output" in parameters:
            # The job writes its own tables to the output directory, so put its result in a subdirectory.
            options["output"], output_dir = output_dir, f"{output_dir}/{RESULTS}"
        result_df = job(spark, input_dir, **options)
        if as_csv:
            Workbook(spark, output_dir).write(Tab(job_name, result_df))
        else:
            publish_table(result_df, output_dir, job_name)
    logger.info(
        "Job %s has written its result to %s/%s", job_name, output_dir, job_name
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="worktally", description="Reports over an issue-tracker export."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument("--input", required=True, help="the folder of the export")
    parser.add_argument("--output", required=True, help="the folder to write to")
    parser.add_argument(
        "--csv",
        action="store_true",
        help="write the result as a workbook tab rather than as Parquet",
    )
    if "settings" in parameters:
        parser.add_argument(
            "--category",
            required=True,
            help="the project category that makes up the portfolio",
        )
        parser.add_argument(
            "--as-of",
            required=True,
            type=instant,
            help="the instant that counts as now",
        )
        parser.add_argument(
            "--look-back-days",
            type=int,
            default=Settings.look_back_days,
            help="default: %(default)s",
        )
        parser.add_argument(
            "--exported-at", type=instant, help="when the full export was taken"
        )
        parser.add_argument(
            "--vocabulary",
            type=vocabulary,
            default=Vocabulary(),
            help=inspect.getdoc(vocabulary),
        )
    if "pace" in parameters:
        parser.add_argument(
            "--max-batch-bytes",
            type=int,
            default=MicroBatchConfig.max_batch_bytes,
            help="input per micro-batch",
        )
        parser.add_argument(
            "--every",
            help="keep running, and look for new files at this interval, e.g. '1 minute'",
        )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY and name not in ("output", "pace"):
            flag = "--" + name.replace("_", "-")
            kwargs = ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )


def _has_session() -> bool:
    """Return whether any thread in this process has started a SparkSession."""
    try:
        return bool(SparkSession.active())
    except PySparkRuntimeError:
        return False


def _pop_dataclass_options(options: dict, dataclass_type: type) -> object:
    """Pop a dataclass's fields from ``options`` and build an instance from them."""
    return dataclass_type(
        **{field.name: options.pop(field.name) for field in fields(dataclass_type)}
    )
