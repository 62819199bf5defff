"""Command-line interface for corpus jobs: ``python -m worktally.llm JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from worktally.llm import queries
from worktally.scratch import staging_scope
from worktally.session import build_session
from worktally.sources.publish import publish_table

JOBS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to ``OUTPUT/JOB`` as Parquet."""
    parser = argparse.ArgumentParser(
        prog="worktally.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of the corpus"
        )
        subparser.add_argument("--output", required=True, help="the folder to write to")
    options = parser.parse_args(argv)
    with staging_scope():
        publish_table(
            JOBS[options.job](build_session(), options.input),
            options.output,
            options.job,
        )


if __name__ == "__main__":
    main()
