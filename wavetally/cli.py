"""Command-line interface: ``python -m wavetally JOB FOLDER [options]``. Options come from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from pathlib import Path

from wavetally.jobs import TOPICS, Job, index_jobs_by_name, get_job_summary
from wavetally.plans.presentation import view_analysis
from wavetally.session import build_session
from wavetally.sources.formats import FileFormat
from wavetally.waves import NAMED_WAVES, Wave

PREVIEW_ROWS = 100


def _wave(name: str) -> Wave:
    if name not in NAMED_WAVES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(NAMED_WAVES)}")
    return NAMED_WAVES[name]


def _file_format(path: str) -> FileFormat:
    fields = json.loads(Path(path).read_text(encoding="utf-8"))
    return FileFormat(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in fields.items()
        }
    )


# Keyword arguments for ``add_argument``, keyed by the parameter's type annotation.
_ARGUMENT_OPTIONS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "Wave": {"type": _wave, "help": f"one of {', '.join(NAMED_WAVES)}"},
    "Sequence[Wave]": {
        "type": _wave,
        "nargs": "+",
        "help": f"any of {', '.join(NAMED_WAVES)}",
    },
    "FileFormat": {
        "type": _file_format,
        "help": "a JSON file with the fields of FileFormat that differ",
    },
}

# Help text for common parameters. Job-specific parameters are documented in the job's docstring.
_ARGUMENT_HELP = {
    "data_dir": "the folder that holds the input tables",
    "warehouse": "the folder to keep tables and progress in; default: a new one under spark.checkpoint.dir",
    "since": "the first year to include; default: %(default)s",
    "files_per_batch": "the most files of a table that one batch takes; default: all that are waiting",
}


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        is_required = parameter.default is parameter.empty
        help_text = _ARGUMENT_HELP.get(
            parameter.name, None if is_required else "default: %(default)s"
        )
        options = {
            "help": help_text,
            **_ARGUMENT_OPTIONS_BY_TYPE[parameter.annotation.removesuffix(" | None")],
        }
        if is_required:
            parser.add_argument(parameter.name, **options)
        else:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                **options,
            )
    parser.add_argument(
        "--output",
        help="write the whole result to this new folder as Parquet instead of printing it",
    )


def build_parser(
    topics: Mapping[str, Sequence[Job]] = TOPICS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    epilog = "\n\n".join(
        "\n".join(
            [
                f"{topic}:",
                *(f"  {job.__name__}\n      {get_job_summary(job)}" for job in jobs),
            ]
        )
        for topic, jobs in topics.items()
    )
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "wavetally", epilog=epilog, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="JOB", required=True, help="one of the jobs below"
    )
    for name, job in index_jobs_by_name(topics).items():
        _add_arguments(
            subparsers.add_parser(
                name, description=inspect.getdoc(job), formatter_class=formatter
            ),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None, topics: Mapping[str, Sequence[Job]] = TOPICS
) -> None:
    """Run the job named on the command line and print or write its result."""
    options = vars(build_parser(topics).parse_args(argv))
    job = index_jobs_by_name(topics)[options.pop("job")]
    output = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wavetally").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    elif job is view_analysis:
        for row in result.orderBy("line_no").toLocalIterator():
            print(row.line)
    else:
        result.show(PREVIEW_ROWS, truncate=False)
