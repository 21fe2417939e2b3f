"""Command-line interface. Each public function in ``reelmart.commands`` is a subcommand."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Literal, get_args, get_origin

from reelmart.commands import analysis, loading, streams, tables, upkeep
from reelmart.queries import collect_public_functions
from reelmart.session import build_session

COMMANDS = collect_public_functions(loading, upkeep, tables, streams, analysis)

# Help text is shared: an option has the same meaning in every command that accepts it.
OPTION_HELP = {
    "checkpoint": "folder in which the stream keeps its progress; one per output",
    "connector": "Spark data source that takes a table option, such as bigquery, or a file format",
    "data": "data folder, or the root of the daily run",
    "dataset": "dataset or schema that receives the tables",
    "datasets": "glob pattern of the dataset files",
    "day": "the day, as yyyy-mm-dd",
    "declarations_dir": "folder that the patterns and the declared schema paths start from",
    "dimension": "folder of the stored dimension",
    "every": "keep running with this interval, such as '5 minutes'",
    "expected_day": "day for which both feeds must have delivered, usually today",
    "fact_name": "name that the fact table has there",
    "feed": "which of the two feeds",
    "file_format": "format of the input files",
    "files_per_batch": "work off a backlog in batches of this many files",
    "first_day": "first day to flag again, as yyyy-mm-dd",
    "history": "folder of the fact history",
    "ingest_date": "day of delivery, for files that are not in ingest_date= folders",
    "inputs": "input files or folders",
    "job": "which streaming job",
    "keywords": "words that make a review positive",
    "landing": "folder of the delivered CSV files",
    "last_day": "last day to flag again, included",
    "layout": "what the files are meant to hold",
    "logs": "folder of log staging",
    "max_state_partitions": "divide the stream's state among at most this many tasks",
    "mode": "whether to replace the rows or add to them",
    "model": "folder of the saved model",
    "name": "name of the query",
    "namespace": "namespace in Spark's catalog",
    "now": "time in UTC to take as the present",
    "options": "options of the connector, as key=value or, for one table, table:key=value",
    "output": "folder to write the result to",
    "prefix": "text to put before each namespace, such as test_",
    "quarantine": "folder for damaged lines, by default the staging folder's name plus -quarantine",
    "rejects": "folder of the reject table",
    "retention_hours": "how long replaced files must stay for readers that are still running",
    "reviews": "folder of review staging",
    "root": "folder below which the data is kept",
    "scan": "folder for the checked and the quarantined lines",
    "schemas": "glob pattern of the schema files",
    "since": "first ingest date to merge",
    "source": "file or folder to read the rows from",
    "staging_dir": "folder of the staging table",
    "statement": "a query over the tables of the namespace",
    "stop_words": "a .txt file with a word per line, Parquet with a column word, or 'english'",
    "store": "folder of the fact store",
    "table": "name or folder of the table",
    "wait_seconds": "how long to wait for a missing delivery before failing",
    "warehouse": "folder of the warehouse",
}

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on failure."""
    parser = build_parser(
        "reelmart", "Jobs on film reviews and logs.", COMMANDS, OPTION_HELP
    )
    return run_command(parser, argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Parse ``argv`` with a parser from ``build_parser`` and run the command; see ``main``."""
    options = vars(parser.parse_args(argv))
    name = options.pop("command_name")
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger = logging.getLogger("reelmart")
    logger.setLevel(logging.INFO)
    try:
        if "spark" in inspect.signature(command).parameters:
            options["spark"] = build_session(f"reelmart {name}")
        command(**options)
    except Exception:
        logger.exception("%s failed", name)
        return 1
    return 0


def build_parser(
    program: str,
    summary: str,
    commands: Mapping[str, Callable],
    option_help: Mapping[str, str],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function and one option per parameter."""
    parser = argparse.ArgumentParser(prog=program, description=summary)
    subparsers = parser.add_subparsers(
        dest="command_name", required=True, metavar="command"
    )
    for name, command in commands.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command, option_help)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, command: Callable, option_help: Mapping[str, str]
) -> None:
    """Add an option for each parameter except ``spark``; those without a default are required."""
    for name, parameter in inspect.signature(command).parameters.items():
        if name != "spark":
            parser.add_argument(
                "--" + name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=option_help[name],
                **_argparse_kwargs(parameter.annotation),
            )


def _argparse_kwargs(annotation: object) -> dict:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is Literal:
        return {"choices": type_args}
    arg_type = type_args[0] if type_args else annotation
    return {
        "type": _PARSERS.get(arg_type, arg_type),
        "nargs": "+" if origin is Sequence else None,
    }
