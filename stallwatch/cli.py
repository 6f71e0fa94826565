"""Command-line interface that exposes each named query as a subcommand and its keyword arguments as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import get_args

from stallwatch.catalog import Query, discover_queries, get_query_summary
from stallwatch.scratch import scratch_scope
from stallwatch.session import build_session, default_settings
from stallwatch.sources.event_files import FORMATS
from stallwatch.sources.inputs import INSTALLATION_SETTING

# Value parser for each option type.
_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    str: str,
}

_HELP = {
    "output_dir": "the installation, where jobs keep history, rules and their own tables; without it, a trial run",
    "now": "the end of the reported window, in UTC (default: the present)",
    "until": "carry out only the runs that are due by this time, in UTC (default: the present)",
    "last_run": "report on the periods that closed after this time, in UTC (default: where the last call ended)",
    "first_period": "the end of the first period to report on, in local time (default: the earliest)",
    "last_period": "the end of the last period to report on, in local time (default: the latest)",
    "server": "the id of the server to report on (default: each server)",
    "start": "the exclusive start of the window, in local time (default: open)",
    "end": "the inclusive end of the window, in local time (default: open)",
    "threshold": "alert on more timeouts than this (default: the server's setting)",
    "recipients": "who gets the alerts (default: the server's setting)",
    "mail_profile": "the sender profile of the alerts (default: the server's setting)",
    "event_folder": "where the event files lie (default: the trace_events table of the data folder)",
    "file_format": f"read exported files in subfolders named server_id=<number>, as one of: {', '.join(FORMATS)}",
    "ingest": "whether to ingest before summarising (default: yes)",
    "strict": "fail on a broken input instead of setting it aside",
    "case_sensitive": "whether exception rules mind upper and lower case (default: they do)",
    "continuous": "keep running and look for new input every five seconds",
    "cutoff": "the time that separates the older rows from the newer ones",
    "first_day": "the first day to forecast",
    "seed": "the seed of the random draw",
}


def _get_argument_kwargs(param: inspect.Parameter) -> dict[str, object]:
    """Build the ``add_argument`` kwargs for a parameter, ignoring date defaults as they only suit the sample data."""
    param_type, *other_types = get_args(param.annotation) or [param.annotation]
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction, "default": param.default}
    if param.name in ("now", "until"):
        return {
            "type": _PARSERS[param_type],
            "default": datetime.now(UTC).replace(tzinfo=None),
        }
    if issubclass(param_type, date):
        return {"type": _PARSERS[param_type], "required": not other_types}
    return {"type": _PARSERS[param_type], "default": param.default}


def _add_arguments(subparser: argparse.ArgumentParser, query: Query) -> None:
    subparser.add_argument("data_dir", help="the folder that holds the input tables")
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder, not the screen",
    )
    subparser.add_argument(
        "--installation",
        metavar="PATH",
        help="read history and rules as jobs stored them there",
    )
    for param in list(inspect.signature(query, eval_str=True).parameters.values())[2:]:
        subparser.add_argument(
            f"--{param.name.replace('_', '-')}",
            help=_HELP[param.name],
            **_get_argument_kwargs(param),
        )
    subparser.set_defaults(query=query)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per query."""
    parser = argparse.ArgumentParser(
        prog="stallwatch", description="Query-timeout monitoring on Apache Spark."
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in sorted(discover_queries().items()):
        summary = get_query_summary(query).replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(
                name, help=summary, description=inspect.getdoc(query)
            ),
            query,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and clean up its intermediate results."""
    options = vars(build_parser().parse_args(argv))
    query, save_path, installation = map(options.pop, ("query", "save", "installation"))
    spark = build_session()
    with scratch_scope(spark), default_settings(
        spark, {INSTALLATION_SETTING: installation} if installation else {}
    ):
        result = query(spark, **options)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(truncate=60)
