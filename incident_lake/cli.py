"""Command-line interface: ``python -m incident_lake <query> <data_dir>`` runs a query; ``import`` loads its data."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from incident_lake.jobs.fetching import ExportFormat, current_time
from incident_lake.jobs.imports import append_export, append_files
from incident_lake.plans import (
    evaluation,
    files,
    incidents,
    learning,
    ledger,
    models,
    pictures,
    places,
    streams,
)
from incident_lake.session import session_builder
from incident_lake.sources import folders
from incident_lake.sources.versions import Output

_OPTION_HELP = {
    "now": "the time that changed ledger rows are stamped with",
    "export": "the name of the export that is arriving",
    "prefix": "the folder of the landed objects' keys",
    "size_limit": "the largest CSV to unpack, in bytes",
    "threshold": "the probability of victims from which help is dispatched",
    "batch_start": "how many of the shuffled places to skip",
    "batch_size": "how many places to describe",
    "model_name": "the name of the forest",
    "export_no": "the one export to take, instead of all records",
    "decimal_places": "the decimals that coordinates are rounded to",
    "delimiter": "the character between the fields of a CSV file",
    "latitude_column": "the header name of the latitude",
    "longitude_column": "the header name of the longitude",
    "style": "the map style, as owner/name",
    "zoom": "the zoom level of the pictures",
    "width": "the width of the pictures in pixels",
    "height": "the height of the pictures in pixels",
    "max_attempts": "how often a request is tried",
    "run_size": "how many requests a run takes; 0 for all",
    "requests_per_minute": "the most requests to send in a minute",
    "picture_prefix": "the folder of the stored pictures' keys",
}
_OPTION_PARSERS = {"run_size": lambda value: int(value) or None}
_EXPORT_OPTIONS = ("delimiter", "latitude_column", "longitude_column")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            files,
            incidents,
            places,
            ledger,
            pictures,
            learning,
            models,
            evaluation,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_optional_parameters(target: Callable) -> list[inspect.Parameter]:
    """Return the parameters of a query or settings dataclass that have default values."""
    return [
        param
        for param in inspect.signature(target).parameters.values()
        if param.default is not param.empty
    ]


def _add_options(
    parser: argparse.ArgumentParser, params: Iterable[inspect.Parameter]
) -> None:
    """Add a CLI option for each parameter, recursively expanding settings dataclasses such as the fetch policy."""
    for param in params:
        if dataclasses.is_dataclass(param.annotation):
            _add_options(parser, _get_optional_parameters(param.annotation))
        else:
            arg_type, *_ = typing.get_args(param.annotation) or [param.annotation]
            flag = param.name.replace("_", "-")
            help_text = f"{_OPTION_HELP[param.name]} (default: %(default)s)"
            parser.add_argument(
                f"--{flag}",
                type=_OPTION_PARSERS.get(param.name, arg_type),
                default=param.default,
                help=help_text,
            )


def _build_kwargs(target: Callable, options: argparse.Namespace) -> dict:
    """Build keyword arguments for a query or settings dataclass from the parsed options."""
    return {
        param.name: (
            param.annotation(**_build_kwargs(param.annotation, options))
            if dataclasses.is_dataclass(param.annotation)
            else getattr(options, param.name)
        )
        for param in _get_optional_parameters(target)
    }


def _import_files(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.table == "incidents":
        export_format = ExportFormat(
            **{name: getattr(options, name) for name in _EXPORT_OPTIONS}
        )
        rows_added = append_export(
            folders.read_deliveries(spark, options.source),
            options.data_dir,
            export_format,
        ).count()
    else:
        rows_added = append_files(
            spark, options.source, options.data_dir, options.table
        )
    print(f"{options.table}: {rows_added} rows added")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query, write the result if an output directory is set, and print a preview."""
    query = options.query
    result = query(spark, options.data_dir, **_build_kwargs(query, options))
    if options.output_dir:
        result = Output(
            spark, f"{options.output_dir}/results/{query.__name__}"
        ).replace(result)
    result.show(options.show)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="incident_lake", description="Run one of the library's named queries."
    )
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    import_parser = subparsers.add_parser(
        "import",
        help="Add the next incident export, or a folder's new files, to a table.",
    )
    import_parser.add_argument("table", choices=["incidents", *folders.READERS])
    import_parser.add_argument("source", help="the export or the folder")
    import_parser.add_argument(
        "data_dir", help="the folder that holds the input tables"
    )
    _add_options(
        import_parser,
        (
            param
            for param in _get_optional_parameters(ExportFormat)
            if param.name in _EXPORT_OPTIONS
        ),
    )
    import_parser.set_defaults(action=_import_files)
    for name, query in discover_queries().items():
        description = query.__doc__.replace("``", "'")
        query_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        query_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        query_parser.add_argument(
            "--output-dir",
            help=f"where state and outputs are kept, and the rows in results/{name}",
        )
        query_parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
        _add_options(
            query_parser,
            (
                param
                for param in _get_optional_parameters(query)
                if param.name != "output_dir"
            ),
        )
        query_parser.set_defaults(action=_run_query, query=query, now=current_time())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.action(session_builder(options.command).getOrCreate(), options)
