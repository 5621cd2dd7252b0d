"""Command-line interface. Options are derived from each function's parameters and type hints."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from types import NoneType, UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirhouse.cards.feeds import FeedFolder, FeedLines
from weirhouse.commands import JOBS, READERS, discover_reports
from weirhouse.plans.cursors import CursorTable
from weirhouse.session import build_session
from weirhouse.sinks.audit import AuditLog
from weirhouse.sinks.versions import get_current_version_path
from weirhouse.sinks.warehouse import CatalogWarehouse, JdbcWarehouse, Warehouse
from weirhouse.sources.api import FetchPolicy, HttpTransport, Transport
from weirhouse.sources.database import Database, JdbcDatabase, SparkDatabase
from weirhouse.sources.topics import FileTopics, KafkaTopics, Topics

# Help text describing the expected argument format for non-primitive parameter types.
_HELP_BY_TYPE = {
    DataFrame: "path of a plain or versioned Parquet table",
    Database: "JDBC URL, or folder of <table>.parquet",
    Warehouse: "JDBC URL, or namespace of the catalog",
    Topics: "kafka://<servers>, or folder of archived messages",
    Transport: "URL template",
    FetchPolicy: 'JSON such as {"max_concurrency": 8}',
    FeedLines: "data folder",
    date: "YYYY-MM-DD",
    datetime: "YYYY-MM-DDTHH:MM:SS",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the `run`, `read` and `report` subcommands."""
    parser = argparse.ArgumentParser(prog="weirhouse")
    parser.add_argument(
        "--output", help="write the result to this new Parquet folder, not the screen"
    )
    groups = parser.add_subparsers(required=True)
    for group, functions in {
        "run": JOBS,
        "read": READERS,
        "report": discover_reports(),
    }.items():
        commands = groups.add_parser(group).add_subparsers(
            required=True, metavar="NAME"
        )
        for name, function in functions.items():
            docstring = inspect.getdoc(function)
            summary = docstring.partition("\n")[0].replace("%", "%%")
            _add_options(
                commands.add_parser(name, help=summary, description=docstring), function
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, building a Spark session with the library's settings if none is given."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = spark or build_session(f"weirhouse {function.__name__}")
    param_types = _get_parameter_types(function)
    converters = _build_converters(spark)
    kwargs = {
        name: converters.get(param_types[name], str)(text)
        for name, text in options.items()
    }
    result = function(**kwargs, **({"spark": spark} if "spark" in param_types else {}))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parser.set_defaults(function=function)
    parameters = inspect.signature(function).parameters
    for name, param_type in _get_parameter_types(function).items():
        add_option = partial(
            parser.add_argument,
            f"--{name.replace('_', '-')}",
            default=argparse.SUPPRESS,
        )
        if param_type is bool:
            add_option(action=argparse.BooleanOptionalAction)
        elif param_type is not SparkSession:
            add_option(
                required=parameters[name].default is inspect.Parameter.empty,
                choices=(
                    get_args(param_type) if get_origin(param_type) is Literal else None
                ),
                help=_HELP_BY_TYPE.get(param_type),
            )


def _get_parameter_types(function: Callable) -> dict[str, Any]:
    """Return each parameter's type, unwrapping `T | None` to `T`."""
    hints = get_type_hints(function)
    hints.pop("return", None)
    for name, param_type in hints.items():
        if isinstance(param_type, UnionType):
            (hints[name],) = set(get_args(param_type)) - {NoneType}
    return hints


def _build_converters(spark: SparkSession) -> dict[Any, Callable[[str], Any]]:
    return {
        bool: bool,
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        DataFrame: lambda path: spark.read.parquet(
            get_current_version_path(spark, path) or path
        ),
        Database: partial(_database, spark),
        Warehouse: partial(_warehouse, spark),
        Topics: partial(_topics, spark),
        Transport: HttpTransport,
        FetchPolicy: lambda text: FetchPolicy(**json.loads(text)),
        AuditLog: partial(AuditLog, spark),
        CursorTable: partial(CursorTable, spark),
        FeedFolder: partial(FeedFolder, spark),
        FeedLines: partial(FeedLines.from_tables, spark),
        PipelineModel: PipelineModel.load,
    }


def _database(spark: SparkSession, address: str) -> Database:
    if address.startswith("jdbc:"):
        return JdbcDatabase(spark, address, _read_env_credentials("WEIRHOUSE_SOURCE"))
    return SparkDatabase.from_folder(spark, address)


def _warehouse(spark: SparkSession, address: str) -> Warehouse:
    if address.startswith("jdbc:"):
        return JdbcWarehouse(
            JdbcDatabase(spark, address, _read_env_credentials("WEIRHOUSE_WAREHOUSE"))
        )
    return CatalogWarehouse(spark, address)


def _topics(spark: SparkSession, address: str) -> Topics:
    if address.startswith("kafka://"):
        return KafkaTopics(spark, address.removeprefix("kafka://"))
    return FileTopics(spark, address)


def _read_env_credentials(prefix: str) -> dict[str, str]:
    """Read credentials from the environment, since CLI arguments appear in process listings."""
    env_vars = {option: f"{prefix}_{option.upper()}" for option in ("user", "password")}
    return {
        option: os.environ[name]
        for option, name in env_vars.items()
        if name in os.environ
    }
