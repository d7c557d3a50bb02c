"""Command-line interface for running jobs by name and inspecting stored results."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksieve import plans, streaming
from stocksieve.operators.joins import constant_rows
from stocksieve.session import build_session, tune_shuffle_partitions
from stocksieve.sources.csv import write_csv
from stocksieve.sources.store import Store
from stocksieve.streaming.runner import Pace

Command = Callable[..., DataFrame]


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text())


# argparse options for the parameters shared across jobs.
_CLI_ARGUMENTS = {
    "data_dir": {"help": "folder that holds the input tables as <name>.parquet"},
    "out_dir": {
        "help": "result folder; give the same one again to resume or extend a run"
    },
    "model_dir": {
        "help": "result folder of language_detection, whose model is then used"
    },
    "run_id": {"help": "name of the run; by default it is derived from the input"},
    "cutoffs": {
        "type": _instant,
        "nargs": "*",
        "help": "export times that divide the loads",
    },
    "jdbc": {"type": _json_file, "help": "JSON file with Spark's JDBC options"},
    "threshold": {
        "type": float,
        "help": "least similarity, above 0 and up to 1 (%(default)s)",
    },
    "min_neighbours": {
        "type": int,
        "help": "similar rows that make a core row (%(default)s)",
    },
    "rows_per_commit": {"type": int, "help": "rows that a stop may cost (%(default)s)"},
}


def discover_jobs() -> dict[str, Command]:
    """Find all batch and streaming jobs: public functions taking (spark, data_dir, ...)."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def show(spark: SparkSession, out_dir: str, table: str | None = None) -> DataFrame:
    """List the tables in an output directory with their current paths, or show one table."""
    store = Store(spark, out_dir)
    if table:
        return store.read(table)
    if not store.tables():
        raise FileNotFoundError(f"{out_dir} holds no results")
    locations = [
        (name, folder) for name in store.tables() for folder in store.folders(name)
    ]
    return constant_rows(spark, "table, folder", locations)


def _add_command(subparsers: argparse._SubParsersAction, function: Command) -> None:
    doc = inspect.getdoc(function)
    summary = doc.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(function.__name__, help=summary, description=doc)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        if name == "pace":
            parser.add_argument("--files-per-batch", type=int)
            parser.add_argument(
                "--interval", help="keep running, with a batch every '1 minute'"
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(name, **_CLI_ARGUMENTS.get(name, {}))
        else:
            flag = f"--{name.replace('_', '-')}"
            kwargs = {"type": int} if parameter.annotation is int else {}
            parser.add_argument(
                flag, default=parameter.default, **_CLI_ARGUMENTS.get(name, kwargs)
            )
    save_group = parser.add_mutually_exclusive_group()
    save_group.add_argument(
        "--save", help="new folder for the returned rows, as Parquet"
    )
    save_group.add_argument(
        "--save-csv", help="new folder for the returned rows, as CSV"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="rows to print if none are saved"
    )
    parser.set_defaults(function=function)


def run(
    parser: argparse.ArgumentParser,
    functions: Sequence[Command],
    argv: Sequence[str] | None,
) -> None:
    """Run the subcommand given in ``argv``. Cluster settings come from ``spark-submit``."""
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in functions:
        _add_command(subparsers, function)
    args = vars(parser.parse_args(argv))
    args["pace"] = Pace(args.get("files_per_batch"), args.get("interval"))
    args["spark"] = SparkSession.getActiveSession() or build_session()
    if "data_dir" in args:
        tune_shuffle_partitions(args["spark"], args["data_dir"])

    function = args["function"]
    result = function(
        **{name: args[name] for name in inspect.signature(function).parameters}
    )
    if args["save"]:
        result.write.parquet(args["save"])
    elif args["save_csv"]:
        json_cols = {
            name: F.to_json(name)
            for name, dtype in result.dtypes
            if dtype.startswith("array")
        }
        write_csv(result.withColumns(json_cols).hint("rebalance"), args["save_csv"])
    else:
        result.show(args["rows"], truncate=120)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one catalogue job, or show stored results."""
    parser = argparse.ArgumentParser(prog="stocksieve", description=__doc__)
    run(parser, [show, *discover_jobs().values()], argv)
