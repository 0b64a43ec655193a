"""Run the lakehouse pipeline, or any single job, from the command line.

Each command is a function whose docstring provides the help text. Required parameters become
positional arguments and the rest become options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lastro.bronze.replay import read_replay
from lastro.jobs import Job, all_jobs
from lastro.plans import recovery
from lastro.plans.lakehouse import Lakehouse
from lastro.session import build_session
from lastro.silver.refresh import silver_refresh
from lastro.sources.landing import read_landing_folder
from lastro.streaming.ingest import run_folder_pipeline, rebuild_on_notification
from lastro.streaming.runner import CATCH_UP, Pace

_CONVERTERS = {"str": str, "int": int, "float": float, "date": date.fromisoformat}


def init(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Create a lakehouse, optionally bootstrapped from the Bronze tables in the ``history`` folder."""
    lakehouse = Lakehouse(spark, root)
    if history:
        lakehouse.bronze.import_history(history)
    lakehouse.rebuild()
    return lakehouse.report()


def run(
    spark: SparkSession,
    landing: str,
    root: str,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Process new files from a landing folder through Bronze, Silver and Gold, and report on each layer."""
    lakehouse = Lakehouse(spark, root)
    lakehouse.run(read_landing_folder(spark, landing), as_of, strict)
    return lakehouse.report()


def follow(
    spark: SparkSession,
    landing: str,
    root: str,
    as_of: date | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Stream a landing folder through all layers, merging into Silver instead of rebuilding it."""
    lakehouse = Lakehouse(spark, root)
    run_folder_pipeline(landing, lakehouse, as_of, pace)
    return lakehouse.report()


def replay(spark: SparkSession, export: str, root: str) -> DataFrame:
    """Replay the output of ``bronze_replay_export`` through all layers, preserving the original load timestamps."""
    lakehouse = Lakehouse(spark, root)
    lakehouse.run(read_replay(spark, export))
    return lakehouse.report()


def ingest(
    spark: SparkSession, landing: str, root: str, strict: bool = False
) -> DataFrame:
    """Run only the first stage: load new files from a landing folder into Bronze."""
    return (
        Lakehouse(spark, root)
        .bronze.load(read_landing_folder(spark, landing), strict)
        .audit
    )


def sweep(
    spark: SparkSession, landing: str, root: str, as_of: date | None = None
) -> DataFrame:
    """Backfill missed landing files, merge pending rows into Silver, and reconcile each file."""
    lakehouse = Lakehouse(spark, root)
    files = read_landing_folder(spark, landing)
    recovery.load_missed_files(lakehouse, files, as_of)
    return recovery.reconcile_files(lakehouse, files)


def refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run only the second stage: fully rebuild Silver from Bronze."""
    lakehouse = Lakehouse(spark, root)
    return silver_refresh(spark, lakehouse.bronze.location, lakehouse.silver_location)


def publish(spark: SparkSession, root: str, as_of: date | None = None) -> DataFrame:
    """Run only the third stage: register the six views and their underlying tables in the catalog."""
    lakehouse = Lakehouse(spark, root)
    lakehouse.register(as_of)
    return lakehouse.gold.control_totals()


def listen(
    spark: SparkSession, root: str, as_of: date | None = None, pace: Pace = CATCH_UP
) -> None:
    """Run the last two stages as a separate process, triggered whenever ingestion announces new rows."""
    rebuild_on_notification(Lakehouse(spark, root), as_of, pace)


def compact(spark: SparkSession, root: str) -> None:
    """Compact pending changes into Silver's partitions, for tools that read the Parquet files directly."""
    Lakehouse(spark, root).compact()


def sql(
    spark: SparkSession, root: str, query: str, as_of: date | None = None
) -> DataFrame:
    """Run a Spark SQL query against a lakehouse's bronze, silver and analytics schemas."""
    Lakehouse(spark, root).register(as_of)
    return spark.sql(query)


_LAKEHOUSE_COMMANDS = (
    init,
    run,
    follow,
    replay,
    ingest,
    sweep,
    refresh,
    publish,
    listen,
    compact,
    sql,
)


def _get_parameters(command: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    type_name = parameter.annotation.removesuffix(" | None")
    option = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif type_name == "Pace":
        parser.add_argument(
            "--every",
            help="keep running, with a batch at this interval, such as '1 minute'",
        )
        parser.add_argument("--files-per-batch", type=int)
    elif type_name.startswith("Sequence["):
        parser.add_argument(
            option,
            nargs="+",
            type=_CONVERTERS[type_name[len("Sequence[") : -1]],
            default=parameter.default,
        )
    elif type_name == "bool":
        parser.add_argument(option, action="store_true")
    else:
        parser.add_argument(
            option,
            type=_CONVERTERS[type_name],
            default=parameter.default,
            help="default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("lastro", description=__doc__.splitlines()[0])
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*_LAKEHOUSE_COMMANDS, *all_jobs().values()):
        description = inspect.getdoc(command)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=description
        )
        subparser.set_defaults(command=command)
        for parameter in _get_parameters(command):
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
    return parser


def main(argv: list[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lastro").setLevel(logging.INFO)

    if "every" in options:
        options.pace = Pace(options.every, options.files_per_batch)
    kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_parameters(options.command)
    }
    result = options.command(
        SparkSession.getActiveSession() or build_session(), **kwargs
    )
    if result is None:
        return
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)
