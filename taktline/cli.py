"""CLI with one subcommand per query or job, plus ``watch`` for the streaming monitors."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from taktline.catalog import get_plans_by_name
from taktline.session import create_session
from taktline.settings import DEFAULTS, Settings
from taktline.sources.csv_tables import write_csv
from taktline.sources.folders import HadoopPath
from taktline.sources.plant import Plant
from taktline.sources.workspace import Workspace
from taktline.streaming import runner
from taktline.streaming.feeds import Feed
from taktline.streaming.monitors import MONITORS

# Options added to a subcommand when its function has a parameter of the same name.
_OPTIONS = {
    "output": {"required": True, "help": "folder for tables, reports and progress"},
    "strict": {
        "action": "store_true",
        "help": "fail, and publish nothing, on any violation",
    },
    "train_models": {
        "action": "store_true",
        "help": "also train the defect classifiers",
    },
    "model": {"help": "folder of a forest that defect_risk_training has saved"},
    "sql": {"required": True, "help": "the Spark SQL statement to run"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("taktline").setLevel(logging.INFO)
    settings = Settings.from_toml(options.settings) if options.settings else DEFAULTS
    options.handler(create_session(), settings, options)


def _run_plan(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    plan_kwargs = {
        name: value for name, value in vars(options).items() if name in _OPTIONS
    }
    result_df = options.plan(spark, options.source, settings=settings, **plan_kwargs)
    if options.save:
        write_csv(result_df, options.save, overwrite=False)
    else:
        result_df.show(options.rows, truncate=40)


def _run_monitors(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    monitors = [MONITORS[name] for name in options.monitors]
    plant = Plant(spark, options.source, settings)
    feed = Feed(HadoopPath(spark, options.feed))
    workspace = Workspace(spark, options.output)
    if options.every:
        runner.start_monitors(monitors, plant, feed, workspace, options.every)
        spark.streams.awaitAnyTermination()
    else:
        runner.process_available_files(monitors, plant, feed, workspace)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "taktline", description="Assembly-line analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, handler: Callable
    ) -> argparse.ArgumentParser:
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--source", required=True, help="folder of raw or warehouse tables"
        )
        subparser.add_argument(
            "--settings", help="TOML file that overrides plant parameters"
        )
        subparser.set_defaults(handler=handler)
        return subparser

    for name, plan in get_plans_by_name().items():
        plan_parser = add_command(name, inspect.getdoc(plan), _run_plan)
        for parameter in inspect.signature(plan).parameters:
            if parameter in _OPTIONS:
                plan_parser.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
                )
        plan_parser.add_argument(
            "--save", help="write the whole result as CSV to this new folder"
        )
        plan_parser.add_argument(
            "--rows", type=int, default=40, help="rows to print without --save"
        )
        plan_parser.set_defaults(plan=plan)

    watch_parser = add_command(
        "watch", "Keep monitors' tables up to date from a feed folder.", _run_monitors
    )
    watch_parser.add_argument("monitors", nargs="+", choices=MONITORS)
    watch_parser.add_argument(
        "--feed", required=True, help="folder with a subfolder of files per table"
    )
    watch_parser.add_argument("--output", **_OPTIONS["output"])
    watch_parser.add_argument(
        "--every", help="run until stopped, at an interval such as '1 minute'"
    )
    return parser
