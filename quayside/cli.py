"""Command-line interface: ``python -m quayside CONFIG --root FOLDER``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from quayside.config import read_config
from quayside.plans.database_exports import ingest_by_config
from quayside.plans.table_loads import load_by_config
from quayside.tasks import run_tasks


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    variables = dict(pair.partition("=")[::2] for pair in args.set)
    try:
        settings = read_config(args.config, variables)
    except (OSError, ValueError) as exc:
        parser.error(str(exc))
    tables = settings.get("source", {}).get("table")
    if "tasks" not in settings and not tables:
        parser.error(f"{args.config} has neither tasks nor a list source.table")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("quayside").getOrCreate()
    run_args = spark, args.config, args.root
    if "tasks" in settings:
        report = run_tasks(*run_args, args.date, args.only, variables)
        report.show(len(settings["tasks"]), truncate=False)
    elif isinstance(tables[0], Mapping):
        for result in load_by_config(*run_args, variables=variables):
            print(
                f"{result.table_name}: wrote {result.n_written} rows, holds {result.n_stored}"
            )
    else:
        manifest = ingest_by_config(*run_args, args.date, variables)
        manifest.drop("column_names").show(len(tables), truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside",
        description="Run a config's tasks. Without tasks, export the tables that source.table"
        " names, or load them if it gives each a mode.",
    )
    parser.add_argument("config", help="a YAML or JSON file")
    parser.add_argument(
        "--root", required=True, help="the folder that receives all outputs"
    )
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=date.today(),
        help="run date (default: today)",
    )
    parser.add_argument(
        "--only", nargs="+", metavar="TASK", help="run just these tasks"
    )
    parser.add_argument(
        "--set",
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="fill ${NAME} in the config",
    )
    return parser
