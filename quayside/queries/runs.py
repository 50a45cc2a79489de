"""Config-driven runs that load multiple tables or sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.table_loads import load_by_config
from quayside.queries import inputs
from quayside.runtime import create_local_df, scratch_folder
from quayside.tasks import run_tasks


def config_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load reports for one run with a 1 November cutoff and two more with no cutoff."""
    config = inputs.CONFIGS / "table_loads.yml"
    root = scratch_folder(spark, "table-loads")
    reports = [
        (run_no, *report)
        for run_no, cutoff in enumerate([inputs.NOVEMBER, None, None], start=1)
        for report in load_by_config(
            spark, config, root, cutoff, {"data_dir": data_dir}
        )
    ]
    return create_local_df(
        spark,
        reports,
        "run_no int, table_name string, mark_before timestamp_ntz, n_written bigint,"
        " n_stored bigint",
    )


def all_sources_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest six sources in two attempts: run three tasks, then resume the run."""
    args = (
        spark,
        inputs.CONFIGS / "all_sources.yml",
        scratch_folder(spark, "run"),
        inputs.RUN_DATE,
    )
    run_tasks(
        *args, only=["database", "coffee", "json"], variables={"data_dir": data_dir}
    )
    return run_tasks(*args, variables={"data_dir": data_dir})
