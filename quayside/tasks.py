"""Resumable task runner that provides a single entry point for all source types."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.config import (
    Config,
    Settings,
    open_bucket,
    open_database,
    open_feeds,
    open_files,
    read_config,
)
from quayside.datasets import school_marks
from quayside.functions.text import decode_utf8
from quayside.plans import (
    feed_downloads,
    feed_landing,
    json_exports,
    object_loads,
    workbook_loads,
)
from quayside.plans.database_exports import ingest_by_catalog, ingest_by_config
from quayside.plans.table_loads import load_by_config
from quayside.runtime import create_local_df, run_concurrently, ensure_parallelism
from quayside.sinks.mirror import ObjectMirror
from quayside.sinks.zone import LandingZone
from quayside.sources.feeds import VERSION_KEY
from quayside.storage import paths

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _TaskContext:
    spark: SparkSession
    name: str
    settings: Settings
    root: str
    run_date: date

    @property
    def source(self) -> Settings:
        return self.settings["source"]

    @property
    def prefix(self) -> str:
        return self.source.get("prefix", "")


def run_tasks(
    spark: SparkSession,
    config: Config,
    root: str,
    run_date: date,
    only: Collection[str] | None = None,
    variables: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the configured ``tasks``, or those named in ``only``, concurrently as one attempt.

    Completed tasks are recorded under ``<root>/_runs/<date>/``. A later attempt for the same date
    skips them and reruns the rest, which is safe because every task kind is idempotent. Returns
    one row per completed task: ``task``, the ``n_rows`` in its output, and the ``attempt_no``
    that wrote it.
    """
    tasks = read_config(config, variables)["tasks"]
    for name, task in tasks.items():
        if task.get("kind") not in _TASK_HANDLERS:
            raise ValueError(
                f"task {name} needs a kind, one of {', '.join(_TASK_HANDLERS)}"
            )
    if unknown_tasks := set(only or ()) - set(tasks):
        raise ValueError(f"the config has no task {', '.join(sorted(unknown_tasks))}")

    state_dir = f"{root}/_runs/{run_date.isoformat()}"
    attempt_no = 1 + sum(
        n.endswith(".json")
        for n in paths.list_directory(spark, f"{state_dir}/attempts")
    )
    selected_tasks = [name for name in tasks if only is None or name in only]
    paths.create_json(
        spark, f"{state_dir}/attempts/{attempt_no}.json", {"tasks": selected_tasks}
    )

    def run_task_if_pending(name: str) -> tuple | None:
        result_path = f"{state_dir}/finished/{paths.sanitize_path_segment(name)}.json"
        if paths.exists(spark, result_path):
            log.info("task %s has already finished", name)
            result = paths.read_json(spark, result_path)
        elif name in selected_tasks:
            task = _TaskContext(spark, name, tasks[name], root, run_date)
            n_rows = _TASK_HANDLERS[task.settings["kind"]](task)
            result = {"n_rows": n_rows, "attempt_no": attempt_no}
            paths.create_json(spark, result_path, result)
            log.info("task %s finished with %d rows", name, n_rows)
        else:
            return None
        return name, result["n_rows"], result["attempt_no"]

    completed_tasks = filter(None, run_concurrently(spark, run_task_if_pending, tasks))
    return create_local_df(
        spark, completed_tasks, "task string, n_rows bigint, attempt_no int"
    )


def _run_database_export(task: _TaskContext) -> int:
    if "table" in task.source:
        manifest_df = ingest_by_config(
            task.spark, task.settings, task.root, task.run_date
        )
    else:
        database = open_database(task.spark, task.source["database"])
        manifest_df = ingest_by_catalog(
            database, task.root, task.run_date, task.source.get("schema")
        )
    return manifest_df.agg(F.sum("n_rows")).first()[0] or 0


def _run_table_loads(task: _TaskContext) -> int:
    return sum(
        report.n_stored
        for report in load_by_config(task.spark, task.settings, task.root)
    )


def _run_json_export(task: _TaskContext) -> int:
    files_df = open_files(task.spark, task.source, ".json")
    body = (
        F.col("body") if "body" in files_df.columns else decode_utf8(F.col("content"))
    )
    files_df = files_df.select(files_df.columns[0], body.alias("body"))
    schema = task.settings.get("schema")
    record_path = task.settings.get("record_path")
    if schema is None:
        exported_df = json_exports.export_inferred(files_df, task.root, task.name)
    elif record_path is None:
        exported_df = json_exports.export_flat(files_df, schema, task.root, task.name)
    else:
        meta = task.settings.get("meta", ())
        exported_df = json_exports.export_records(
            files_df, schema, record_path, task.root, task.name, meta
        )
    return exported_df.count()


def _run_students_load(task: _TaskContext) -> int:
    files_df = open_files(task.spark, task.source, ".json")
    if "body" not in files_df.columns:
        files_df = school_marks.as_class_files(files_df)
    folder = (
        f"{task.root}/destination/students/{paths.sanitize_path_segment(task.name)}"
    )
    return school_marks.load_students(files_df, folder).table.count()


def _run_sheet_export(task: _TaskContext) -> int:
    files_df = open_files(task.spark, task.source, ".xlsx")
    workbooks_df = files_df.select(files_df.columns[0], "content")
    export_sheet = workbook_loads.export_declared_sheet
    if task.settings.get("allow_missing_columns"):
        export_sheet = workbook_loads.export_converted_sheet
    sheet = task.settings["sheet"]
    types = task.settings["types"]
    return export_sheet(
        workbooks_df, sheet, types, task.root, task.settings.get("formats")
    ).count()


def _run_sheet_rows_load(task: _TaskContext) -> int:
    workbooks_df = open_files(task.spark, task.source, ".xlsx")
    sheets = task.settings["sheets"]
    return workbook_loads.load_rows(workbooks_df, sheets, task.root, task.name).count()


def _run_object_snapshot(task: _TaskContext) -> int:
    bucket = open_bucket(task.spark, task.source)
    return object_loads.full_load_snapshot(bucket, task.prefix, task.root).count()


def _run_object_dated_load(task: _TaskContext) -> int:
    bucket = open_bucket(task.spark, task.source)
    return object_loads.full_load_dated(
        bucket, task.prefix, task.root, task.run_date
    ).count()


def _run_object_sync(task: _TaskContext) -> int:
    mirror = ObjectMirror(
        task.spark, f"{object_loads.destination_folder(task.prefix, task.root)}/mirror"
    )
    object_loads.sync_objects(open_bucket(task.spark, task.source), task.prefix, mirror)
    return mirror.state().dropna(subset="digest").count()


def _run_object_download(task: _TaskContext) -> int:
    downloads = object_loads.download_folder(
        task.spark, task.source["root"], task.prefix, task.root
    )
    return downloads.listing("").count()


def _run_feed_download(task: _TaskContext) -> int:
    servers = open_feeds(task.spark, task.source)
    if "range" in task.settings:
        report_df = feed_downloads.download_range(
            servers, *task.settings["range"], task.root
        )
    else:
        report_df = feed_downloads.download_latest(servers, task.root)
        feed_downloads.unzip_latest(report_df, task.root)
    return report_df.filter("ok").count()


def _run_feed_landing(task: _TaskContext) -> int:
    servers = open_feeds(task.spark, task.source)
    zone = LandingZone(task.spark, task.root)
    if task.settings.get("repair"):
        feed_landing.repair_zone(servers, zone)
    if zone.versions().isEmpty():
        feed_landing.feed_backfill(
            servers, zone, task.settings.get("initial_versions", 10)
        )
    else:
        feed_landing.feed_incremental_load(servers, zone)
    if task.settings.get("fill_gaps"):
        feed_landing.fill_gaps(servers, zone)
    if "keep" in task.settings:
        feed_landing.apply_retention(zone, task.settings["keep"], delete_files=True)
    return zone.versions().count()


def _run_feed_import(task: _TaskContext) -> int:
    zone = LandingZone(task.spark, task.root)
    archives_df = ensure_parallelism(task.spark.read.parquet(task.source["archives"]))
    zone.land(archives_df.join(zone.versions(), VERSION_KEY, "left_anti"))
    return zone.versions().count()


# Maps each task kind to a handler that runs the task and returns its output row count.
_TASK_HANDLERS: dict[str, Callable[[_TaskContext], int]] = {
    "database_export": _run_database_export,
    "table_loads": _run_table_loads,
    "json_export": _run_json_export,
    "students": _run_students_load,
    "sheet_export": _run_sheet_export,
    "sheet_rows": _run_sheet_rows_load,
    "object_snapshot": _run_object_snapshot,
    "object_dated_load": _run_object_dated_load,
    "object_sync": _run_object_sync,
    "object_download": _run_object_download,
    "feed_download": _run_feed_download,
    "feed_landing": _run_feed_landing,
    "feed_import": _run_feed_import,
}
