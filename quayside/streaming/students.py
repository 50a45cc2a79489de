"""Streaming ingestion that flattens JSON files of school marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quayside.datasets.school_marks import parse_class_files, extract_students
from quayside.runtime import parallelism, staged
from quayside.sinks.merge import filter_new_keys
from quayside.sinks.table import StoredTable
from quayside.streaming.inbox import build_foreach_batch_writer

_FILE_COLUMNS = ["file_id", "shape", "arrived_at"]
_COUNT_COLUMN_BY_TABLE = {
    "files": "n_files",
    "quarantine": "n_quarantined",
    "students": "n_students",
}


def ingest_students(files: DataFrame, folder: str, checkpoint: str) -> DataStreamWriter:
    """Append to three tables under ``folder``: ``students``, ``quarantine`` and ``files``.

    The ``files`` table tracks processed files, and any ``file_id`` already in it is skipped. It is
    written last, and the other two tables record its load number, so a batch that fails between
    writes can be retried without duplicating rows.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        processed_files, quarantine, students = (
            StoredTable(spark, f"{folder}/{n}") for n in _COUNT_COLUMN_BY_TABLE
        )
        if processed_files.exists:
            batch_df = filter_new_keys(batch_df, processed_files.read(), ["file_id"])
        is_malformed = F.col("document").isNull()
        repartitioned_df = batch_df.repartition(parallelism(spark), "file_id")
        parsed_df = parse_class_files(repartitioned_df.dropDuplicates(["file_id"]))
        load_no = processed_files.load_no + 1
        with staged(
            parsed_df.withColumn("body", F.when(is_malformed, F.col("body")))
        ) as classes_df:
            for table, output_df in (
                (students, extract_students(classes_df, *_FILE_COLUMNS)),
                (
                    quarantine,
                    classes_df.filter(is_malformed).select(*_FILE_COLUMNS, "body"),
                ),
            ):
                if table.progress.get("files", 0) < load_no:
                    table.append(output_df, progress={"files": load_no})
            processed_files.append(classes_df.select(*_FILE_COLUMNS))

    return build_foreach_batch_writer(files, process_batch, checkpoint)


def summarize_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each of the three tables by ``shape`` and ``arrival_date``."""
    files_df, quarantine_df, students_df = (
        StoredTable(spark, f"{folder}/{name}")
        .read()
        .select(*_FILE_COLUMNS, F.lit(name).alias("output"))
        for name in _COUNT_COLUMN_BY_TABLE
    )
    return (
        files_df.union(quarantine_df)
        .union(students_df)
        .groupBy("shape", F.col("arrived_at").cast("date").alias("arrival_date"))
        .agg(
            *(
                F.count_if(F.col("output") == name).alias(count_col)
                for name, count_col in _COUNT_COLUMN_BY_TABLE.items()
            )
        )
    )
