"""A Parquet table whose loads are committed atomically.

A plain append can fail halfway, exposing partial data to readers and advancing the high-water mark
past rows that were never written. Each load is therefore written to a new folder, and is committed
only once a small manifest in ``_receipts`` references it::

    <table>/_load=000002-5f1c09aa/part-*.parquet
    <table>/_receipts/000002.json

The latest manifest lists the folders that make up the table, and the files in them that later
loads have superseded. Loads never move or delete files, so this also works on object stores, and
a previously read DataFrame remains a consistent snapshot until `StoredTable.expire` is called.
"""

from __future__ import annotations

import logging
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.columns import column, quoted
from quayside.operators.incremental import HighWaterMark, get_high_water_mark
from quayside.runtime import (
    observe_row_count,
    create_local_df,
    parallelism,
    run_concurrently,
    create_writer,
)
from quayside.storage import paths

log = logging.getLogger(__name__)

# A data file's path relative to the table root. Filters on it prune files without opening them.
_FILE_PATH_EXPR = (
    "concat('_load=', substring_index(_metadata.file_path, '/_load=', -1))"
)

# The last committed position in each of a table's named inputs, such as a stream's batch number.
Progress = Mapping[str, int]

# The load folders created by this run. Nothing outside them is ever deleted.
_own_folders: set[str] = set()


class _LoadMetadata(NamedTuple):
    folder: str
    partition_by: list[str]
    superseded: list[str]
    # A column whose values in this load are greater than or equal to all those in earlier loads.
    cursor: str | None = None


class StoredTable:
    """A handle to a table that may not exist yet. Write methods return a row count.

    A handle sees the snapshot from when it was opened, plus its own loads. If another writer has
    committed since, the handle's next load fails instead of building on a stale snapshot.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.load_no = 0
        self.schema: StructType | None = None
        self.progress: Progress = {}
        # Maps each column to the number of the load that added it.
        self.added_by: Mapping[str, int] = {}
        self._loads: list[_LoadMetadata] = []
        self._folders: set[str] = set()
        self._scan: DataFrame | None = None
        if latest_load_no := self._find_newest():
            self._adopt(
                latest_load_no,
                paths.read_json(spark, self._receipt_path(latest_load_no)),
            )

    @property
    def exists(self) -> bool:
        return self.schema is not None

    def read(self, files: Collection[str] | None = None) -> DataFrame:
        """Read all committed rows, or only those in ``files``."""
        df = self.read_with_files()
        if files is not None:
            df = df.filter(_in_files("_file", files))
        return df.drop("_file", "_file_bytes")

    def read_with_files(self) -> DataFrame:
        """Like `read`, but include each row's ``_file`` and that file's size, ``_file_bytes``."""
        if not self.exists:
            raise FileNotFoundError(f"no load of {self.path} has finished")
        if self._scan is None:
            self._scan = (
                self._scan_loads(self._loads) if self._loads else self._no_rows()
            )
        return self._scan

    def folder_of(self, file: str) -> str:
        """Return the folder in the manifest that contains the given ``_file``."""
        load_dir, child, *_ = unquote(file).split("/")
        return load_dir if load_dir in self._folders else f"{load_dir}/{child}"

    def partitions_like(self, df: DataFrame) -> Column:
        """Build a filter that prunes the scan to the partitions present in ``df``."""
        partition_cols = [name for name in self.partition_by if name in df.columns]
        if not partition_cols:
            return F.lit(True)
        partition_hash = F.xxhash64(*map(column, partition_cols))
        # Collects only one value per table partition.
        return partition_hash.isin(
            [value for (value,) in df.select(partition_hash).distinct().collect()]
        )

    def mark(self, cursor: str) -> HighWaterMark:
        """Return the high-water mark, scanning only from the last intact `advance` load onward."""
        if not self._loads:
            return HighWaterMark()
        intact_flags = [
            load.cursor == cursor and not load.superseded for load in self._loads
        ]
        start = max(
            (index for index, is_intact in enumerate(intact_flags) if is_intact),
            default=0,
        )
        return get_high_water_mark(self._scan_loads(self._loads[start:]), cursor)

    def advance(self, df: DataFrame, cursor: str) -> int:
        """Append rows, all of which must be at or above the table's high-water `mark`."""
        return self._load(self._loads, self._conform(df), {}, cursor)

    def append(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Append rows, creating the table if needed. New columns are null in existing rows."""
        return self.rewrite([], df, progress)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table's data and schema with ``df``."""
        return self._load([], df, {})

    def rewrite(
        self, files: Collection[str], df: DataFrame, progress: Progress | None = None
    ) -> int:
        """Replace all rows in ``files`` with ``df``."""
        return self._load(self._loads_without(files), self._conform(df), progress or {})

    def repack(
        self,
        folders: Collection[str],
        partitions: Mapping[str, DataFrame],
        partition_col: str,
    ) -> None:
        """Replace ``folders`` with ``partitions``, each written to ``<partition_col>=<value>``.

        Partitions are written concurrently, each directly to its folder. A partitioned write of
        their union would sort every row in memory, and Spark might assign them all to one task.
        """
        load_dir = self._new_folder()

        def write_partition(value: str) -> _LoadMetadata:
            folder = f"{load_dir}/{paths.format_partition_dir(partition_col, value)}"
            create_writer(partitions[value].drop(partition_col)).parquet(
                f"{self.path}/{folder}"
            )
            return _LoadMetadata(folder, [partition_col], [])

        new_loads = run_concurrently(
            self.spark, write_partition, sorted(partitions), parallelism(self.spark)
        )
        retained_loads = [load for load in self._loads if load.folder not in folders]
        self._issue_receipt(retained_loads + new_loads, self.schema, {})

    def expire(self) -> None:
        """Delete the `unused_paths` that were written by this run."""
        for path in self.unused_paths():
            load_dir = path.removeprefix(f"{self.path}/").split("/")[0]
            if f"{self.path}/{load_dir}" in _own_folders:
                fs, hadoop_path = paths.get_hadoop_fs_and_path(self.spark, path)
                fs.delete(hadoop_path, True)
                _own_folders.discard(path)

    def unused_paths(self) -> list[str]:
        """List paths eligible for cleanup: superseded files and folders, and aborted loads."""
        in_use = {folder.split("/")[0] for folder in self._folders}
        folders = [
            name
            for name in paths.list_directory(self.spark, self.path)
            if name.startswith("_load=") and name not in in_use
            if int(name.removeprefix("_load=").split("-")[0]) <= self.load_no
        ]
        files = [unquote(file) for load in self._loads for file in load.superseded]
        return [f"{self.path}/{name}" for name in folders + files]

    def _new_folder(self) -> str:
        folder = f"_load={self.load_no + 1:06d}-{uuid.uuid4().hex[:8]}"
        _own_folders.add(f"{self.path}/{folder}")
        return folder

    def _loads_without(self, files: Collection[str]) -> list[_LoadMetadata]:
        """Return the loads with ``files`` marked superseded, dropping any with no active files."""
        replaced_by_folder = defaultdict(set)
        for file in files:
            replaced_by_folder[self.folder_of(file)].add(file)
        retained_loads = []
        for load in self._loads:
            if load.folder not in replaced_by_folder:
                retained_loads.append(load)
                continue
            file_uris = self._scan_alike([load]).inputFiles()
            existing_files = {uri[uri.rindex("/_load=") + 1 :] for uri in file_uris}
            # Stop tracking superseded files that have already been deleted.
            superseded = replaced_by_folder[load.folder] | existing_files.intersection(
                load.superseded
            )
            if existing_files - superseded:
                retained_loads.append(load._replace(superseded=sorted(superseded)))
        return retained_loads

    def _load(
        self,
        retained_loads: list[_LoadMetadata],
        df: DataFrame,
        progress: Progress,
        cursor: str | None = None,
    ) -> int:
        load = _LoadMetadata(self._new_folder(), self.partition_by, [], cursor)
        observed_df, get_count = observe_row_count(df)
        create_writer(observed_df).parquet(
            f"{self.path}/{load.folder}", partitionBy=load.partition_by
        )
        n_rows = get_count()
        self._issue_receipt(
            [*retained_loads, load] if n_rows else retained_loads, df.schema, progress
        )
        log.info("load %d of %s wrote %d rows", self.load_no, self.path, n_rows)
        return n_rows

    def _issue_receipt(
        self, loads: list[_LoadMetadata], schema: StructType, progress: Progress
    ) -> None:
        added_by = {
            name: self.added_by.get(name, self.load_no + 1) for name in schema.names
        }
        if self.exists and (
            new_columns := [name for name in added_by if name not in self.added_by]
        ):
            log.info(
                "load %d of %s adds the columns %s",
                self.load_no + 1,
                self.path,
                new_columns,
            )
        manifest = {
            "added_by": added_by,
            "progress": {**self.progress, **progress},
            "loads": [load._asdict() for load in loads],
            "schema": schema.jsonValue(),
        }
        paths.create_json(self.spark, self._receipt_path(self.load_no + 1), manifest)
        self._adopt(self.load_no + 1, manifest)

    def _adopt(self, load_no: int, manifest: Mapping[str, Any]) -> None:
        self.load_no, self.progress = load_no, manifest["progress"]
        self.schema = StructType.fromJson(manifest["schema"])
        self._loads, self._scan = [
            _LoadMetadata(**load) for load in manifest["loads"]
        ], None
        self._folders = {load.folder for load in self._loads}
        self.added_by = manifest.get("added_by") or dict.fromkeys(self.schema.names, 1)

    def _find_newest(self) -> int:
        """Find the latest load number by exponential search, as manifest numbers have no gaps."""

        def is_uncommitted(load_no: int) -> bool:
            return not paths.exists(self.spark, self._receipt_path(load_no))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        if not self.exists:
            return df
        table_dtypes = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        if mismatched := table_dtypes.items() - set(df.dtypes):
            raise ValueError(
                f"the columns differ from {self.path} in {sorted(mismatched)}"
            )
        return df.selectExpr(*map(quoted, table_dtypes | dict(df.dtypes)))

    def _scan_loads(self, loads: Sequence[_LoadMetadata]) -> DataFrame:
        loads_by_layout = defaultdict(list)
        for load in loads:
            loads_by_layout[tuple(load.partition_by)].append(load)
        return reduce(DataFrame.union, map(self._scan_alike, loads_by_layout.values()))

    def _scan_alike(self, loads: Sequence[_LoadMetadata]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(
            *(paths.escape_glob(f"{self.path}/{load.folder}") for load in loads)
        )
        superseded = [file for load in loads for file in load.superseded]
        return df.filter(~_in_files(_FILE_PATH_EXPR, superseded)).selectExpr(
            *map(quoted, self.schema.names),
            f"{_FILE_PATH_EXPR} _file",
            "_metadata.file_size _file_bytes",
        )

    def _no_rows(self) -> DataFrame:
        ddl = self.schema.toNullable().toDDL()
        return create_local_df(
            self.spark, [], f"{ddl}, _file string, _file_bytes bigint"
        )

    def _receipt_path(self, load_no: int) -> str:
        return f"{self.path}/_receipts/{load_no:06d}.json"


def _in_files(expression: str, files: Collection[str]) -> Column:
    """Build a SQL ``IN`` filter, since ``Column.isin`` would call the JVM once per file.

    The file names are already URL-encoded.
    """
    in_list = ", ".join(f"'{file}'" for file in files)
    return F.expr(f"{expression} IN ({in_list})" if files else "false")
