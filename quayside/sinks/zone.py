"""The landing zone for versioned feeds: one folder per version, containing the raw archive.

    <root>/gtfs/feed_id=7/feed_version=938/feed.zip
    <root>/gtfs/_journal/

Executors write the archives, and the batch is then committed to the zone's journal. A version is
considered landed only after that commit. Finding the zone's contents therefore takes a scan of a
narrow table instead of a listing of millions of folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.columns import first_match
from quayside.operators.expand import expand_rows
from quayside.operators.groups import latest_per_key
from quayside.runtime import create_local_df, parallelism
from quayside.sinks.table import StoredTable
from quayside.sources.feeds import VERSION_KEY, is_successful_response
from quayside.storage import paths
from quayside.storage.blobs import Folder, list_files, read_files, write_files

_JOURNAL_SCHEMA = (
    "feed_id bigint, feed_version bigint, batch_no int, event string, http_status int,"
    " n_bytes bigint, digest string"
)
_ARCHIVE_PATH_PATTERN = r"\Afeed_id=(-?[0-9]+)/feed_version=(-?[0-9]+)/feed\.zip\z"


class LandingZone:
    """A handle to the landing zone under ``root``, which may not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/gtfs"
        self._journal = StoredTable(spark, f"{self.path}/_journal")
        self._own_batches: list[int] = []

    def journal(self) -> DataFrame:
        """Return all journal rows. Each ``event`` is ``loaded``, ``failed`` or ``removed``."""
        if not self._journal.exists:
            return create_local_df(self.spark, [], _JOURNAL_SCHEMA)
        return self._journal.read().to(StructType.fromDDL(_JOURNAL_SCHEMA))

    def versions(self) -> DataFrame:
        """Return each loaded version with its size, MD5 and the ``batch_no`` that last wrote it."""
        return self._last_changes().filter(F.col("event") == "loaded")

    def archives(self) -> DataFrame:
        """Return the loaded versions as responses, with the ``content`` of their stored files."""
        return self.with_content(self.versions()).drop("event")

    def with_content(self, events_df: DataFrame) -> DataFrame:
        """Add each loaded version's file ``content`` to journal rows, dropping size and digest."""
        path = F.when(F.col("event") == "loaded", archive_path())
        files_df = events_df.drop("n_bytes", "digest").withColumn("path", path)
        return read_files(files_df.repartition(parallelism(self.spark)), self.path)

    def land(self, responses_df: DataFrame) -> DataFrame:
        """Write the archives from successful responses and return the batch's journal rows.

        Landing an existing version overwrites it; other versions are unaffected.
        """
        path = F.when(is_successful_response(), archive_path()).alias("path")
        digest = F.when(is_successful_response(), F.md5("content")).alias("digest")
        files_df = responses_df.select(
            *VERSION_KEY, "http_status", "content", path, digest
        )
        event = F.when(F.col("path").isNotNull(), "loaded").otherwise("failed")
        batch_df = self._record(
            write_files(files_df, self.path).withColumn("event", event)
        )
        self._own_batches.append(self._journal.load_no)
        return batch_df

    def adopt(self, files_df: DataFrame) -> DataFrame:
        """Register archives that are already in place, given their ``n_bytes`` and ``digest``."""
        return self._record(files_df.withColumn("event", F.lit("loaded")))

    def remove(self, versions_df: DataFrame, delete_files: bool = False) -> DataFrame:
        """Mark versions as removed and return the batch's journal rows.

        With ``delete_files``, executors then delete any of their archives that this handle landed.
        The rest remain until the storage system expires the `unused_paths`.
        """
        loaded_df = self.versions()
        removed_df = self._record(
            versions_df.select(*VERSION_KEY, F.lit("removed").alias("event"))
        )
        if delete_files:
            self._delete_own(loaded_df.join(removed_df, VERSION_KEY, "left_semi"))
        return removed_df

    def unused_paths(self) -> DataFrame:
        """Return the ``path`` of each archive that was removed and not landed again."""
        removed_df = self._last_changes().filter(F.col("event") == "removed")
        return removed_df.select(
            F.concat(F.lit(f"{self.path}/"), archive_path()).alias("path")
        )

    def inventory(self) -> DataFrame:
        """List every version that has a file or is recorded as loaded or removed.

        ``n_bytes`` is its file size and ``recorded`` its latest journal entry; either may be null.
        """
        files_df = create_local_df(self.spark, [], "path string, n_bytes bigint")
        if paths.exists(self.spark, self.path):
            files_df = list_files(self.spark, self.path, "feed_id=")
        key_columns = {
            name: F.regexp_extract("path", _ARCHIVE_PATH_PATTERN, group).try_cast(
                "bigint"
            )
            for group, name in enumerate(VERSION_KEY, start=1)
        }
        archives_df = (
            files_df.withColumns(key_columns)
            .filter(F.col("path") == archive_path())
            .dropna()
        )
        entry = F.struct("event", "n_bytes", "digest").alias("recorded")
        recorded_df = self._last_changes().select(*VERSION_KEY, entry)
        return archives_df.select(*VERSION_KEY, "n_bytes").join(
            recorded_df, VERSION_KEY, "full"
        )

    def audit(self) -> DataFrame:
        """Reconcile files with the journal, returning each version's ``n_bytes`` and ``verdict``.

        A loaded version is ``ok``, ``missing`` or ``wrong_size``. A removed version is ``unused``
        while its file still exists, and ``expired`` afterwards. A file with no journal entry is
        ``unrecorded``.
        """
        size = F.col("n_bytes")
        is_removed = F.col("recorded.event") == "removed"
        verdict_rules = [
            ("unrecorded", F.col("recorded").isNull()),
            ("expired", is_removed & size.isNull()),
            ("unused", is_removed),
            ("missing", size.isNull()),
            ("wrong_size", size != F.col("recorded.n_bytes")),
        ]
        verdict = first_match(verdict_rules, "ok").alias("verdict")
        return self.inventory().select(*VERSION_KEY, size, verdict)

    def _delete_own(self, versions_df: DataFrame) -> None:
        folder = Folder(self.spark, self.path)

        def delete_file(path: str) -> list[tuple[str]]:
            folder.unwrite(path)
            return [(path,)]

        owned_df = versions_df.filter(F.col("batch_no").isin(self._own_batches))
        files_df = owned_df.select(archive_path().alias("path")).repartition(
            parallelism(self.spark)
        )
        expand_rows(
            files_df, ["path"], delete_file, "path string", folder.threads
        ).count()

    def _last_changes(self) -> DataFrame:
        changes_df = self.journal().filter(F.col("event") != "failed")
        return latest_per_key(changes_df, VERSION_KEY, ["batch_no"])

    def _record(self, events_df: DataFrame) -> DataFrame:
        batch_no = self._journal.load_no + 1
        entries_df = events_df.withColumn("batch_no", F.lit(batch_no))
        self._journal.append(entries_df.to(StructType.fromDDL(_JOURNAL_SCHEMA)))
        return self.journal().filter(F.col("batch_no") == batch_no)


def archive_path() -> Column:
    """Return a version's archive path, relative to the landing zone."""
    return F.format_string("feed_id=%d/feed_version=%d/feed.zip", *VERSION_KEY)
