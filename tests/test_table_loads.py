from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.operators.incremental import (
    HighWaterMark,
    describe_high_water_mark,
    incremental_filter,
)
from quayside.plans.compaction import compact
from quayside.plans.table_loads import (
    incremental_append,
    incremental_upsert,
    lookback_reload,
    repair_table,
)
from quayside.plans.totals import TotalsSpec, refresh_totals
from quayside.queries.sales import coffee_landing_compaction
from quayside.sinks.merge import replace_keys, upsert
from quayside.sinks.table import StoredTable
from tests.odd_rows import DST_GAP_TIMESTAMP
from tests.support import (
    all_stages,
    assert_rows,
    to_multiset,
    fail_first_task_attempt,
    create_df,
    get_query_plan,
    run_sql,
    stop_before,
    writing_stages,
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "key int, at int", *values)


@pytest.fixture
def table(spark, root):
    return StoredTable(spark, root)


def get_files_by_column(table, column):
    return dict(table.read_with_files().select(column, "_file").collect())


def test_table_does_not_exist_until_first_commit(spark, root, table, rows):
    with stop_before("_receipts"):
        table.append(rows((1, 1)))
    reopened = StoredTable(spark, root)
    assert not reopened.exists and reopened.mark("at") == HighWaterMark()
    with pytest.raises(FileNotFoundError):
        reopened.read()


def test_interrupted_append_is_not_visible_and_recovers_on_retry(
    spark, root, table, rows
):
    source_rows = [(1, 1), (2, 2), (2, 2), (3, 3)]
    incremental_append(rows(source_rows[0]), table, "at")
    with stop_before("_receipts"):
        incremental_append(rows(source_rows[-1]), table, "at")

    reopened = StoredTable(spark, root)
    assert_rows(reopened.read(), source_rows[:1])
    assert incremental_append(rows(*source_rows), reopened, "at") == (1, 3)
    assert incremental_append(rows(*source_rows), reopened, "at") == (3, 0)
    assert_rows(StoredTable(spark, root).read(), source_rows)
    interrupted_load_path, empty_load_path = reopened.unused_paths()
    assert_rows(spark.read.parquet(interrupted_load_path), source_rows[-1:])
    assert_rows(spark.read.parquet(empty_load_path), [])


def test_reads_use_snapshot_isolation(table, rows):
    table.append(rows((1, 1)))
    snapshot_df = table.read()
    table.replace(rows())
    assert_rows(snapshot_df, [(1, 1)])
    assert_rows(table.read(), [])


def test_write_from_stale_snapshot_fails(spark, root, table, rows):
    StoredTable(spark, root).append(rows((1, 1)))
    with pytest.raises(FileExistsError, match="another run"):
        table.append(rows((1, 1)))
    assert_rows(StoredTable(spark, root).read(), [(1, 1)])


def test_append_matches_columns_by_name_and_rejects_type_mismatch(table, rows):
    table.append(rows((1, 2)))
    table.append(rows((3, 4)).select("at", "key"))
    with pytest.raises(ValueError, match="columns differ"):
        table.append(rows((5, 6)).withColumn("at", F.lit("text")))
    assert_rows(table.read(), [(1, 2), (3, 4)])


def test_append_with_new_column_evolves_schema(spark, root, table, rows):
    table.append(rows((1, 2)))
    table.append(rows((3, 4)).select(F.lit("web").alias("load"), "*"))
    assert_rows(StoredTable(spark, root).read(), [(1, 2, None), (3, 4, "web")])
    assert StoredTable(spark, root).added_by == {"key": 1, "at": 1, "load": 2}


def test_repair_reconciles_missing_changed_and_deleted_rows(table, rows):
    table.append(rows((1, 1), (2, 1), (3, 1), (None, 1)))
    source_df = rows((1, 1), (2, 9), (None, 1), (None, 1), (4, None))
    assert_rows(
        repair_table(source_df, table, ["key"]),
        [(2, 1, 1), (3, 0, 1), (4, 1, 0), (None, 2, 1)],
    )
    assert_rows(table.read(), source_df)
    assert repair_table(source_df, table, ["key"]).isEmpty()


def test_null_cursors_load_only_into_an_empty_table(table, rows):
    incremental_append(rows(), table, "at")
    incremental_append(rows((1, None)), table, "at")
    incremental_append(rows((1, None), (2, None), (3, -5)), table, "at")
    assert_rows(table.read(), [(1, None), (3, -5)])


@pytest.mark.parametrize(("keys", "caught"), [([], []), (["key"], [(2, 5)])])
def test_rows_at_high_water_mark_load_only_with_key_columns(table, rows, keys, caught):
    incremental_append(rows((1, 5), (None, 5)), table, "at", keys)
    incremental_append(
        rows((1, 5), (None, 5), (2, 5), (2, 5), (3, 4)), table, "at", keys
    )
    assert_rows(table.read(), [(1, 5), (None, 5), *caught])


def test_high_water_mark_preserves_microseconds_and_is_pushed_down(
    spark, table, capsys
):
    later_ts = DST_GAP_TIMESTAMP.replace(microsecond=2)
    table.append(
        create_df(spark, "at timestamp_ntz", (DST_GAP_TIMESTAMP,), (later_ts,), (None,))
    )
    incremental_df = incremental_filter(table.read(), "at", DST_GAP_TIMESTAMP)
    assert table.mark("at").value == later_ts
    assert "GreaterThan(at,2025-10-05T02:30:00.000001)" in get_query_plan(
        incremental_df, capsys
    )
    assert_rows(incremental_df, [(later_ts,)])
    assert incremental_filter(table.read(), "at", None).count() == 3


def test_high_water_mark_lookup_skips_older_loads(spark, root, table, rows):
    incremental_append(rows((1, 1)), table, "at")
    older_files = list(Path(root).rglob("*.parquet"))
    incremental_append(rows((2, 2)), table, "at")
    for file in older_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"no longer Parquet")
    assert StoredTable(spark, root).mark("at") == HighWaterMark(2, has_rows=True)


def test_high_water_mark_stays_correct_after_non_incremental_writes(table, rows):
    incremental_append(rows((9, 5)), table, "at")
    incremental_append(rows((2, 7)), table, "at")
    assert table.mark("key").value == 9
    replace_keys(table, rows((2, 0)).select("key"), rows((2, 1)))
    assert table.mark("at").value == 5
    table.append(rows((3, 8)))
    assert table.mark("at").value == 8


def test_empty_table_has_null_high_water_mark(rows):
    assert_rows(describe_high_water_mark(rows(), "at"), [(None, 0, 0, 0)])


def test_upsert_rewrites_only_files_with_matching_keys(spark, root, rows):
    table = StoredTable(spark, f"{root}/odd [name] 100%")
    table.append(rows((1, 1), (2, 1)).coalesce(1))
    table.append(rows((3, 1), (None, 5)))
    files_before = get_files_by_column(table, "key")
    upsert(table, rows((1, 2), (None, 4), (4, 1)), ["key"], ["at"])
    assert_rows(table.read(), [(1, 2), (2, 1), (3, 1), (None, 5), (4, 1)])
    assert [
        key
        for key, file in get_files_by_column(table, "key").items()
        if file == files_before.get(key)
    ] == [3]


def test_upsert_of_recent_keys_rewrites_few_files(spark, table, configure):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    upsert(table, spark.range(32_000).withColumn("at", F.lit(1)), ["id"], ["at"])
    upsert(
        table, spark.range(31_500, 32_100, 5).withColumn("at", F.lit(2)), ["id"], ["at"]
    )
    assert len(table.unused_paths()) <= 2 and table.read().count() == 32_020


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_scattered_updates_preserve_key_clustering(
    spark, table, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    upsert(table, spark.range(32_000).withColumn("at", F.lit(1)), ["id"], ["at"])
    upsert(
        table, spark.range(0, 32_000, 500).withColumn("at", F.lit(2)), ["id"], ["at"]
    )
    assert (
        table.read_with_files().filter("id > 31500").select("_file").distinct().count()
        == 1
    )
    assert_rows(table.read().groupBy("at").count(), [(1, 31_936), (2, 64)])


@pytest.mark.parametrize("few_changes, n_shuffles", [(4, 2), (3, 4)])
def test_small_upsert_uses_fewer_shuffles(
    spark, table, rows, monkeypatch, few_changes, n_shuffles
):
    monkeypatch.setattr("quayside.sinks.merge._FEW_CHANGES", few_changes)
    table.append(rows((1, 1), (2, 1), (None, 5)))
    with all_stages(spark) as stages:
        upsert(
            table, rows((1, 2), (1, 3), (None, 4), (4, 1)), ["key"], ["at"], n_changes=4
        )
    assert sum(stage.shuffleWriteRecords() > 0 for stage in stages) == n_shuffles
    assert_rows(table.read(), [(1, 3), (2, 1), (None, 5), (4, 1)])


def test_expire_deletes_only_unused_files_from_current_run(
    spark, root, table, rows, monkeypatch
):
    table.append(rows((1, 1)).coalesce(1))
    monkeypatch.setattr("quayside.sinks.table._own_folders", set())
    for key in (2, 3):
        table.replace(rows((key, 1)).coalesce(1))
    table.expire()
    assert_rows(
        spark.read.parquet(*map(str, Path(root).rglob("*.parquet"))), [(1, 1), (3, 1)]
    )


def test_superseded_files_are_not_opened(spark, root, table):
    table.append(spark.range(0, 2, numPartitions=2))
    upsert(table, spark.range(1), ["id"], ["id"])
    (superseded_path,) = table.unused_paths()
    # Corrupt the file so that any attempt to read it fails.
    Path(superseded_path).write_bytes(b"no longer Parquet")
    assert_rows(StoredTable(spark, root).read(), [(0,), (1,)])


def test_deleting_unused_files_causes_no_data_loss(spark, root):
    def create_string_key_df(at, *keys):
        return create_df(spark, "key string, at int", *((key, at) for key in keys))

    keys = ["it's", "a b/é", "${x}\\", "50%"]
    upsert(
        StoredTable(spark, root, ["key"]),
        create_string_key_df(1, *keys),
        ["key"],
        ["at"],
    )
    for changed_keys in (keys[:1], keys[1:3]):
        table = StoredTable(spark, root, ["key"])
        upsert(table, create_string_key_df(2, *changed_keys), ["key"], ["at"])
        assert table.read().count() == 4
        for path in table.unused_paths():
            Path(path).unlink(missing_ok=True)
        assert len(list(Path(root).rglob("*.parquet"))) == 4
    assert_rows(StoredTable(spark, root).read(), zip(keys, [2, 2, 2, 1]))


def test_task_retry_does_not_duplicate_rows(spark, table):
    assert (
        table.append(fail_first_task_attempt(spark.range(0, 50_000, numPartitions=2)))
        == 50_000
    )
    assert_rows(table.read(), spark.range(50_000))


def test_deletes_and_reinserts_are_idempotent(table, rows):
    changes = [(1, 1), (2, 3), (1, 4), (1, 5), (2, 6)]
    for n_changes, expected in [
        (2, changes[:2]),
        (3, [(2, 3)]),
        (5, [(1, 5)]),
        (5, [(1, 5)]),
    ]:
        incremental_upsert(
            rows(*changes[:n_changes]), table, "at", ["key"], F.col("at") % 2 == 0
        )
        assert_rows(table.read(), expected)


def test_incremental_upsert_scans_source_once(spark, table):
    updates_df = spark.range(100).selectExpr("id * 200 AS id", "2 AS at")
    source_df = spark.range(20_000).withColumn("at", F.lit(1)).union(updates_df)
    incremental_upsert(source_df.filter("at = 1"), table, "at", ["id"])
    # Block predicate pushdown so that every scan counts all source rows.
    no_pushdown_df = source_df.mapInArrow(lambda batches: batches, source_df.schema)
    with all_stages(spark) as stages:
        incremental_upsert(no_pushdown_df, table, "at", ["id"])
    # Allow one source scan plus table scans for the high-water mark, keys and unchanged rows.
    assert 20_000 < sum(stage.inputRecords() for stage in stages) < 4.1 * 20_000
    assert_rows(table.read().groupBy("at").count(), [(1, 19_900), (2, 100)])


def test_incremental_upsert_handles_nulls_duplicates_and_no_new_rows(table, rows):
    unchanged_rows = [(1, None), (1, None)]
    table.append(rows(*unchanged_rows, (2, None), (2, None), (None, None)).coalesce(1))
    source_df = rows((2, 1), (2, 1), (None, 2), (None, 3), (3, None))
    for batch_df in (source_df, source_df, rows()):
        incremental_upsert(batch_df, table, "at", ["key"])
        assert_rows(table.read(), [*unchanged_rows, (2, 1), (None, 3)])


def test_replace_keys_deletes_keys_without_replacement_rows(table, rows):
    table.append(rows((1, 1), (1, 2), (2, 1), (3, 1)).coalesce(1))
    replace_keys(table, rows((1, 0), (2, 0)).select("key"), rows((1, 9)))
    assert_rows(table.read(), [(1, 9), (3, 1)])


def test_lookback_reload_preserves_older_partitions(spark, root):
    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    lookback_reload(
        create_df(spark, "day date, n int", (first_day, 1), (second_day, 1), (None, 1)),
        root,
        "day",
        None,
    )
    files_before = set(Path(root, "day=2025-01-01").iterdir())
    result_df = lookback_reload(
        create_df(spark, "day date, n int", (first_day, 2), (second_day, 2)),
        root,
        "day",
        second_day,
    )
    assert_rows(result_df, [(first_day, 1), (second_day, 2)])
    assert set(Path(root, "day=2025-01-01").iterdir()) == files_before


def test_lookback_reload_clears_partitions_missing_from_source(spark, root):
    days = [date(2025, 1, day) for day in (1, 2, 3)]
    lookback_reload(
        create_df(spark, "day date, n int", *((day, 1) for day in days)),
        root,
        "day",
        None,
    )
    result_df = lookback_reload(
        create_df(spark, "day date, n int", (days[2], 2)), root, "day", days[1]
    )
    assert_rows(result_df, [(days[0], 1), (days[2], 2)])


def test_refresh_totals_recovers_from_interruption_and_skips_unchanged_partitions(
    spark, root
):
    spec = TotalsSpec(
        "id",
        "at",
        F.col("price") > 0,
        {"day": F.col("day")},
        "n",
        {"sum": F.col("price")},
    )
    changes = [
        (1, 1, "mon", 5),
        (2, 2, "tue", 7),
        (3, 3, "wed", 1),
        (2, 4, "wed", 8),
        (3, 5, "wed", 0),
    ]

    def refresh(n_changes):
        summary = StoredTable(spark, f"{root}/summary", partition_by=["day"])
        source_df = create_df(
            spark, "id int, at int, day string, price int", *changes[:n_changes]
        )
        refresh_totals(source_df, spec, StoredTable(spark, f"{root}/ledger"), summary)
        return summary

    files_before = get_files_by_column(refresh(3), "day")
    with stop_before("summary/_receipts"):
        refresh(4)
    summary = refresh(5)
    assert_rows(summary.read(), [("mon", 1, 5), ("wed", 1, 8)])
    assert get_files_by_column(summary, "day")["mon"] == files_before["mon"]


def test_compaction_respects_target_size_and_recovers_from_interruption(
    spark, root, table
):
    source_df = spark.range(0, 24_000, numPartitions=24).selectExpr(
        "id", "md5(string(id)) AS text"
    )
    is_upper_half = F.col("id") >= 12_500
    table.append(source_df)
    with stop_before("_receipts"):
        compact(table, "half", is_upper_half, target_bytes=200_000)

    table = StoredTable(spark, root)
    assert compact(table, "half", is_upper_half, target_bytes=200_000) == 24
    file_sizes = get_files_by_column(table, "_file_bytes")
    assert 4 <= len(file_sizes) <= 6 and max(file_sizes) < 250_000
    assert compact(table, "half", is_upper_half, target_bytes=200_000) == 0
    assert_rows(table.read(), source_df)
    assert compact(table, "half", F.when(F.col("id") > 100, True)) == len(file_sizes)
    assert_rows(table.read(), source_df)


def test_compaction_repartitions_large_files_and_skips_compacted_partitions(
    spark, root
):
    table = StoredTable(spark, root, ["day"])
    week = F.floor(F.col("day") / 7)
    source_df = spark.range(0, 1400, numPartitions=1).selectExpr(
        "id", "int(id / 100) AS day"
    )
    table.append(source_df.filter("day < 13"))
    assert compact(table, "week", week, target_bytes=1000) == 13
    first_week_files = {
        file for day, file in get_files_by_column(table, "day").items() if day < 7
    }
    table.append(source_df.filter("day = 13"))
    compact(table, "week", week, target_bytes=1000)
    table.expire()
    files_by_day = get_files_by_column(table, "day")
    assert all(f"/week={day // 7}/" in file for day, file in files_by_day.items())
    assert first_week_files < set(files_by_day.values()) and not list(
        Path(root).rglob("day=*")
    )
    assert_rows(StoredTable(spark, root).read(), source_df)


def test_compaction_streams_rows_with_one_task_per_output_file(spark, root):
    table = StoredTable(spark, root, ["day"])
    source_df = spark.range(0, 2100, numPartitions=1).selectExpr(
        "id", "int(id / 100) AS day"
    )
    table.append(source_df)
    with writing_stages(spark) as stages:
        compact(table, "week", F.floor(F.col("day") / 7))
    assert sum(stage.peakExecutionMemory() for stage in stages) == 0
    assert sum(stage.numTasks() for stage in stages) == 3
    assert_rows(table.read(), source_df)


def test_compaction_preserves_partition_values_that_need_escaping(spark, root):
    shops = [
        "a/b",
        "../c",
        "50%",
        "%2F",
        "x=y:z",
        "it's #1?",
        "[*]{^}\\",
        "a b+c",
        "a\tb",
        None,
    ]
    source_df = create_df(spark, "id int, shop string", *enumerate(shops))
    table = StoredTable(spark, root, ["shop"])
    for _ in range(2):
        table.append(source_df)
    partition_dirs = {folder.name for folder in Path(root).glob("*/shop=*")}
    assert compact(table, "shop", F.col("shop")) == 2 * len(shops)
    table.expire()
    assert sorted(folder.name for folder in Path(root).glob("*/shop=*")) == sorted(
        partition_dirs
    )
    assert compact(table, "shop", F.col("shop")) == 0
    assert_rows(StoredTable(spark, root).read(), source_df.union(source_df))


def test_daily_files_are_compacted_by_month(spark, data_dir):
    months = list(to_multiset(coffee_landing_compaction(spark, data_dir)))
    _, expected = run_sql(
        data_dir,
        """SELECT date_trunc('month', recorded_at)::DATE, count(*),
                  count(DISTINCT recorded_at::DATE), max(recorded_at)
           FROM coffee_sales GROUP BY 1""",
    )
    assert_rows([month[:4] for month in months], expected)
    assert all(
        files_before >= n_days and files_after == 1
        for _, _, n_days, _, files_before, files_after in months
    )
