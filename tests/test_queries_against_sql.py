"""Compare every built-in query that can be expressed in SQL with its reference SQL."""

import pytest

from quayside.queries import (
    databases,
    databases_sql,
    documents,
    documents_sql,
    feeds,
    feeds_sql,
    objects,
    objects_sql,
    runs,
    runs_sql,
    sales,
    sales_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    databases.db_table_read: databases_sql.ALL_CUSTOMERS,
    databases.db_query_read: databases_sql.CUSTOMER_CONTACTS,
    databases.invoices_after_mark: databases_sql.INVOICES_AFTER_MARK,
    databases.config_driven_export: databases_sql.CONFIG_MANIFEST,
    databases.catalog_driven_export: databases_sql.CATALOG_MANIFEST,
    databases.db_consistent_extract: databases_sql.SNAPSHOT_MANIFEST,
    databases.catalog_column_profile: databases_sql.COLUMN_PROFILES,
    databases.db_foreign_key_audit: databases_sql.ORPHANED_FOREIGN_KEYS,
    databases.invoice_lines_extract: databases_sql.INVOICE_LINES,
    databases.invoice_total_reconciliation: databases_sql.INVOICE_FINDINGS,
    databases.customer_identity_groups: databases_sql.IDENTITY_GROUPS,
    databases.employee_hierarchy_rollup: databases_sql.TEAM_TOTALS,
    documents.json_flat_export: documents_sql.FLAT_STUDENTS,
    documents.json_records_export: documents_sql.ROSTER_STUDENTS,
    documents.json_nested_export: documents_sql.NESTED_STUDENTS,
    documents.json_header_join_export: documents_sql.NESTED_STUDENTS,
    documents.json_header_flatten: documents_sql.DEEP_HEADERS,
    documents.json_all_shapes_load: documents_sql.ALL_STUDENTS,
    documents.json_file_validation: documents_sql.FILE_VALIDATION_RESULTS,
    documents.student_latest_upsert: documents_sql.LATEST_MARKS,
    documents.school_subject_summary: documents_sql.SUBJECT_SUMMARY,
    feeds.feed_latest_download: feeds_sql.LATEST_DOWNLOADS,
    feeds.feed_range_download: feeds_sql.RANGE_DOWNLOADS,
    feeds.feed_initial_load: feeds_sql.RECENT_ARCHIVES,
    feeds.feed_incremental_load: feeds_sql.LANDING_DECISIONS,
    feeds.feed_versioned_land: feeds_sql.BATCHED_ARCHIVES,
    feeds.feed_landed_versions: feeds_sql.LANDED_VERSIONS,
    feeds.feed_pending_versions: feeds_sql.PENDING_VERSIONS,
    feeds.feed_gap_backfill: feeds_sql.GAP_REQUESTS,
    feeds.feed_retention: feeds_sql.RETAINED_VERSIONS,
    feeds.feed_zone_audit: feeds_sql.ZONE_FILES,
    objects.object_inventory: objects_sql.INVENTORY,
    objects.objects_snapshot_load: objects_sql.SNAPSHOT,
    objects.objects_dated_load: objects_sql.DATED_COPIES,
    objects.objects_incremental_sync: objects_sql.SYNC_ACTIONS,
    objects.objects_repeated_deliveries: objects_sql.DUPLICATE_DELIVERIES,
    sales.coffee_full_load: sales_sql.ALL_SALES,
    sales.csv_round_trip: sales_sql.ALL_SALES,
    sales.coffee_incremental_append: sales_sql.APPENDED_SALES,
    sales.coffee_keyed_append: sales_sql.KEYED_SALES,
    sales.coffee_upsert: sales_sql.CURRENT_SALES,
    sales.coffee_lookback_reload: sales_sql.RELOADED_DATES,
    sales.coffee_validated_load: sales_sql.ROW_OUTCOMES,
    sales.coffee_daily_totals_refresh: sales_sql.DAILY_TOTALS,
    sales.coffee_load_reconciliation: sales_sql.MISSING_ROWS,
    sales.coffee_load_repair: sales_sql.ALL_SALES,
    sales.high_water_marks: sales_sql.HIGH_WATER_MARKS,
    sales.cursor_quality_audit: sales_sql.CURSOR_AUDIT,
    runs.config_incremental_load: runs_sql.LOAD_REPORTS,
    streams.stream_coffee_append: streams_sql.DISTINCT_SALES,
    streams.stream_arrival_monitor: streams_sql.ARRIVAL_COUNTS,
    streams.stream_json_ingest: streams_sql.FILE_COUNTS,
    streams.stream_objects_mirror: streams_sql.MIRRORED_OBJECTS,
    streams.stream_feed_landing: streams_sql.ANNOUNCED_VERSIONS,
    streams.stream_db_replica: streams_sql.REPLICA_ROWS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_reference(result_of, data_dir, query):
    assert_matches_sql(result_of(query), data_dir, SQL_BY_QUERY[query])
