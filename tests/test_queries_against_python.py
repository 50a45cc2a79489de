"""Compare built-in workbook, archive and CSV queries with pure Python reference implementations."""

import pytest

from quayside.queries import documents, feeds, objects, runs, timetables, workbooks
from tests import brute_force
from tests.support import assert_rows

QUERIES = [
    workbooks.auditor_sheet_export,
    workbooks.liquidator_sheet_export,
    workbooks.workbook_cells_load,
    workbooks.convert_types_rejects,
    workbooks.workbook_sheet_inventory,
    workbooks.liquidator_release_changes,
    workbooks.register_status_history,
    documents.json_schema_discovery,
    objects.objects_parsed_load,
    objects.objects_header_drift,
    objects.objects_type_inference,
    objects.objects_row_changes,
    feeds.feed_latest_unzip,
    feeds.feed_response_extract,
    timetables.feed_archive_validation,
    timetables.feed_member_changes,
    timetables.feed_tables_load,
    timetables.feed_stop_times_load,
    timetables.feed_stop_history,
    timetables.feed_undefined_ids,
    timetables.feed_route_summary,
    runs.all_sources_run,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_python_reference(result_of, data_dir, query):
    assert_rows(result_of(query), getattr(brute_force, query.__name__)(data_dir))


def test_untyped_sheet_includes_all_cells_in_named_columns(spark, data_dir):
    result_df = workbooks.auditor_sheet_read(spark, data_dir)
    records = list(brute_force.iter_sheet_records(data_dir, "REG_AUDITOR_202511"))
    column_names = result_df.columns[2:]
    assert set(column_names) == {
        name for _, _, header, *_ in records for name in header
    }
    expected = [
        (workbook["workbook_id"], row_number, *map(raw_values.get, column_names))
        for workbook, *_, row_number, raw_values, _ in records
    ]
    assert_rows(result_df, expected)
