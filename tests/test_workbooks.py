from datetime import date

import pytest

from quayside.plans.workbook_loads import export_declared_sheet, load_converted_sheets
from quayside.sources.workbooks import (
    read_sheet_rows,
    workbook_sheet_scan,
    workbook_typed_scan,
)
from tests.support import assert_rows, create_df, make_workbook

SHEET_NAME = "People (1)"
COLUMN_TYPES = {"No.": "string", "Since": "date"}


@pytest.fixture
def workbooks(spark):
    valid_workbook = make_workbook(
        {
            "Notes": [["x"], ["y"]],
            SHEET_NAME: [["No.", "Since"], ["007", 45000], [], [8.0, " "]],
        }
    )
    return create_df(
        spark,
        "book string, content binary",
        ("plain", valid_workbook),
        (
            "1904",
            make_workbook(
                {SHEET_NAME: [["Since", "No.", "Town"], [1, "x", "Ely"]]}, date1904=True
            ),
        ),
        ("short", make_workbook({SHEET_NAME: [["No."], [9]]})),
        # Intentionally truncated to simulate a corrupt file.
        ("cut", valid_workbook[:-40]),
    )


def test_sheet_scan_merges_columns_from_all_workbooks_as_strings(workbooks):
    result_df = workbook_sheet_scan(workbooks, SHEET_NAME).drop("sheet_name")
    assert result_df.columns == ["book", "sheet_row", "No.", "Since", "Town"]
    assert_rows(
        result_df,
        [
            ("plain", 2, "007", "45000", None),
            ("plain", 4, "8", None, None),
            ("1904", 2, "x", "1", "Ely"),
            ("short", 2, "9", None, None),
        ],
    )


def test_declared_schema_matches_by_name_and_rejects_sheets_missing_columns(
    spark, workbooks, root
):
    expected = [
        ("plain", SHEET_NAME, 2, "007", date(2023, 3, 15)),
        ("plain", SHEET_NAME, 4, "8", None),
        ("1904", SHEET_NAME, 2, "x", date(1904, 1, 2)),
    ]
    assert_rows(workbook_typed_scan(workbooks, SHEET_NAME, COLUMN_TYPES), expected)
    assert_rows(
        export_declared_sheet(workbooks, SHEET_NAME, COLUMN_TYPES, root), expected
    )
    errors = dict(
        spark.read.parquet(f"{root}/reports/*").select("book", "problem").collect()
    )
    assert errors.pop("cut").startswith("unreadable: ")
    assert errors == {"short": "missing columns: Since"}


def test_rows_that_fail_type_conversion_are_quarantined(workbooks, root):
    valid_df, quarantine_df = load_converted_sheets(
        workbooks, "People.*", {"No.": "int"}, root, "people"
    )
    assert_rows(valid_df.select("`No.`"), [(7,), (8,), (9,)])
    assert_rows(
        quarantine_df.selectExpr("book", "inline(rejects)"), [("1904", "No.", "x")]
    )


@pytest.mark.parametrize(
    # Each case contains intentionally invalid sheet XML.
    "sheets",
    [
        {"A": [["x"], [1]], "not asked for": "<row>"},
        {"A": '<row r="99999999999"><c><v>1</v></c></row>'},
        {"A": '<row><c r="ZZZZZZ1"><v>1</v></c></row>'},
        {"A": '<row><c t="s"><v>-1</v></c></row>'},
    ],
)
def test_corruption_in_any_sheet_yields_one_error_row_for_the_workbook(spark, sheets):
    workbooks_df = create_df(
        spark, "content binary", (make_workbook(sheets, shared="<si><t>x</t></si>"),)
    )
    assert_rows(
        read_sheet_rows(workbooks_df, "A").selectExpr("error IS NOT NULL"), [(True,)]
    )


def test_rows_and_cells_without_a_reference_default_to_next_position(spark):
    sheet_xml = """<row><c t="str"><v>a</v></c><c t="str"><v>b</v></c><c t="str"><v>c</v></c></row>
               <row r="5"><c r="B5"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>"""
    workbooks_df = create_df(
        spark, "content binary", (make_workbook({"S": sheet_xml}),)
    )
    assert_rows(
        workbook_sheet_scan(workbooks_df, "S"),
        [("S", 5, None, "1", "2"), ("S", 6, "3", None, None)],
    )
