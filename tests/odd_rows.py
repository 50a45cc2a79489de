"""Synthetic edge-case rows for every source table, some deliberately malformed."""

import zipfile
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.datasets.registers import LIQUIDATOR_TYPES
from tests.support import make_workbook, make_zip

LARGE_INT = 2**62
SEPTEMBER, OCTOBER, NOVEMBER, DECEMBER = (
    datetime(2025, month, 1) for month in (9, 10, 11, 12)
)
# This local time does not exist in the test session's time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2025, 10, 5, 2, 30, 0, 1)
EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "\\N",
    '"',
    '""',
    "a\\",
    "a\r\nb",
    "a\rb",
    "#,",
    "\ufeffé\U0001f600",
    "\t\n",
]


def _make_sale(
    id_offset,
    sold_at,
    recorded_at,
    store=1,
    quantity=1,
    price="2.50",
    voided=False,
    note=None,
):
    return (
        LARGE_INT + id_offset,
        sold_at,
        recorded_at,
        store,
        None,
        note,
        "",
        quantity,
        price and Decimal(price),
        None,
        voided,
        note,
    )


def _make_customer(id_offset, phone, email, support_rep_id=None):
    return (
        LARGE_INT + id_offset,
        *[EDGE_CASE_STRINGS[id_offset % len(EDGE_CASE_STRINGS)]] * 7,
        phone,
        email,
        support_rep_id,
    )


def _make_employee(employee_number, manager_number):
    return (
        -employee_number,
        None,
        "",
        None,
        manager_number and -manager_number,
        DST_GAP_TIMESTAMP,
        None,
    )


def _make_liquidator(liquidator_number, start_date, status="Registered"):
    return [None, liquidator_number, None, "X", start_date, None, status]


def _make_gtfs_archive(**members):
    return make_zip(*((f"{table}.txt", text) for table, text in members.items()))


_BAD_CHECKSUM_ZIP = make_zip(
    ("stops.txt", "stop_id\n1"), ("x", "sound"), compression=zipfile.ZIP_STORED
)
_ORDERS_PREFIX = "organization/sales/odd/"
_RAW_CELLS_XML = """
<row r="1"><c r="B1" t="s"><v>0</v></c><c r="AB1" t="s"><v>1</v></c></row>
<row r="7"><c r="A7" t="str"><f>1&amp;".0"</f><v>1.0</v></c><c r="B7"><f>3+4</f><v>7.0</v></c>
           <c r="C7" s="1"/><c r="AB7" t="s"><v>2</v></c></row>
"""
_SHARED_STRINGS_XML = """
<si><t>AUD_NUM</t></si><si><r><t>AUD_</t></r><r><rPr><b/></rPr><t>NAME</t></r></si>
<si><t xml:space="preserve"> two&#13;\nlines </t><rPh><t>hint</t></rPh></si>
"""

# All people, phone numbers and corrupt files below are synthetic test data.
EDGE_CASE_ROWS = {
    "coffee_sales": [
        *(
            _make_sale(10 + i, DST_GAP_TIMESTAMP, OCTOBER.replace(day=6), note=text)
            for i, text in enumerate(EDGE_CASE_STRINGS)
        ),
        _make_sale(1, SEPTEMBER, SEPTEMBER, store=-1),
        _make_sale(1, SEPTEMBER, OCTOBER, store=-1, voided=True),
        _make_sale(1, OCTOBER, NOVEMBER, store=None, voided=None),
        _make_sale(1, OCTOBER, NOVEMBER, store=None, voided=None),
        _make_sale(
            2,
            datetime(1600, 2, 29),
            SEPTEMBER,
            store=-2,
            quantity=2**31 - 1,
            price="99999999.99",
        ),
        _make_sale(3, SEPTEMBER, SEPTEMBER, store=-3),
        _make_sale(3, None, DST_GAP_TIMESTAMP, store=-3, quantity=None, price=None),
        _make_sale(4, OCTOBER.replace(day=5), DST_GAP_TIMESTAMP, store=-4),
    ],
    "db_catalog": [
        ("albums", "table", "albums", None),
        ("coffee_sales", "table", "coffee_sales", None),
        ("Tracks", "table", "Tracks", None),
        ("sqlitex", "table", "sqlitex", None),
        ("genres", "TABLE", "genres", None),
    ],
    "employees": [
        *(_make_employee(number, number % 5 + 1) for number in range(1, 6)),
        *(_make_employee(number, number - 1) for number in range(6, 25)),
        _make_employee(30, 30),
        _make_employee(31, 99),
    ],
    "customers": [
        *(
            _make_customer(
                i, f"+0 (555) {i // 2:04}", f" Odd{(i + 1) // 2}@X.test\n", -24
            )
            for i in range(40)
        ),
        _make_customer(40, "123456", "none", -31),
        _make_customer(41, "12-34-56", "none", -99),
        _make_customer(42, "１２３４５６７", "odd0@x.test"),
        _make_customer(43, "１２３４５６７", None),
    ],
    "tracks": [
        (LARGE_INT + i, text, None, None, text, None, None, None)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ],
    "invoices": [
        (LARGE_INT, LARGE_INT, None, "", None, None),
        (
            LARGE_INT + 1,
            LARGE_INT + 40,
            NOVEMBER.replace(microsecond=1),
            None,
            "",
            Decimal("0.00"),
        ),
        (LARGE_INT + 2, None, NOVEMBER, None, None, None),
    ],
    "invoice_items": [
        (LARGE_INT, LARGE_INT, LARGE_INT, Decimal("99999999.99"), 2**31 - 1),
        (LARGE_INT + 1, LARGE_INT + 1, None, None, 2),
        (LARGE_INT + 2, None, -5, Decimal("1.00"), None),
    ],
    "class_documents": [
        (-number, shape, NOVEMBER, body)
        for number, (shape, body) in enumerate(
            [
                ("flat", '[{"id": "A", "math": 1}] trailing'),
                ("flat", '[{"id": "A"}], [2]'),
                ("flat", '[{"id": "A"}]]'),
                ("flat", "[{'id': 'A'}]"),
                ("flat", '[{"id": "A"}] // comment'),
                (
                    "flat",
                    ' \n[1, "x", [], null, {},'
                    ' {"id": 7, "name": "", "math": 64.0, "physics": 1e2}]\n',
                ),
                (
                    "flat",
                    '[{"id": "A", "math": 9223372036854775807, "physics": 9223372036854775808}]',
                ),
                (
                    "flat",
                    '[{"id": "A", "ID": "B", "name": "\\u00e9\\r\\n\\"", "math": true},'
                    ' {"id": "A"}]',
                ),
                ("flat", '{"students": [{"id": "A"}]}'),
                ("flat", "[]"),
                ("Flat", "[{}]"),
                ("roster", "null"),
                ("roster", '"text"'),
                (
                    "roster",
                    '{"class": {"level": 1}, "students": [{"id": "", "grade": {"math": 5}}]}',
                ),
                (
                    "roster",
                    '{"school_name": 5, "class": "1a", "students": [{"math": -0, "physics": 100}]}',
                ),
                (
                    "nested",
                    '{"class": "1a", "students": [{"id": "B", "math": 5, "grade": [5]}]}',
                ),
                (
                    "nested",
                    '{"class": {"facility": {"monitor": true}}, "students": [{}]}',
                ),
                ("nested", '{"students": {"id": "B"}}'),
                (
                    "deep",
                    '{"class": {"level": "1", "facility": {"monitor": 1, "projector": false}}}',
                ),
                (
                    "deep",
                    '{"class.level": 3, "class": {"facility": []}, "students": [null, 1, {}]}',
                ),
                ("deep", "{}"),
            ],
            start=1,
        )
    ],
    "register_workbooks": [
        (-1, DECEMBER, None),
        (-2, DECEMBER, make_zip(("notes.txt", "an archive, but no workbook"))),
        (
            -3,
            DECEMBER,
            make_workbook(
                {"REG_AUDITOR_202511": _RAW_CELLS_XML, "Empty": []},
                shared=_SHARED_STRINGS_XML,
            ),
        ),
        (
            -4,
            DECEMBER,
            make_workbook(
                {
                    "REG_AUDITOR_202511": [
                        ["AUD_START_DT", "AUD_NUM", "AUD_NUM", " AUD_NAME", " "],
                        [" 29/02/2024\n", " 007 ", "ignored", "unbound", "nameless"],
                        ["29/02/2023", "-1"],
                        ["01/01/0000", "1" * 19],
                        ["01/01/0001", "٣"],
                        [45000, 12.5],
                        [" ", "\t"],
                    ],
                    "REG_AUDITOR_202513": [["AUD_NUM"], ["x"]],
                    "LIQUIDATOR_202510": [[], ["no header"]],
                }
            ),
        ),
        (
            -5,
            DECEMBER,
            make_workbook(
                {
                    "LIQUIDATOR_202510": [
                        list(LIQUIDATOR_TYPES),
                        _make_liquidator("odd", 44473.104166666),
                        _make_liquidator("odd", -1.25, status=None),
                        _make_liquidator(5.0, 1e9),
                        _make_liquidator("5.0", "45000"),
                        _make_liquidator(None, 2957003.99999999),
                    ],
                    "LIQUIDATOR_202509": [
                        list(LIQUIDATOR_TYPES),
                        _make_liquidator("odd", 0, status=None),
                    ],
                    "LIQUIDATOR_202501": [["LIQ_NUM"], ["odd"]],
                    "LIQUIDATOR_202412": [["LIQ_NUM"], ["odd"]],
                },
                date1904=True,
            ),
        ),
    ],
    "sales_objects": [
        (
            -1,
            _ORDERS_PREFIX + "a.csv",
            OCTOBER,
            b"order_ref,amount\nodd1,1\nodd2,2\nodd3,3\nodd3,4",
        ),
        (
            -2,
            _ORDERS_PREFIX + "a.csv",
            NOVEMBER,
            b'\xef\xbb\xbf\r\n" Amount ",ORDER_REF\r\n\r\n1,odd1\r\n 2,odd2\r\n',
        ),
        (-3, _ORDERS_PREFIX + "a.csv", NOVEMBER, None),
        (
            -4,
            _ORDERS_PREFIX + "b.csv",
            OCTOBER,
            b'product,product,,quantity\nx"y,z,0,-0\n"a"b"c",,,1\r2\n"",,,\n,,,"open\n,',
        ),
        (
            -5,
            _ORDERS_PREFIX + "_c.csv",
            OCTOBER,
            b"order_date,amount\n2025-02-30,1.234\n0000-01-01,.5\n\t2024-02-29 ,-1.5\n\xe9,1.\n \n",
        ),
        (-6, _ORDERS_PREFIX + ".csv", OCTOBER, b"\n\r\n"),
        (-7, _ORDERS_PREFIX + "d.CSV", OCTOBER, b"order_ref\nhidden"),
        (-8, _ORDERS_PREFIX + "../e.csv", OCTOBER, b""),
        (-9, _ORDERS_PREFIX + "back.bin", SEPTEMBER, b"same"),
        (-10, _ORDERS_PREFIX + "back.bin", NOVEMBER, None),
        (-11, _ORDERS_PREFIX + "back.bin", DECEMBER, b"same"),
        (-12, _ORDERS_PREFIX + "back.bin/copy", DECEMBER, b"same"),
        (-13, _ORDERS_PREFIX + "gone.bin", DST_GAP_TIMESTAMP, b"same"),
        (-14, _ORDERS_PREFIX + "gone.bin", DECEMBER, None),
        (-15, _ORDERS_PREFIX + "never.bin", OCTOBER, None),
    ],
    "feed_archives": [
        (
            -1,
            929,
            SEPTEMBER,
            200,
            _make_gtfs_archive(stops="stop_id,stop_name\n1,a\n1,b\n2,\n,c"),
        ),
        (-1, 930, SEPTEMBER, 200, make_zip()),
        (-1, 931, OCTOBER, 200, _BAD_CHECKSUM_ZIP.replace(b"sound", b"wrong")),
        (-1, 932, OCTOBER, 500, _make_gtfs_archive(stops="stop_id\n9")),
        (-1, 933, OCTOBER, 200, b""),
        (
            -1,
            935,
            NOVEMBER,
            200,
            make_zip(("stops.txt", "old"), ("stops.txt", "stop_id\n2"), ("a/../", "")),
        ),
        (-1, 936, SEPTEMBER, 200, make_zip(("/abs", "x"), ("..a/b..", ""))),
        (
            -1,
            1001,
            DST_GAP_TIMESTAMP,
            200,
            _make_gtfs_archive(
                routes='route_id\nr1\nr1\nr2\nr3\n""',
                trips="trip_id,route_id\nt1,r1\nt1,r2\nt1,r2\n,r3\nt2,r9\nt3",
                stop_times="trip_id,stop_id,arrival_time,departure_time,stop_sequence\n"
                "t1,01,99:59:59,0:00:00,007,extra\nt1,1, 1:00:00,1:60:00,-1\nt1\n"
                "t9,1,100:00:00,,1234567890",
            ),
        ),
        (-2, 0, OCTOBER, 200, _make_gtfs_archive(agency="agency_id")),
        (-3, 5, OCTOBER, None, None),
    ],
    "feed_pointers": [
        (-1, SEPTEMBER, "929"),
        (-1, DST_GAP_TIMESTAMP, "1001"),
        (-1, NOVEMBER, "\t000935\r\n"),
        (-1, NOVEMBER, "99"),
        (-1, DECEMBER, "1" * 19),
        (-1, DECEMBER, "+936"),
        (-2, NOVEMBER, "0"),
        (-3, OCTOBER, "٥"),
        (-4, OCTOBER, "9" * 18),
    ],
    "store_changes": [],
}


def copy_with_edge_case_rows(source_dir, target_dir):
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        records = [dict(zip(table.column_names, row, strict=True)) for row in rows]
        combined_table = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(combined_table, f"{target_dir}/{name}.parquet")
