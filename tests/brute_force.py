"""Plain Python reference implementations of the file-parsing jobs (no Spark or library logic)."""

import hashlib
import io
import json
import re
import zipfile
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.dom import minidom

import pyarrow.parquet as pq

from quayside.datasets.registers import AUDITOR_TYPES, LIQUIDATOR_TYPES
from quayside.datasets.timetables import TABLES

WHITESPACE = " \t\r\n"
ORDER_COLUMNS = ["order_ref", "order_date", "product", "quantity", "amount"]


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def number(text, pattern, kind=int):
    return (
        kind(text)
        if text is not None and re.fullmatch(pattern, text, re.ASCII)
        else None
    )


def strip(text):
    return None if text is None else text.strip(WHITESPACE)


def parse_datetime(text, pattern):
    match = re.fullmatch(pattern, strip(text) or "", re.ASCII)
    try:
        return match and datetime(int(match["y"]), int(match["m"]), int(match["d"]))
    except ValueError:
        return None


def parse_day_first_date(text):
    return parse_datetime(text, r"(?P<d>\d\d)/(?P<m>\d\d)/(?P<y>\d{4})")


def parse_year_first_date(text):
    parsed = parse_datetime(text, r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)")
    return parsed and parsed.date()


def find_consecutive_runs(values_by_position):
    """Return [first, last, value] for each run of consecutive positions with the same value."""
    runs = []
    for position, value in sorted(values_by_position.items()):
        if runs and runs[-1][1:] == [position - 1, value]:
            runs[-1][1] = position
        else:
            runs.append([position, position, value])
    return runs


def parse_csv(content):
    """Parse CSV bytes character by character and return the header names and records."""
    text = content.decode("utf-8-sig", errors="replace")
    records = []
    fields = []
    field = ""
    state = "line start"
    pos = 0
    while pos < len(text):
        char, pair = text[pos], text[pos : pos + 2]
        pos += 1
        if state == "quoted":
            if pair == '""':
                field, pos = field + '"', pos + 1
            elif char == '"':
                state = "plain"
            else:
                field += char
        elif char == '"' and state != "plain":
            state = "quoted"
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "field start"
        elif char == "\n":
            if state != "line start":
                records.append([*fields, field])
            fields, field, state = [], "", "line start"
        elif pair != "\r\n":
            field, state = field + char, "plain"
    if state != "line start":
        records.append([*fields, field])
    return [strip(name).lower() for name in records[0]] if records else [], records[1:]


def record_to_dict(header, record):
    padded = record + [""] * len(header)
    return defaultdict(
        lambda: None, {n: padded[header.index(n)] or None for n in header}
    )


def parse_workbook(content):
    """Return {sheet: {row: {column: (text, cell_type)}}} and whether dates use the 1904 epoch."""
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return minidom.parseString(package.read(f"xl/{part}")).getElementsByTagName(tag)

    def extract_text(element, tag):
        fragments = [
            e
            for e in element.getElementsByTagName(tag)
            if e.parentNode.tagName != "rPh"
        ]
        return "".join(
            node.data for fragment in fragments for node in fragment.childNodes
        )

    has_shared_strings = "xl/sharedStrings.xml" in package.namelist()
    shared_strings = (
        [extract_text(e, "t") for e in find_elements("sharedStrings.xml", "si")]
        if has_shared_strings
        else []
    )
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in find_elements("workbook.xml", "sheet"):
        grid = sheets[sheet.getAttribute("name")] = defaultdict(dict)
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            letters, row = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            column = sum((ord(c) - 64) * 26**i for i, c in enumerate(reversed(letters)))
            cell_type = cell.getAttribute("t") or "n"
            text = extract_text(cell, "t" if cell_type == "inlineStr" else "v")
            text = shared_strings[int(text)] if cell_type == "s" else text
            if strip(text):
                grid[int(row)][column] = (
                    re.sub(r"\.0$", "", text) if cell_type == "n" else text
                ), cell_type
    return (
        sheets,
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1",
    )


def iter_sheets(data_dir, pattern=".*"):
    """Yield (workbook, sheet name, header by column, data rows by number) per matching sheet.

    An unreadable workbook yields a single entry whose sheet name is None.
    """
    for book in read_table_rows(data_dir, "register_workbooks"):
        try:
            sheets, book["date1904"] = parse_workbook(book["content"])
        except (zipfile.BadZipFile, KeyError):
            yield book, None, {}, {}
            continue
        for name, grid in sheets.items():
            if re.fullmatch(pattern, name):
                header = {
                    column: text
                    for column, (text, _) in sorted(grid.pop(1, {}).items())
                }
                yield book, name, header, grid


def iter_sheet_records(data_dir, pattern):
    """Yield (workbook, sheet name, headers, row number, texts, cell types) in publication order."""
    sheets = sorted(
        iter_sheets(data_dir, pattern),
        key=lambda s: (s[0]["published_at"], s[0]["workbook_id"]),
    )
    for book, name, header, grid in sheets:
        column_by_name = {text: column for column, text in reversed(header.items())}
        for row_no, cells in sorted(grid.items()):
            cell_by_name = {
                text: cells[column]
                for text, column in column_by_name.items()
                if column in cells
            }
            texts, cell_types = (
                {n: cell[i] for n, cell in cell_by_name.items()} for i in (0, 1)
            )
            yield book, name, set(column_by_name), row_no, texts, cell_types


def parse_auditor_value(name, text):
    if name == "AUD_NUM":
        return number(strip(text), r"\d{1,18}")
    return parse_day_first_date(text) if name.endswith("_DT") else text


def auditor_sheet_export(data_dir):
    for book, _, _, row_no, texts, _ in iter_sheet_records(
        data_dir, "REG_AUDITOR_202511"
    ):
        yield book["workbook_id"], row_no, *(
            parse_auditor_value(n, texts.get(n)) for n in AUDITOR_TYPES
        )


def liquidator_sheet_export(data_dir):
    def parse_value(name, text, kind, date1904):
        if not name.endswith("_DT"):
            return text
        if kind != "n":
            return parse_day_first_date(text)
        try:
            epoch = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
            return epoch + timedelta(seconds=round(float(text) * 86400))
        except OverflowError:
            return None

    for book, _, names, row_no, texts, cell_types in iter_sheet_records(
        data_dir, "LIQUIDATOR_202510"
    ):
        if names >= set(LIQUIDATOR_TYPES):
            values = (
                parse_value(n, texts.get(n), cell_types.get(n), book["date1904"])
                for n in LIQUIDATOR_TYPES
            )
            yield book["workbook_id"], row_no, *values


def workbook_cells_load(data_dir):
    for book, name, header, grid in iter_sheets(data_dir):
        for row_no, cells in grid.items():
            for column, (text, _) in cells.items():
                yield book["workbook_id"], name, row_no, column, header.get(
                    column
                ), text


def convert_types_rejects(data_dir):
    for book, sheet, _, row_no, texts, _ in iter_sheet_records(
        data_dir, "REG_AUDITOR_.*"
    ):
        for name, text in texts.items():
            if name in AUDITOR_TYPES and parse_auditor_value(name, text) is None:
                yield book["workbook_id"], sheet, row_no, name, text


def workbook_sheet_inventory(data_dir):
    for book, name, header, grid in iter_sheets(data_dir):
        if name is None:
            yield book["workbook_id"], None, None, "unreadable"
            continue
        names = list(header.values())
        expected = list(
            AUDITOR_TYPES if name.startswith("REG_AUDITOR_") else LIQUIDATOR_TYPES
        )
        status_checks = {
            "other_sheet": not name.startswith(("REG_AUDITOR_", "LIQUIDATOR_")),
            "missing_column": set(expected) - set(names),
            "extra_column": len(names) > len(expected),
            "reordered": names != expected,
            "ok": True,
        }
        yield book["workbook_id"], name, len(grid), next(
            filter(status_checks.get, status_checks)
        )


def liquidator_release_changes(data_dir):
    old, new = (
        {
            texts["LIQ_NUM"]: [
                texts.get(n) for n in ("LIQ_STATUS", "LIQ_FIRM", "LIQ_ADD_LOCAL")
            ]
            for *_, texts, _ in iter_sheet_records(data_dir, sheet)
            if "LIQ_NUM" in texts
        }
        for sheet in ("LIQUIDATOR_202509", "LIQUIDATOR_202510")
    )
    for key in old | new:
        if old.get(key) != new.get(key):
            change = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            pairs = zip(old.get(key, [None] * 3), new.get(key, [None] * 3))
            yield key, change, *(value for pair in pairs for value in pair)


def register_status_history(data_dir):
    for register, sheet_prefix, column_prefix in (
        ("auditor", "REG_AUDITOR", "AUD"),
        ("liquidator", "LIQUIDATOR", "LIQ"),
    ):
        history = defaultdict(dict)
        for _, name, _, _, texts, _ in iter_sheet_records(
            data_dir, sheet_prefix + r"_\d{4}(0[1-9]|1[0-2])"
        ):
            if f"{column_prefix}_NUM" in texts:
                month = int(name[-6:-2]) * 12 + int(name[-2:]) - 1
                history[texts[f"{column_prefix}_NUM"]][month] = texts.get(
                    f"{column_prefix}_STATUS"
                )
        latest_month = max(
            (max(status_by_month) for status_by_month in history.values()), default=None
        )
        for person_id, status_by_month in history.items():
            for first, last, status in find_consecutive_runs(status_by_month):
                date_range = (
                    date(month // 12, month % 12 + 1, 1) for month in (first, last)
                )
                yield register, person_id, *date_range, status, last == latest_month


def iter_valid_documents(data_dir):
    for file in read_table_rows(data_dir, "class_documents"):
        try:
            yield file, json.loads(file["body"], parse_constant=int)
        except (TypeError, ValueError):
            continue


def json_schema_discovery(data_dir):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "integer",
        float: "number",
    }

    def walk(value, path):
        yield path, type_names.get(type(value), "null")
        if isinstance(value, dict):
            for key, child in value.items():
                yield from walk(child, f"{path}/{key}")
        elif isinstance(value, list):
            for child in value:
                yield from walk(child, f"{path}[]")

    n_values, n_files = Counter(), Counter()
    for file, document in iter_valid_documents(data_dir):
        occurrences = [
            (file["shape"], *path_and_type) for path_and_type in walk(document, "$")
        ]
        n_values.update(occurrences)
        n_files.update(set(occurrences))
    return [(*key, n_values[key], n_files[key]) for key in n_values]


def get_current_objects(data_dir, suffix=".csv", before=datetime.max):
    """Return the matching sales objects as they were just prior to ``before``, oldest first."""
    current = {}
    history = read_table_rows(data_dir, "sales_objects")
    for row in sorted(
        history, key=lambda row: (row["last_modified"], row["version_id"])
    ):
        if row["last_modified"] < before:
            current.pop(row["object_key"], None)
            current[row["object_key"]] = row
    return [
        row
        for key, row in current.items()
        if key.startswith("organization/sales/")
        and key.endswith(suffix)
        and key[-1] != "/"
        if row["content"] is not None
    ]


def iter_well_formed_records(objects):
    for row in objects:
        header, records = parse_csv(row["content"])
        for record_no, record in enumerate(records, start=1):
            if len(record) == len(header):
                yield row["object_key"], record_no, header, record


def objects_parsed_load(data_dir):
    for key, record_no, header, record in iter_well_formed_records(
        get_current_objects(data_dir)
    ):
        order = record_to_dict(header, record)
        yield (
            key,
            record_no,
            order["order_ref"],
            parse_year_first_date(order["order_date"]),
            order["product"],
            number(strip(order["quantity"]), r"-?\d{1,9}"),
            number(strip(order["amount"]), r"-?\d{1,10}(\.\d\d?)?", Decimal),
            order["channel"],
        )


def objects_header_drift(data_dir):
    timestamps_by_header = defaultdict(list)
    for row in get_current_objects(data_dir):
        timestamps_by_header[",".join(parse_csv(row["content"])[0])].append(
            row["last_modified"]
        )
    for header, timestamps in timestamps_by_header.items():
        yield header, len(timestamps), min(timestamps), max(timestamps), set(
            ORDER_COLUMNS
        ) <= set(header.split(","))


def objects_type_inference(data_dir):
    columns = defaultdict(list)
    for _, _, header, record in iter_well_formed_records(get_current_objects(data_dir)):
        for name, value in record_to_dict(header, record).items():
            if strip(value):
                columns[name].append(strip(value))
    int_pattern = r"-?(0|[1-9]\d{0,17})"
    for name, values in columns.items():
        counts = {
            "integer": sum(number(value, int_pattern) is not None for value in values),
            "decimal": sum(
                number(v, int_pattern + r"(\.\d+)?", Decimal) is not None
                for v in values
            ),
            "date": sum(parse_year_first_date(value) is not None for value in values),
        }
        candidate_types = [
            dtype for dtype, count in counts.items() if count * 20 >= len(values) * 19
        ]
        yield name, len(values), *counts.values(), [*candidate_types, "string"][0]


def objects_row_changes(data_dir):
    def load_orders(before):
        records = iter_well_formed_records(get_current_objects(data_dir, before=before))
        orders = (record_to_dict(header, record) for _, _, header, record in records)
        return {
            o["order_ref"]: [o[name] for name in ORDER_COLUMNS]
            for o in orders
            if o["order_ref"]
        }

    old = load_orders(datetime(2025, 11, 1))
    new = load_orders(datetime.max)
    for key in old | new:
        if old.get(key) != new.get(key):
            change = (
                "insert" if key not in old else "delete" if key not in new else "update"
            )
            yield key, change, old.get(key, [None])[-1], new.get(key, [None])[-1]


def read_valid_archives(data_dir, folders=False):
    """Return valid archives as {(feed, version): {member: bytes}}, sorted by feed and version."""
    archives = {}
    for row in read_table_rows(data_dir, "feed_archives"):
        try:
            with zipfile.ZipFile(io.BytesIO(row["content"])) as archive:
                entries = {
                    entry.filename: archive.read(entry) for entry in archive.infolist()
                }
        except zipfile.BadZipFile:
            continue
        if row["http_status"] == 200:
            members = {
                n: data for n, data in entries.items() if folders or not n.endswith("/")
            }
            archives[row["feed_id"], row["feed_version"]] = members
    return dict(sorted(archives.items()))


def parse_member_records(members, table):
    header, records = parse_csv(members.get(f"{table}.txt", b""))
    return [record_to_dict(header, record) for record in records]


def seconds(text):
    match = re.fullmatch(r"(\d\d?):([0-5]\d):([0-5]\d)", text or "", re.ASCII)
    return match and int(match[1]) * 3600 + int(match[2]) * 60 + int(match[3])


def feed_response_extract(data_dir):
    for key, members in read_valid_archives(data_dir).items():
        for name, data in members.items():
            yield *key, name, len(data), hashlib.md5(data).hexdigest()


def feed_latest_unzip(data_dir):
    polls = [
        (poll["polled_at"], version, poll["feed_id"])
        for poll in read_table_rows(data_dir, "feed_pointers")
        if (version := number(strip(poll["body"]), r"\d{1,18}")) is not None
    ]
    latest = {feed: version for _, version, feed in sorted(polls)}
    return [
        row for row in feed_response_extract(data_dir) if latest.get(row[0]) == row[1]
    ]


def feed_archive_validation(data_dir):
    valid_archives = read_valid_archives(data_dir, folders=True)
    for row in read_table_rows(data_dir, "feed_archives"):
        key = row["feed_id"], row["feed_version"]
        if key not in valid_archives:
            was_served = row["http_status"] == 200 and row["content"]
            yield *key, "unreadable" if was_served else "not_served", None, None
            continue
        status_checks = {
            "unsafe_name": any(
                n.startswith("/") or ".." in n.split("/") for n in valid_archives[key]
            ),
            "incomplete": not all(
                valid_archives[key].get(f"{table}.txt") for table in TABLES
            ),
            "ok": True,
        }
        sizes = [
            len(data)
            for name, data in valid_archives[key].items()
            if not name.endswith("/")
        ]
        yield *key, next(filter(status_checks.get, status_checks)), len(sizes), sum(
            sizes
        )


def feed_member_changes(data_dir):
    previous = {}
    for (feed, version), new in read_valid_archives(data_dir).items():
        if feed in previous:
            old_version, old = previous[feed]
            for name in old | new:
                if old.get(name) != new.get(name):
                    change = (
                        "added"
                        if name not in old
                        else "changed" if name in new else "removed"
                    )
                    yield feed, version, name, old_version, change
        previous[feed] = version, new


def feed_tables_load(data_dir):
    for key, members in read_valid_archives(data_dir).items():
        for table, columns in TABLES.items():
            if records := parse_member_records(members, table):
                yield *key, table, len(records), sum(
                    r[c] is None for r in records for c in columns
                )


def feed_stop_times_load(data_dir):
    for key, members in read_valid_archives(data_dir).items():
        for record_no, stop_time in enumerate(
            parse_member_records(members, "stop_times"), start=1
        ):
            times = seconds(stop_time["arrival_time"]), seconds(
                stop_time["departure_time"]
            )
            sequence = number(stop_time["stop_sequence"], r"\d{1,9}")
            yield *key, record_no, stop_time["trip_id"], stop_time[
                "stop_id"
            ], sequence, *times


def feed_stop_history(data_dir):
    snapshots = defaultdict(list)
    history = defaultdict(dict)
    for (feed, version), members in read_valid_archives(data_dir).items():
        valid_stops = [
            stop for stop in parse_member_records(members, "stops") if stop["stop_id"]
        ]
        for stop in valid_stops:
            attributes = [stop[name] for name in ("stop_name", "stop_lat", "stop_lon")]
            history[feed, stop["stop_id"]][len(snapshots[feed])] = attributes
        if valid_stops:
            snapshots[feed].append(version)
    for (feed, stop_id), attributes_by_snapshot in history.items():
        versions = snapshots[feed]
        for first, last, attributes in find_consecutive_runs(attributes_by_snapshot):
            yield feed, stop_id, versions[first], versions[
                last
            ], *attributes, last == len(versions) - 1


def feed_undefined_ids(data_dir):
    foreign_keys = [
        ("trip_id", "stop_times", "trips"),
        ("stop_id", "stop_times", "stops"),
        ("route_id", "trips", "routes"),
        ("service_id", "trips", "calendar"),
    ]
    for key, members in read_valid_archives(data_dir).items():
        for name, child_table, parent_table in foreign_keys:
            valid_ids = {
                None,
                *(
                    record[name]
                    for record in parse_member_records(members, parent_table)
                ),
            }
            if orphan_ids := [
                r[name]
                for r in parse_member_records(members, child_table)
                if r[name] not in valid_ids
            ]:
                yield *key, name, len(orphan_ids), len(set(orphan_ids))


def feed_route_summary(data_dir):
    latest = {
        feed: (version, m)
        for (feed, version), m in read_valid_archives(data_dir).items()
    }
    for feed, (version, members) in latest.items():
        routes, trips, stop_times = (
            parse_member_records(members, t) for t in ("routes", "trips", "stop_times")
        )
        for route_id in {record["route_id"] for record in routes} - {None}:
            trip_ids = {
                trip["trip_id"] for trip in trips if trip["route_id"] == route_id
            } - {None}
            route_stop_times = [row for row in stop_times if row["trip_id"] in trip_ids]
            yield (
                feed,
                route_id,
                version,
                len(trip_ids),
                len({row["stop_id"] for row in route_stop_times} - {None}),
                min(
                    {seconds(row["departure_time"]) for row in route_stop_times}
                    - {None},
                    default=None,
                ),
                max(
                    {seconds(row["arrival_time"]) for row in route_stop_times} - {None},
                    default=None,
                ),
            )


def all_sources_run(data_dir):
    def count_students(shape, document):
        if shape in ("roster", "nested", "deep") and isinstance(document, dict):
            return count_students("flat", document.get("students"))
        is_list = shape == "flat" and isinstance(document, list)
        return sum(isinstance(element, dict) for element in document) if is_list else 0

    store_tables = ["customers", "employees", "invoice_items", "invoices", "tracks"]
    archives = read_table_rows(data_dir, "feed_archives")
    return [
        (
            "database",
            sum(len(read_table_rows(data_dir, table)) for table in store_tables),
            1,
        ),
        ("coffee", len(read_table_rows(data_dir, "coffee_sales")), 1),
        (
            "json",
            sum(
                count_students(file["shape"], doc)
                for file, doc in iter_valid_documents(data_dir)
            ),
            1,
        ),
        (
            "workbooks",
            len(
                list(
                    iter_sheet_records(data_dir, "REG_AUDITOR_202511|LIQUIDATOR_202510")
                )
            ),
            2,
        ),
        ("objects", len(get_current_objects(data_dir, suffix="")), 2),
        (
            "feeds",
            sum(row["http_status"] == 200 and bool(row["content"]) for row in archives),
            2,
        ),
    ]
