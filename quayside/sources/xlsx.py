"""Extract raw cell text from an XLSX file. Column mapping and type conversion happen in Spark."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

from quayside.functions.text import WHITESPACE
from quayside.sources.archives import ZIP_ERRORS, verify_entry

MAX_COLUMNS = 16_384
ROW_DDL = (
    "sheet_name string, sheet_row int, header array<string>, texts array<string>,"
    " is_number array<boolean>, date1904 boolean, error string"
)


class _XlsxPackage(zipfile.ZipFile):
    """A ZIP archive that tracks its ``unread`` entries.

    Parsing a part verifies its checksum, so only unread entries need a separate check.
    """

    def __init__(self, content: bytes | None):
        super().__init__(io.BytesIO(content))
        self.unread = set(self.infolist())

    def getinfo(self, name: str) -> zipfile.ZipInfo:
        self.unread.discard(entry := super().getinfo(name))
        return entry


def read_rows(content: bytes | None, sheet_pattern: str) -> list[tuple]:
    """Return the header and data rows of matching sheets, or one error row, as `ROW_DDL` tuples."""
    try:
        with _XlsxPackage(content) as package:
            rows = list(_iter_workbook_rows(package, sheet_pattern))
            for entry in package.unread:
                verify_entry(package, entry)
            return rows
    except (
        *ZIP_ERRORS,
        ElementTree.ParseError,
        expat.ExpatError,
        LookupError,
    ) as error:
        return [(None, None, None, None, None, None, repr(error))]


def _iter_workbook_rows(
    package: zipfile.ZipFile, sheet_pattern: str
) -> Iterator[tuple]:
    main_part = _read_relationships(package, "")["officeDocument"]
    workbook = ElementTree.fromstring(package.read(main_part))
    rels = _read_relationships(package, main_part)
    if not workbook.tag.endswith("workbook"):
        raise ValueError("not a workbook")
    ns = workbook.tag.removesuffix("workbook")
    date1904 = any(
        p.get("date1904") in ("1", "true") for p in workbook.iter(f"{ns}workbookPr")
    )

    shared_strings = None
    for sheet in workbook.iter(f"{ns}sheet"):
        attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
        name, part = attributes["name"], rels[attributes["id"]]
        if not re.fullmatch(sheet_pattern, name, re.DOTALL):
            # Parse skipped sheets too, so workbook validity does not depend on the sheet requested.
            with package.open(part) as xml:
                expat.ParserCreate().ParseFile(xml)
            continue
        if shared_strings is None:
            items = _iter_elements(package, rels.get("sharedStrings"), f"{ns}si")
            shared_strings = dict(enumerate(_extract_text(item, ns) for item in items))
        rows = {
            no: cells
            for no, *cells in _iter_sheet_rows(package, part, ns, shared_strings)
        }
        rows.setdefault(1, ([], []))
        for row_no, (texts, is_number) in rows.items():
            yield name, row_no, rows[1][0], texts, is_number, date1904, None


def _iter_sheet_rows(
    package: zipfile.ZipFile, part: str, ns: str, shared_strings: dict[int, str]
) -> Iterator[tuple]:
    """Yield non-blank rows. A row or cell without a reference follows the previous one."""
    row_no, value_tag = 0, f"{ns}v"
    for row in _iter_elements(package, part, f"{ns}row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        if not 0 < row_no < 2**31:
            raise ValueError(f"no such row: {row_no}")
        texts, numeric_cols = {}, set()
        for cell in row.findall(f"{ns}c"):
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            cell_type = cell.get("t", "n")
            text = cell.findtext(value_tag, "")
            if cell_type == "s" and text:
                text = shared_strings[int(text)]
            elif cell_type == "inlineStr":
                text = "".join(
                    _extract_text(item, ns) for item in cell.findall(f"{ns}is")
                )
            elif cell_type == "n":
                text = text.removesuffix(".0")
                numeric_cols.add(column_no)
            if text.strip(WHITESPACE):
                texts[column_no] = text
        if texts:
            columns = range(1, max(texts) + 1)
            yield row_no, [texts.get(no) for no in columns], [
                no in numeric_cols for no in columns
            ]


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[rel.attrib["Type"].rpartition("/")[2]] = (
            target
        )
    return targets


def _iter_elements(
    package: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[Element]:
    """Yield elements matching ``tag``, freeing each after use. A ``None`` part yields nothing."""
    if part is not None:
        with package.open(part) as xml:
            for _, element in ElementTree.iterparse(xml):
                if element.tag == tag:
                    yield element
                    element.clear()


def _extract_text(item: Element, ns: str) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic hints."""
    return "".join(
        node.findtext(f"{ns}t", "") for node in (item, *item.findall(f"{ns}r"))
    )


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("@")
    if number > MAX_COLUMNS:
        raise ValueError(f"no such cell: {cell_ref!r}")
    return number
