"""Simple reference writers and parsers for delivered files, independent of the library."""

import csv
import io
import re
import zipfile
from datetime import datetime, timedelta
from fractions import Fraction
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow.parquet as pq

_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NAMESPACE = "http://schemas.openxmlformats.org/package/2006/relationships"
_ESCAPES = {"\r": "&#13;", "_x": "_x005F_x"}
_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


class NumericCell(str):
    """The stored text of a numeric cell."""


class ParseError(Exception):
    """Raised when a file or value is malformed or does not match the schema."""


def _cell_xml(address: str, value) -> str:
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, NumericCell | int | float):
        return f'<c r="{address}"><v>{value}</v></c>'
    runs = [
        f"<r><t>{escape(part, _ESCAPES)}</t></r>" for part in (value[:2], value[2:])
    ]
    return f'<c r="{address}" t="inlineStr"><is>{"".join(runs)}<rPh><t>hint</t></rPh></is></c>'


def build_workbook(rows: list[list], cut_sheet: bool = False) -> bytes:
    """Build a workbook whose first tab holds ``rows`` but is stored as the second sheet file."""
    xml_rows = []
    for row_number, row in enumerate(rows, start=1):
        cells = [
            _cell_xml(f"{chr(65 + i)}{row_number}", v)
            for i, v in enumerate(row)
            if v is not None
        ]
        xml_rows.append(f'<row r="{row_number}">{"".join(cells)}</row>' if row else "")
    sheet = f'<worksheet xmlns="{_NAMESPACE}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    parts = {
        "_rels/.rels": f'<Relationships xmlns="{_PACKAGE_RELS_NAMESPACE}"><Relationship Id="a" '
        f'Type="{_DOCUMENT_RELS_NAMESPACE}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_RELS_NAMESPACE}">'
        f'<Relationship Id="b" Type="{_DOCUMENT_RELS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="c" Type="{_DOCUMENT_RELS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        "</Relationships>",
        "xl/workbook.xml": f'<workbook xmlns="{_NAMESPACE}" xmlns:r="{_DOCUMENT_RELS_NAMESPACE}"><sheets>'
        '<sheet name="Data" r:id="c"/><sheet name="Notes" r:id="b"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_NAMESPACE}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": sheet[:-30] if cut_sheet else sheet,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_csv(rows: list[list]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def read_sheet_grid(content: bytes, tab: int = 0) -> list[list]:
    """Read a sheet as a dense grid of None, string and ``NumericCell`` values."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    except (zipfile.BadZipFile, ElementTree.ParseError):
        raise ParseError("unreadable") from None

    def extract_text(element) -> str:
        text = "".join(
            t.text or "" for t in element.findall("{*}t") + element.findall("{*}r/{*}t")
        )
        return re.sub(r"_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)

    rel_id = (
        parts["xl/workbook.xml"]
        .findall(".//{*}sheet")[tab]
        .get(f"{{{_DOCUMENT_RELS_NAMESPACE}}}id")
    )
    target = (
        parts["xl/_rels/workbook.xml.rels"].find(f"*[@Id='{rel_id}']").get("Target")
    )
    shared_strings = [
        extract_text(element) for element in parts.get("xl/sharedStrings.xml", [])
    ]
    cells = {}
    for cell in parts["xl/" + target.removeprefix("/xl/")].findall(".//{*}c"):
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.get("r")).groups()
        column = sum(
            (ord(letter) - 64) * 26**i for i, letter in enumerate(reversed(letters))
        )
        if cell.get("t") == "s":
            value = shared_strings[int(cell[0].text)]
        else:
            value = (
                extract_text(cell[0])
                if cell.get("t") == "inlineStr"
                else NumericCell(cell[0].text)
            )
        if value:
            cells[int(row), column] = value
    height, width = (
        max((coords[axis] for coords in cells), default=0) for axis in (0, 1)
    )
    return [
        [cells.get((r + 1, c + 1)) for c in range(width)] for r in range(max(height, 1))
    ]


def read_csv_grid(text: str) -> list[list]:
    """Parse CSV text into records, converting empty fields to None and skipping empty lines."""
    records = csv.reader(io.StringIO(text, newline=""))
    return [[field or None for field in record] for record in records if record]


def parse_number(text: str, type_name: str):
    if not _NUMBER_PATTERN.fullmatch(text) or abs(float(text)) == float("inf"):
        raise ParseError("bad_value")
    if type_name == "double":
        return float(text)
    value = Fraction(text)
    if value.denominator != 1 or not -(2**63) <= value < 2**63:
        raise ParseError("bad_value")
    return int(value)


def _parse_value(value, type_name: str, from_sheet: bool):
    if value is None:
        return None
    if type_name == "string":
        is_integer = isinstance(value, NumericCell) and Fraction(value).denominator == 1
        return str(int(Fraction(value))) if is_integer else str(value)
    if from_sheet and not isinstance(value, NumericCell):
        raise ParseError("bad_value")
    if type_name == "timestamp_ntz":
        return datetime(1899, 12, 30) + timedelta(seconds=round(float(value) * 86_400))
    return parse_number(value, type_name)


def read_delivery_grid(delivery: dict) -> list[list]:
    if "file_bytes" in delivery:
        return read_sheet_grid(delivery["file_bytes"])
    return read_csv_grid(delivery["file_text"])


def parse_delivery_rows(
    delivery: dict, schema, by_position: bool = False
) -> list[dict]:
    """Parse a delivery's data rows, or raise ``ParseError`` with the reason and first failing row."""
    header, *records = read_delivery_grid(delivery)
    header = schema.names if by_position else header
    if not set(schema.names) <= set(header):
        raise ParseError("missing_column", None)
    for row_number, record in enumerate(records, start=1):
        if len(record) != len(header):
            raise ParseError("ragged", row_number)
    types = {field.name: field.dataType.simpleString() for field in schema}
    rows, from_sheet = [], "file_bytes" in delivery
    for row_number, record in enumerate(records, start=1):
        cells = {name: record[header.index(name)] for name in types}
        try:
            rows.append(
                {
                    name: _parse_value(cells[name], types[name], from_sheet)
                    for name in types
                }
            )
        except ParseError:
            raise ParseError("bad_value", row_number) from None
    return rows


def read_deliveries(data_dir: str, table: str) -> list[dict]:
    """Read a table's deliveries, deduplicated by file ID and sorted by landing time."""
    rows = {
        row["file_id"]: row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }
    return sorted(rows.values(), key=lambda row: (row["landed_at"], row["file_id"]))
