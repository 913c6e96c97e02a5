"""Writers and unoptimized reference parsers for the five source file formats."""

import csv
import io
import json
import re
import zipfile
from collections.abc import Sequence
from datetime import datetime
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from riskmill.schema import SOURCES, Source

_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
NULL_TOKENS = {"", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"}
_TEXT_PARSERS = {
    "bigint": int,
    "int": int,
    "double": float,
    "string": str,
    "timestamp_ntz": datetime.fromisoformat,
}


def build_workbook(rows: Sequence[Sequence | str], shared_strings: str = "") -> bytes:
    """Build an XLSX file with its first sheet in sheet2.xml. Rows are value lists or raw XML."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return (
            ""
            if value is None or value != value
            else f'<c r="{address}"><v>{value}</v></c>'
        )

    def render_row(row_num: int, row: Sequence | str) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{row_num}", value)
            for i, value in enumerate(row)
        )
        return f"<row>{row if isinstance(row, str) else ''.join(cells)}</row>"

    sheet_data = "".join(
        render_row(row_num, row) for row_num, row in enumerate(rows, start=1)
    )
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
        '<sheet sheetId="2" r:id="b"/><sheet sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "xl/sharedStrings.xml": f'<sst xmlns="{_SHEET_NAMESPACE}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SHEET_NAMESPACE}"/>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SHEET_NAMESPACE}">'
        f"<sheetData>{sheet_data}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def parquet(table: pa.Table) -> bytes:
    """Serialize ``table`` to Parquet bytes."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    return buffer.getvalue().to_pybytes()


def encode(source: Source, table: pa.Table) -> bytes:
    """Select the source's columns from ``table`` and serialize them in its file format."""
    table = table.select(list(source.columns)).rename_columns(source.file_headers)
    rows = [
        {name: v if v == v else None for name, v in row.items()}
        for row in table.to_pylist()
    ]
    rows_with_header = [source.file_headers, *(list(row.values()) for row in rows)]
    match source.file_format:
        case "csv":
            csv.writer(buffer := io.StringIO()).writerows(rows_with_header)
            return buffer.getvalue().encode()
        case "jsonl":
            return "\n".join(map(json.dumps, rows)).encode()
        case "xml":
            root = ElementTree.Element("customers")
            for row in rows:
                customer = ElementTree.SubElement(root, "customer")
                for name, value in row.items():
                    null_token = "" if source.columns[name] == "string" else "NaN"
                    element = ElementTree.SubElement(customer, name)
                    element.text = null_token if value is None else str(value)
            return ElementTree.tostring(root)
        case "xlsx":
            return build_workbook(rows_with_header)
    return parquet(table)


def decode(source: Source, content: bytes) -> list[dict | None] | None:
    """Parse a file into records, with None for each malformed one. Return None if unreadable."""
    try:
        header, records = _read_raw_records(source, content)
    except (ElementTree.ParseError, zipfile.BadZipFile, pa.ArrowInvalid):
        return None
    return (
        [_cast_record(source, record) for record in records]
        if source.key in header
        else None
    )


def parse_valid_records(file_row: dict) -> list[dict] | None:
    """Return a ``delivery_files`` row's valid records (amounts as text), or None if unreadable."""
    (source,) = (source for source in SOURCES if source.name == file_row["source_name"])
    records = decode(source, file_row["file_bytes"])
    if records is None:
        return None
    return [
        record
        | {
            name: repr(record[name])
            for name in source.money
            if record[name] is not None
        }
        for record in filter(None, records)
    ]


def _read_raw_records(source: Source, content: bytes) -> tuple[Sequence[str], list]:
    match source.file_format:
        case "csv":
            reader = csv.DictReader(
                io.StringIO(content.decode("utf-8-sig"), newline="")
            )
            return reader.fieldnames or [], list(reader)
        case "jsonl":
            lines = [line for line in content.decode().split("\n") if line.strip()]
            return source.file_headers if lines else [], lines
        case "xml":
            customers = ElementTree.fromstring(content).findall("customer")
            return source.file_headers, [
                {e.tag: e.text or "" for e in row} for row in customers
            ]
        case "parquet":
            table = pq.ParquetFile(pa.BufferReader(content)).read(use_threads=False)
            return table.column_names, table.to_pylist()
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared_strings = [
        "".join(item.itertext())
        for item in ElementTree.XML(archive.read("xl/sharedStrings.xml"))
    ]
    cell_parsers = {
        "s": lambda text: shared_strings[int(text)],
        "inlineStr": str,
        None: float,
    }
    sheet_path = ElementTree.XML(archive.read("xl/_rels/workbook.xml.rels"))[0].get(
        "Target"
    )
    header_row, *rows = (
        {
            cell.get("r")[0]: cell_parsers[cell.get("t")]("".join(cell.itertext()))
            for cell in row
        }
        for row in ElementTree.XML(archive.read(f"xl/{sheet_path}")).iterfind(
            ".//{*}row"
        )
        if len(row)
    )
    names = {letter: name.strip() for letter, name in header_row.items()}
    return list(names.values()), [
        {names[letter]: row[letter] for letter in row} for row in rows
    ]


def _cast_record(source: Source, record: dict | str) -> dict | None:
    try:
        record = json.loads(record) if isinstance(record, str) else record
        get_field = record.__getitem__ if source.file_format == "xml" else record.get
        headers = zip(source.columns, source.file_headers)
        typed = {
            name: _cast_value(source, name, get_field(header))
            for name, header in headers
        }
    except (KeyError, ValueError):
        return None
    return None if None in record else typed


def _cast_value(source: Source, column: str, value: object) -> object:
    dtype = source.columns[column]
    if value is None or (
        source.file_format in ("csv", "xlsx") and value in NULL_TOKENS
    ):
        return None
    if column in source.money:
        text = re.sub("[$,]", "", str(value)).strip()
        if not re.fullmatch(r"[-+.e0-9]+|nan", text.lower()):
            raise ValueError(text)
        value = float(text)
    elif (
        source.file_format in ("jsonl", "xlsx")
        and isinstance(value, str)
        and dtype != "string"
    ):
        raise ValueError(value)
    else:
        value = _TEXT_PARSERS[dtype](value)
    return value if value == value and value != "" else None
