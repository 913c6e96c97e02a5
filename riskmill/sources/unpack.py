"""Parse formats that Spark has no SQL expression for: XML documents, workbooks and Parquet bytes.

These helpers run on executors and only extract cells; casting and validation happen in Spark. The
module imports nothing from the package, so it can be shipped to executors that lack the package.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq

Unpacker = Callable[[bytes, pa.StructType], pa.Array]
# Maps each column number to the cell's (text, is_number).
SheetRow = dict[int, tuple[str, bool]]

_FILES_PER_BATCH = 64


def unpack_batches(
    batches: Iterator[pa.RecordBatch], unpacker: Unpacker, record_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    """Replace ``file_bytes`` with each file's records, and set ``file_fault`` if parsing fails."""
    for batch in batches:
        for start in range(0, batch.num_rows, _FILES_PER_BATCH):
            files = batch.slice(start, _FILES_PER_BATCH)
            records, faults, offsets = [], [], [0]
            for content in files.column("file_bytes"):
                file_records, fault = _try_unpack(
                    unpacker, content.as_py(), record_type
                )
                records.append(file_records)
                faults.append(fault)
                offsets.append(offsets[-1] + len(file_records))
            records_per_file = pa.ListArray.from_arrays(
                offsets, pa.concat_arrays(records)
            )
            yield (
                files.drop_columns("file_bytes")
                .append_column("file_fault", pa.array(faults, pa.string()))
                .append_column("_records", records_per_file)
            )


def xml_records(content: bytes, record_type: pa.StructType, row_tag: str) -> pa.Array:
    """Extract the requested children's text from each ``row_tag`` directly under the root."""
    records = [
        {child.tag: child.text or "" for child in reversed(element)}
        for element in ElementTree.fromstring(content).findall(row_tag)
    ]
    return pa.array(records, record_type)


def parquet_records(content: bytes, record_type: pa.StructType) -> pa.Array:
    """Read the requested columns from a Parquet file. Only the first column is required."""
    file = pq.ParquetFile(pa.BufferReader(content))
    file_columns = set(file.schema_arrow.names)
    _require_column(record_type[0].name, file_columns)
    table = file.read(
        [field.name for field in record_type if field.name in file_columns], False
    )
    columns = [
        (
            table[field.name].combine_chunks().cast(field.type)
            if field.name in file_columns
            else pa.nulls(table.num_rows, field.type)
        )
        for field in record_type
    ]
    return pa.StructArray.from_arrays(columns, fields=list(record_type))


def workbook_records(content: bytes, record_type: pa.StructType) -> pa.Array:
    """Read the requested cells from the first sheet's data rows as (text, is_number) pairs."""
    header, rows = _read_first_sheet(content)
    _require_column(record_type[0].name, header)
    column_numbers = [header.get(field.name) for field in record_type]
    return pa.array([tuple(map(row.get, column_numbers)) for row in rows], record_type)


def workbook_header(content: bytes, record_type: pa.StructType) -> pa.Array:
    """Return one record per column name in the first sheet's header, from left to right."""
    header, _ = _read_first_sheet(content)
    return pa.array([(name,) for name in sorted(header, key=header.get)], record_type)


def _try_unpack(
    unpacker: Unpacker, content: bytes, record_type: pa.StructType
) -> tuple[pa.Array, str | None]:
    try:
        return unpacker(content, record_type), None
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files can raise almost any exception type and must not fail the job.
        return pa.array([], record_type), f"{type(error).__name__}: {error}"


def _require_column(key: str, names: Sequence[str]) -> None:
    if key not in names:
        raise ValueError(f"no column {key}")


def _read_first_sheet(content: bytes) -> tuple[dict[str, int], Iterator[SheetRow]]:
    """Return a mapping of header names to column numbers, and the non-empty data rows."""
    rows = filter(None, _iter_first_sheet_rows(zipfile.ZipFile(io.BytesIO(content))))
    return {
        text.strip(): column for column, (text, _) in reversed(next(rows, {}).items())
    }, rows


def _iter_first_sheet_rows(archive: zipfile.ZipFile) -> Iterator[SheetRow]:
    def read_part(target: str) -> ElementTree.Element:
        return ElementTree.fromstring(
            archive.read(posixpath.join("/xl", target).lstrip("/"))
        )

    workbook = read_part("workbook.xml")
    relationships = read_part("_rels/workbook.xml.rels")
    namespace = workbook.tag.removesuffix("workbook")
    sheet = workbook.find(f"{namespace}sheets/{namespace}sheet")
    sheet_id = next(value for name, value in sheet.items() if name.endswith("}id"))
    shared_strings = [
        _parse_rich_text(item, namespace)
        for rel in relationships
        if rel.get("Type").endswith("/sharedStrings")
        for item in read_part(rel.get("Target"))
    ]
    target = next(
        rel.get("Target") for rel in relationships if rel.get("Id") == sheet_id
    )
    for row in read_part(target).iter(f"{namespace}row"):
        cells, column = {}, 0
        for cell in row:
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cell_type, value = cell.get("t", "n"), cell.findtext(f"{namespace}v")
            if cell_type == "inlineStr":
                cells[column] = (
                    "".join(_parse_rich_text(item, namespace) for item in cell),
                    False,
                )
            elif value and cell_type == "n":
                cells[column] = (_normalize_number_text(value), True)
            elif value and cell_type == "b":
                cells[column] = ("TRUE" if value == "1" else "FALSE", False)
            elif value:
                cells[column] = (
                    shared_strings[int(value)] if cell_type == "s" else value,
                    False,
                )
        yield cells


def _parse_rich_text(item: ElementTree.Element, namespace: str) -> str:
    text = "".join(
        run.findtext(f"{namespace}t", "")
        for run in (item, *item.findall(f"{namespace}r"))
    )
    return re.sub("_x(00[0-9A-F]{2})_", lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _normalize_number_text(value: str) -> str:
    """Format whole numbers like 48.0 and 4.8E1 as 48, since workbooks have one numeric type."""
    if value.isdigit() or not re.fullmatch(r"-?\d+(\.\d*)?([eE]\+?\d\d?)?", value):
        return value
    number = Decimal(value)
    return str(int(number)) if number == int(number) else value
