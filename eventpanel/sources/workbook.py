"""Read delivered spreadsheet workbooks (.xlsx) as a typed DataFrame.

Spark has no workbook source, and a workbook (a zip archive) cannot be
split, so the job is spread across files: ``binaryFile`` lists and loads
the workbooks, and ``mapInPandas`` decodes each one on an executor.  The
decoder handles cell values only: sheet lookup by name, shared and inline
strings, skipped (empty) cells and rows, cached formula results and booleans.  Every
cell comes out as text; typing, null tokens and spreadsheet serial dates
are then handled by Spark expressions against the declared schema.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
# Day zero of spreadsheet serial dates (the 1900 date system).
SERIAL_DAY_ZERO = "1899-12-30"
SOURCE_FILE = "source_file"
# Characters that XML can't hold are written as their code, such as _x000D_.
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
# Rows passed on at a time.
PART_ROWS = 10_000

# The decoder runs in Python workers; ship this module's code with the task
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node: ET.Element) -> str:
    """The text of a string element: its own and that of its runs, but no phonetic guides, with escapes decoded."""
    parts = [t.text or "" for t in [*node.findall(f"{_MAIN}t"), *node.findall(f"{_MAIN}r/{_MAIN}t")]]
    text = _ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(parts))
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _elements(archive: zipfile.ZipFile, path: str, tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` of a part of the workbook, one at a time; each is dropped once the next is asked for."""
    with archive.open(path) as part:
        parents: list[ET.Element] = []
        for event, element in ET.iterparse(part, events=("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == f"{_MAIN}{tag}":
                yield element
                parents[-1].clear()


def _sheet_path(archive: zipfile.ZipFile, sheet: str | int) -> str:
    book = ET.fromstring(archive.read("xl/workbook.xml"))
    sheets = list(book.iter(f"{_MAIN}sheet"))
    if isinstance(sheet, int):
        chosen = sheets[sheet]
    else:
        matches = [s for s in sheets if s.get("name") == sheet]
        if not matches:
            raise ValueError(f"workbook has no sheet named {sheet!r}")
        chosen = matches[0]
    rel_id = chosen.get(f"{_REL}id")
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship") if r.get("Id") == rel_id)
    target = target.lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def _cell_value(cell: ET.Element, shared: Sequence[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN}is")
        return _text(inline) if inline is not None else None
    raw = cell.findtext(f"{_MAIN}v")
    if raw is None:
        return None
    if kind == "s":
        return shared[int(raw)]
    if kind == "b":
        return "true" if raw == "1" else "false"
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), raw) if kind == "str" else raw


def sheet_rows(content: bytes, sheet: str | int = 0) -> Iterator[tuple[int, dict[int, str]]]:
    """The rows of one sheet that hold a value: each one's number, from 0, and its cells' text by column.

    The sheet is read as a stream; rows without a value are left out, however
    far down a formatted one lies.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = []
        if "xl/sharedStrings.xml" in archive.namelist():
            shared = [_text(item) for item in _elements(archive, "xl/sharedStrings.xml", "si")]
        number = -1
        for row in _elements(archive, _sheet_path(archive, sheet), "row"):
            number = int(row.get("r")) - 1 if row.get("r") else number + 1
            cells, column = {}, -1
            for cell in row.iter(f"{_MAIN}c"):
                ref = cell.get("r")
                column = _column_index(_CELL_REF.match(ref).group(1)) if ref else column + 1
                value = _cell_value(cell, shared)
                if value is not None:
                    cells[column] = value
            if cells:
                yield number, cells


def _decoder(columns: Sequence[str], sheet: str | int, skip_rows: int):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = (cells for number, cells in sheet_rows(bytes(content), sheet) if number >= skip_rows)
                header = {name: column for column, name in reversed(next(rows, {}).items())}
                if header and (missing := [name for name in columns if name not in header]):
                    raise ValueError(f"{path}: the header lacks {', '.join(missing)}")
                while part := list(islice(rows, PART_ROWS)):
                    out = pd.DataFrame({name: [r.get(header[name]) for r in part] for name in columns}, dtype=object)
                    out.insert(0, SOURCE_FILE, path)
                    yield out

    return decode


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.DateType):
        serial = text.try_cast("double")
        return F.when(serial.isNotNull(), F.date_add(F.lit(SERIAL_DAY_ZERO).cast("date"), F.floor(serial).cast("int"))).otherwise(
            F.try_to_date(text)
        )
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.IntegralType):
        number = text.try_cast("decimal(38,6)")  # whole numbers may be written 2010.0
        return F.when(number == F.floor(number), number.try_cast(data_type))
    return text.try_cast(data_type)


def read_workbooks(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sheet: str | int = 0,
    skip_rows: int = 0,
    null_tokens: Sequence[str] = (),
    header_names: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of one sheet of every ``*.xlsx`` workbook under ``path``, as ``read_sheets`` gives them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)
    return read_sheets(files, schema, sheet, skip_rows, null_tokens, header_names)


def read_sheets(
    files: DataFrame,
    schema: T.StructType,
    sheet: str | int = 0,
    skip_rows: int = 0,
    null_tokens: Sequence[str] = (),
    header_names: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of one sheet of every workbook in ``files`` (``path``, ``content``), typed by ``schema``.

    ``sheet`` is a sheet name or a 0-based position; ``skip_rows`` title rows
    are skipped and the next row is the header.  ``header_names`` maps a
    schema field to its header text when they differ.  Cell text equal to a
    ``null_tokens`` entry becomes null.  Columns are ``source_file`` and
    the schema's fields.
    """
    headers = header_names or {}
    raw_names = [headers.get(f.name, f.name) for f in schema]
    text_schema = T.StructType(
        [T.StructField(SOURCE_FILE, T.StringType())] + [T.StructField(n, T.StringType()) for n in raw_names]
    )
    text = files.select("path", "content").mapInPandas(_decoder(raw_names, sheet, skip_rows), text_schema)
    typed = [F.col(SOURCE_FILE)]
    for field, raw in zip(schema, raw_names):
        cell = F.col(f"`{raw}`")
        if null_tokens:
            cell = F.when(~cell.isin(*null_tokens), cell)
        typed.append(_typed(cell, field.dataType).alias(field.name))
    return text.select(*typed)
