"""The workbook reader on a hand-built .xlsx: two sheets, title rows, shared and inline strings,
skipped cells, serial dates and a null token."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

from pyspark.sql import types as T

from eventpanel.sources.workbook import read_sheets, read_workbooks, sheet_rows

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL_NS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
WS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"

# Made-up screen rows: three title rows, a header, then data with a skipped
# cell (C6), an inline string, a serial date (40182 = 2010-01-04) and the token ". .".
DATA_SHEET = f"""<?xml version="1.0"?><worksheet {NS}><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c></row>
<row r="2"><c r="A2" t="inlineStr"><is><t>Figures in millions</t></is></c></row>
<row r="4"><c r="A4" t="s"><v>1</v></c><c r="B4" t="s"><v>2</v></c><c r="C4" t="s"><v>3</v></c><c r="D4" t="inlineStr"><is><t>listed</t></is></c></row>
<row r="5"><c r="A5" t="s"><v>4</v></c><c r="B5"><v>57</v></c><c r="C5"><v>40182</v></c><c r="D5" t="b"><v>1</v></c></row>
<row r="6"><c r="A6" t="inlineStr"><is><r><t>Beta </t></r><r><t>Corp</t></r></is></c><c r="B6" t="s"><v>5</v></c></row>
<row r="7"><c r="A7" t="s"><v>6</v></c><c r="B7"><v>49.9</v></c><c r="C7" t="str"><f>DATE(2010,1,5)</f><v>40183</v></c></row>
</sheetData></worksheet>"""
SHARED = ["Top producers", "Company (c) ", "share", "since", "Alpha, Inc.", ". .", "Gamma"]


def build_workbook() -> bytes:
    out = io.BytesIO()
    shared = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in SHARED)
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook {NS} {REL_NS}><sheets>'
                   '<sheet name="Cover" sheetId="1" r:id="rId1"/><sheet name="2018" sheetId="2" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="{PKG}">'
                   f'<Relationship Id="rId1" Type="{WS}" Target="worksheets/cover.xml"/>'
                   f'<Relationship Id="rId7" Type="{WS}" Target="/xl/worksheets/data.xml"/></Relationships>')
        z.writestr("xl/worksheets/cover.xml", f'<?xml version="1.0"?><worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>cover</t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/data.xml", DATA_SHEET)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {NS}>{shared}</sst>')
    return out.getvalue()


def test_sheet_rows_decodes_cells():
    rows = dict(sheet_rows(build_workbook(), "2018"))
    assert rows[3] == dict(enumerate(["Company (c) ", "share", "since", "listed"]))
    assert rows[4] == dict(enumerate(["Alpha, Inc.", "57", "40182", "true"]))
    assert rows[5] == {0: "Beta Corp", 1: ". ."}
    assert list(sheet_rows(build_workbook(), 0)) == [(0, {0: "cover"})]


def test_text_is_exact_and_blank_rows_are_absent(spark):
    """Made-up names with a phonetic guide and escaped signs, and a formatted empty cell at the sheet's end."""
    rows = """<row r="1"><c r="A1" t="inlineStr"><is><t>name</t></is></c><c r="B1" t="inlineStr"><is><t>note</t></is></c></row>
<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c></row>
<row r="3"><c r="A3" s="1"/></row>
<row r="5"><c r="B5" t="inlineStr"><is><t>_x005F_x000D_ _xD83D__xDE00_</t></is></c></row>
<row r="1048576"><c r="A1048576" s="1"/></row>"""
    shared = '<si><t>漢字</t><rPh sb="0" eb="2"><t>かんじ</t></rPh></si><si><r><t>a_x000D_</t></r><r><t>b</t></r></si>'
    content = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(build_workbook())) as old, zipfile.ZipFile(content, "w") as new:
        for name in old.namelist():
            data = old.read(name)
            if name == "xl/sharedStrings.xml":
                data = f"<sst {NS}>{shared}</sst>".encode()
            elif name == "xl/worksheets/data.xml":
                data = f"<worksheet {NS}><sheetData>{rows}</sheetData></worksheet>".encode()
            new.writestr(name, data)
    files = spark.createDataFrame([("a", content.getvalue())], "path string, content binary")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("note", T.StringType())])
    found = [tuple(r)[1:] for r in read_sheets(files, schema, "2018").collect()]
    assert found == [("漢字", "a\rb"), (None, "_x000D_ \U0001f600")]


def test_read_workbooks_types_and_tokens(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    for i in range(2):
        with open(os.path.join(folder, f"book{i}.xlsx"), "wb") as fh:
            fh.write(build_workbook())
    schema = T.StructType([
        T.StructField("company_name", T.StringType()),
        T.StructField("share", T.DoubleType()),
        T.StructField("since", T.DateType()),
        T.StructField("listed", T.BooleanType()),
    ])
    df = read_workbooks(spark, folder, schema, sheet="2018", skip_rows=3, null_tokens=(". .",),
                        header_names={"company_name": "Company (c) "})
    got = sorted(tuple(r)[1:] for r in df.collect())
    want = sorted([
        ("Alpha, Inc.", 57.0, dt.date(2010, 1, 4), True),
        ("Beta Corp", None, None, None),
        ("Gamma", 49.9, dt.date(2010, 1, 5), None),
    ] * 2)
    assert got == want
    assert df.columns == ["source_file", "company_name", "share", "since", "listed"]
