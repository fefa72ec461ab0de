"""Readers: journal ingest with quarantine, xlsx workbooks and docx returns written in the test."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from taxrecon.sources import documents
from taxrecon.sources.schemas import LEDGER_ACCOUNTS
from taxrecon.sources.tables import SchemaMismatch, read_table


def test_schema_check_fails_on_retyped_column(spark, data_dir, scratch):
    src = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ledger_accounts.parquet"))
    path = os.path.join(scratch, "ledgers")
    src.withColumn("alter_id", F.col("alter_id").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "ledger_accounts", verify=True)


def _xlsx(rows):
    shared = ["master_id", "entity", "ledger_name"]
    ss = "".join(f"<si><t>{s}</t></si>" for s in shared)
    cells = []
    for r, vals in enumerate(rows, start=1):
        cs = []
        for c, v in zip("ABCDEFGH", vals):
            if v is None:
                continue
            if r == 1:
                cs.append(f'<c r="{c}{r}" t="s"><v>{shared.index(v)}</v></c>' if v in shared else f'<c r="{c}{r}" t="inlineStr"><is><t>{v}</t></is></c>')
            elif isinstance(v, (int, float)):
                cs.append(f'<c r="{c}{r}"><v>{v}</v></c>')
            else:
                cs.append(f'<c r="{c}{r}" t="inlineStr"><is><t>{v}</t></is></c>')
        cells.append(f'<row r="{r}">{"".join(cs)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="Ledgers" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{ss}</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(cells)}</sheetData></worksheet>")
    return buf.getvalue()


def test_document_blocks_repeat_merged_cells(spark, scratch):
    w = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"

    def p(t):
        return f"<w:p><w:r><w:t>{t}</w:t></w:r></w:p>"

    body = (p(" 194C - Contractors ") + "<w:tbl>"
            + "<w:tr>" + "".join(f"<w:tc>{p(h)}</w:tc>" for h in ["A", "B", "C"]) + "</w:tr>"
            + f'<w:tr><w:tc><w:tcPr><w:gridSpan w:val="3"/></w:tcPr>{p("Acme : AAACA1111A")}</w:tc></w:tr>'
            + "</w:tbl>" + p("end"))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", f'<w:document xmlns:w="{w}"><w:body>{body}</w:body></w:document>')
    folder = os.path.join(scratch, "docs", "C1")
    os.makedirs(folder)
    with open(os.path.join(folder, "q1.docx"), "wb") as fh:
        fh.write(buf.getvalue())
    got = documents.with_entity(documents.read_documents(spark, os.path.join(scratch, "docs"))).orderBy("block_no", "row_no").collect()
    assert [(r["block_no"], r["row_no"], r["kind"], r["text"], r["cells"]) for r in got] == [
        (0, 0, "paragraph", "194C - Contractors", None),
        (1, 0, "table", None, ["A", "B", "C"]),
        (1, 1, "table", None, ["Acme : AAACA1111A"] * 3),
        (2, 0, "paragraph", "end", None),
    ]
    assert got[0]["entity"] == "C1"


def _inline_xlsx(rows):
    """A workbook whose cells are all typed text or numbers, without shared strings."""
    def cell(v):
        if v is None:
            return "<c/>"
        return f"<c><v>{v}</v></c>" if isinstance(v, (int, float)) else f'<c t="inlineStr"><is><t>{v}</t></is></c>'

    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    data = "".join(f"<row>{''.join(map(cell, r))}</row>" for r in rows)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{office}"><sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{package}"><Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{data}</sheetData></worksheet>")
    return buf.getvalue()


def _save(content, *parts):
    path = os.path.join(*parts)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(content)


def test_document_keeps_vertical_merges_tabs_and_breaks():
    w = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"

    def tc(inner, props=""):
        return f"<w:tc><w:tcPr>{props}</w:tcPr><w:p><w:pPr><w:tabs><w:tab/></w:tabs></w:pPr><w:r>{inner}</w:r></w:p></w:tc>"

    rows = [
        tc("<w:t>Acme</w:t>", '<w:gridSpan w:val="2"/><w:vMerge w:val="restart"/>') + tc("<w:t>1</w:t><w:tab/><w:t>2</w:t>"),
        tc("", '<w:gridSpan w:val="2"/><w:vMerge/>') + tc("<w:t>3</w:t><w:br/><w:t>4</w:t>"),
        tc("") + tc("<w:t>b</w:t>") + tc("<w:t>5</w:t>"),
    ]
    body = "<w:tbl>" + "".join(f"<w:tr>{r}</w:tr>" for r in rows) + "</w:tbl>"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", f'<w:document xmlns:w="{w}"><w:body>{body}</w:body></w:document>')
    assert [b[4] for b in documents.document_blocks(buf.getvalue())] == [
        ["Acme", "Acme", "1\t2"], ["Acme", "Acme", "3\n4"], ["", "b", "5"]]
