"""Quarterly returns written as documents (docx), laid out as filed ones are.

Each section has a heading and a table. In the table a merged row names the vendor and tax id of the
deductions below it, and the last row has the totals. Deductions without a tax id can't be filed
yet; they follow in a list of their own.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Sequence
from itertools import groupby
from urllib.parse import quote
from xml.sax.saxutils import escape

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.config import FILING_HEADERS
from taxrecon.operators.scan import prefix_scan

_WORD = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_MAIN = "application/vnd.openxmlformats-officedocument.wordprocessingml.document.main+xml"
_PARTS = {
    "[Content_Types].xml": f'<Types xmlns="{_PACKAGE}/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    f'<Override PartName="/word/document.xml" ContentType="{_MAIN}"/></Types>',
    "_rels/.rels": f'<Relationships xmlns="{_PACKAGE}/relationships"><Relationship Id="r1" Target="word/document.xml" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument"/></Relationships>',
}
_NOT_XML = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
_OPEN_HEADERS = ("Vendor", "Section", "Date", "Amount", "Tax")


def _paragraph(text: str) -> str:
    return f'<w:p><w:r><w:t xml:space="preserve">{escape(_NOT_XML.sub("", text))}</w:t></w:r></w:p>'


def _row(cells: Sequence[str]) -> str:
    return "<w:tr>" + "".join(f"<w:tc>{_paragraph(c)}</w:tc>" for c in cells) + "</w:tr>"


def _banner(text: str, width: int) -> str:
    return f'<w:tr><w:tc><w:tcPr><w:gridSpan w:val="{width}"/></w:tcPr>{_paragraph(text)}</w:tc></w:tr>'


def _date(value) -> str:
    return "" if pd.isna(value) else value.strftime("%d-%m-%Y")


def _section_table(rows: list) -> Iterable[str]:
    yield _row(FILING_HEADERS)
    for (vendor, pan), own in groupby(rows, key=lambda r: (r.vendor, r.pan)):
        yield _banner(f"{vendor or ''} : {pan}", len(FILING_HEADERS))
        for r in own:
            yield _row([_date(r.payment_date), str(r.amount_paid), str(r.tds_deducted), r.challan_no, r.challan_date])
    yield _row(["Total", str(sum(r.amount_paid for r in rows)), str(sum(r.tds_deducted for r in rows)), "", ""])


def return_document(title: str, rows: list) -> bytes:
    """A return with the given deductions, which are sorted as they are to appear."""
    body = [_paragraph(title)]
    for section, own in groupby((r for r in rows if r.has_tax_id), key=lambda r: r.section):
        body += [_paragraph(f"{section} - Tax deducted"), "<w:tbl>", *_section_table(list(own)), "</w:tbl>"]
    without = [r for r in rows if not r.has_tax_id]
    if without:
        body += [_paragraph("Deductions without a tax id"), "<w:tbl>", _row(_OPEN_HEADERS)]
        body += [_row([r.vendor or "", r.section, _date(r.payment_date), str(r.amount_paid), str(r.tds_deducted)]) for r in without]
        body.append("</w:tbl>")
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as package:
        for name, content in _PARTS.items():
            package.writestr(name, content)
        package.writestr("word/document.xml", f'<w:document xmlns:w="{_WORD}"><w:body>{"".join(body)}</w:body></w:document>')
    return out.getvalue()


def write_returns(drafts: DataFrame, out: str, rows_per_document: int = 20_000) -> DataFrame:
    """Write one return per entity and quarter under ``out``; gives the path and rows of each document.

    A return with more than ``rows_per_document`` deductions is split over several documents, which
    different tasks write; each has its own headings, banners and totals. A task that runs again
    writes the same documents. ``drafts`` is read more than once, so pass a stored table.
    """
    keys = ["entity", "quarter"]
    listed = drafts.withColumn("without_id", (~F.col("has_tax_id")).cast("int"))
    order = ["without_id", "section", "vendor", "pan", "payment_date", "voucher_key"]
    numbered = prefix_scan(
        listed, keys, order, sums={"position": F.lit(1).cast("long")}, include_current=False,
        bounds_on=[*keys, *order], nullable_keys=True,
    )
    dealt = numbered.withColumn("document", F.floor(F.col("position") / rows_per_document) + 1)

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        rows = list(rows.sort_values("position").itertuples(index=False))
        entity, quarter, number = rows[0].entity, rows[0].quarter, rows[0].document
        name = "undated" if pd.isna(quarter) else f"Q{int(quarter)}"
        path = f"{out}/{quote(entity or 'unnamed')}/{name}{f'-{number}' if number > 1 else ''}.docx"
        system, place = FileSystem.from_uri(path)
        system.create_dir(place.rpartition("/")[0])
        with system.open_output_stream(place, compression=None) as file:
            file.write(return_document(f"Draft return of {entity}, {name}", rows))
        return pd.DataFrame({"path": [path], "rows": [len(rows)]})

    return dealt.groupBy(*keys, "document").applyInPandas(write, "path string, rows long")
