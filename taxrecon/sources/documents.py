"""Filed return documents (docx) as ordered paragraph and table-row blocks.

Spark distributes the files; each is decoded in the executors with the standard library (a
docx file is a zip whose ``word/document.xml`` holds the body). Top-level paragraphs and tables
are numbered in document order. A table gives one block row per table row; a merged cell is
repeated in every grid column and row that it covers, so a merged banner row has equal cells. Tabs
and line breaks inside a text are kept.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxrecon.sources.batches import frames

_W = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"

BLOCKS = T.StructType(
    [
        T.StructField("doc", T.StringType()),
        T.StructField("block_no", T.IntegerType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)


def _q(tag: str) -> str:
    return f"{{{_W}}}{tag}"


_MARKS = {_q("tab"): "\t", _q("br"): "\n", _q("cr"): "\n", _q("noBreakHyphen"): "-"}


def _para_text(p) -> str:
    """Text of a paragraph's runs; the tab stops among its properties are no text."""
    parts = []
    for run in p.iter(_q("r")):
        parts += [(el.text or "") if el.tag == _q("t") else _MARKS.get(el.tag, "") for el in run]
    return "".join(parts)


def _covers_on(tc) -> bool:
    """True if the cell only continues a vertical merge from the row above."""
    merge = tc.find(f"{_q('tcPr')}/{_q('vMerge')}")
    return merge is not None and merge.get(_q("val"), "continue") == "continue"


def _table_rows(table) -> Iterator[list[str]]:
    above: list[str] = []
    for tr in table.findall(_q("tr")):
        cells: list[str] = []
        for tc in tr.findall(_q("tc")):
            span = tc.find(f"{_q('tcPr')}/{_q('gridSpan')}")
            n = int(span.get(_q("val"))) if span is not None else 1
            if _covers_on(tc) and len(cells) < len(above):
                text = above[len(cells)]
            else:
                text = "\n".join(_para_text(p) for p in tc.findall(_q("p"))).strip()
            cells.extend([text] * n)
        yield cells
        above = cells


def document_blocks(content: bytes) -> Iterator[tuple[int, int, str, str | None, list[str] | None]]:
    """(block_no, row_no, kind, text, cells) of the body's top-level paragraphs and tables."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        root = ET.fromstring(z.read("word/document.xml"))
    body = root.find(_q("body"))
    block = 0
    for child in list(body) if body is not None else []:
        if child.tag == _q("p"):
            yield block, 0, "paragraph", _para_text(child).strip(), None
            block += 1
        elif child.tag == _q("tbl"):
            for r, cells in enumerate(_table_rows(child)):
                yield block, r, "table", None, cells
            block += 1


def _decode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            blocks = ((path, *block) for block in document_blocks(bytes(content)))
            yield from frames(blocks, BLOCKS.names)


def read_documents(spark: SparkSession, path: str, glob: str = "*.docx") -> DataFrame:
    """Blocks of every return document under ``path``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(_decode, BLOCKS)


def with_entity(blocks: DataFrame, pattern: str = r"/([^/]+)/[^/]+$") -> DataFrame:
    """Add ``entity`` taken from the document path (by default its folder name)."""
    return blocks.withColumn("entity", F.regexp_extract("doc", pattern, 1))
