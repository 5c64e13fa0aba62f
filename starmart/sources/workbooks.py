"""Spreadsheet workbooks (.xlsx) read on the executors.

Spark has no workbook source, so the files are read with the ``binaryFile``
source and decoded by ``mapInPandas``: a workbook is a zip of XML parts, and
the standard library's ``zipfile`` and ``xml.etree`` extract the cell
values of the named sheets. Each workbook is decoded by one task, so many
workbooks load in parallel; cells come out as text, keyed by the sheet's
header row, and are typed afterwards with Spark casts.

Supported cell forms: shared strings, inline strings, formula strings,
numbers and booleans; cells may be skipped (their position comes from the
cell reference). A requested sheet that a workbook lacks is an error.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")


class MissingSheet(ValueError):
    """A workbook lacks a requested sheet."""


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    # A string item is one <t> or several rich-text runs <r><t>.
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheet_paths(book: zipfile.ZipFile) -> dict[str, str]:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", _NS)}
    paths = {}
    for sheet in workbook.find("m:sheets", _NS).findall("m:sheet", _NS):
        target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
        paths[sheet.get("name")] = target if target.startswith("xl/") else f"xl/{target}"
    return paths


def sheet_rows(content: bytes, sheet: str) -> list[list[str | None]]:
    """All rows of one sheet as lists of cell text (None for empty cells)."""
    book = zipfile.ZipFile(io.BytesIO(content))
    paths = _sheet_paths(book)
    if sheet not in paths:
        raise MissingSheet(f"workbook has no sheet named {sheet!r}")
    shared: list[str] = []
    if "xl/sharedStrings.xml" in book.namelist():
        sst = ET.fromstring(book.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    root = ET.fromstring(book.read(paths[sheet]))
    rows = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for pos, cell in enumerate(row.findall("m:c", _NS)):
            ref = cell.get("r")
            col = _column_index(_REF.match(ref).group(1)) if ref else pos
            kind = cell.get("t", "n")
            value_node = cell.find("m:v", _NS)
            if kind == "inlineStr":
                node = cell.find("m:is", _NS)
                value = _text(node) if node is not None else None
            elif value_node is None or value_node.text is None:
                value = None
            elif kind == "s":
                value = shared[int(value_node.text)]
            elif kind == "b":
                value = "TRUE" if value_node.text == "1" else "FALSE"
            else:
                value = value_node.text
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbook_sheets(spark: SparkSession, path: str, sheets: Sequence[str],
                         columns: Sequence[str]) -> DataFrame:
    """Rows of the named sheets of every workbook under ``path``, as text.

    The first row of a sheet is its header; ``columns`` are taken by header
    name (a missing one is null). Output: ``file_name``, ``sheet``,
    ``row_no`` (1-based data row) and the ``columns`` as strings.
    """
    columns = list(columns)
    schema = T.StructType([T.StructField("file_name", T.StringType()),
                           T.StructField("sheet", T.StringType()),
                           T.StructField("row_no", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in columns])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_name, content in zip(batch["path"], batch["content"]):
                out = []
                for sheet in sheets:
                    rows = sheet_rows(bytes(content), sheet)
                    if not rows:
                        continue
                    header = rows[0]
                    where = {name: header.index(name) if name in header else None
                             for name in columns}
                    for number, row in enumerate(rows[1:], start=1):
                        out.append([file_name, sheet, number] + [
                            row[where[c]] if where[c] is not None and where[c] < len(row)
                            else None for c in columns])
                yield pd.DataFrame(out, columns=schema.fieldNames())

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInPandas(decode, schema=schema)


def type_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns by name; empty text counts as null.

    Spreadsheet numbers are doubles, so integer columns accept integral
    values such as ``91.0``; a fractional value there is an error.
    """
    out = []
    for c in df.columns:
        text = F.when(F.col(c) != "", F.col(c))
        if c not in types:
            out.append(F.col(c))
        elif types[c] in ("bigint", "long", "int", "integer"):
            number = text.cast("double")
            out.append(F.when(number == F.floor(number), number.cast(types[c]))
                       .when(number.isNotNull(),
                             F.raise_error(F.concat(F.lit(f"non-integral value in {c}: "), text)))
                       .alias(c))
        else:
            out.append(text.cast(types[c]).alias(c))
    return df.select(*out)
