"""Landed zipped spreadsheet workbooks read as bar rows.

Each landed file is a ZIP holding one Office Open XML workbook.  A table holds
their contents, one file per row, and they are parsed on the executors
(standard-library ``zipfile`` and ``xml.etree``), so any number of workbooks is
read in parallel.  Only the named sheet is decoded;
its header row is mapped to bar columns and each later row becomes a bar.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame

# Night-session futures workbook: sheet name and its headers for date and OHLCV.
NIGHT_SHEET = "ナイト場足"
NIGHT_HEADERS = {"日付": "date", "始値": "open", "高値": "high", "安値": "low",
                 "終値": "close", "出来高": "volume"}

COLUMNS = ["file_name", "date", "open", "high", "low", "close", "volume", "error"]
BAR_SCHEMA = ("file_name string, date date, open double, high double, low double, close double, "
              "volume bigint, error string")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_EXCEL_EPOCH = dt.date(1899, 12, 30)
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(z: zipfile.ZipFile, sheet: str) -> str | None:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rid = None
    for s in book.iterfind("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet:
            rid = s.get(f"{{{_NS['r']}}}id")
    if rid is None:
        return None
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return None


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
            for si in root.iterfind("m:si", _NS)]


def sheet_rows(content: bytes, sheet: str) -> list[list]:
    """Cell values of one sheet as rows of Python values (str, float or None)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        path = _sheet_path(z, sheet)
        if path is None:
            return []
        strings = _shared_strings(z)
        root = ElementTree.fromstring(z.read(path))
    rows = []
    for row in root.iterfind("m:sheetData/m:row", _NS):
        cells: dict[int, object] = {}
        for c in row.iterfind("m:c", _NS):
            m = _CELL_REF.match(c.get("r", ""))
            col = _column_index(m.group(1)) if m else len(cells)
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                value = strings[int(v.text)]
            elif kind == "inlineStr":
                value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif kind == "str" and v is not None:
                value = v.text
            elif v is not None and v.text is not None:
                value = float(v.text)
            else:
                value = None
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _to_date(v) -> dt.date | None:
    if v is None:
        return None
    if isinstance(v, float):
        return _EXCEL_EPOCH + dt.timedelta(days=int(v))
    text = str(v).strip().replace("/", "-")
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def _to_float(v) -> float | None:
    if v is None or v == "":
        return None
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def bars_from_workbook(name: str, content: bytes, sheet: str, headers: dict[str, str]) -> pd.DataFrame:
    """Bars of one workbook's sheet: header row mapped by ``headers``, one bar per later row."""
    rows = sheet_rows(content, sheet)
    cols = ["date", "open", "high", "low", "close", "volume"]
    out = {c: [] for c in cols}
    if rows:
        position = {headers[h.strip()]: i for i, h in enumerate(rows[0])
                    if isinstance(h, str) and h.strip() in headers}
        for r in rows[1:]:
            def cell(c):
                i = position.get(c)
                return r[i] if i is not None and i < len(r) else None
            day = _to_date(cell("date"))
            if day is None:
                continue
            out["date"].append(day)
            for c in ("open", "high", "low", "close"):
                out[c].append(_to_float(cell(c)))
            vol = _to_float(cell("volume"))
            out["volume"].append(None if vol is None else int(vol))
    pdf = pd.DataFrame(out)
    pdf["volume"] = pdf["volume"].astype("Int64")
    pdf.insert(0, "file_name", name)
    return pdf


def read_workbooks(files: DataFrame, sheet: str = NIGHT_SHEET, headers: dict[str, str] | None = None) -> DataFrame:
    """Bars of the named sheet of every zipped workbook in ``files`` (file_name, content).

    A file that cannot be read gives one row with its ``error`` and no date, and stops no other.
    """
    mapping = headers or NIGHT_HEADERS

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, blob in zip(pdf["file_name"], pdf["content"]):
                try:
                    with zipfile.ZipFile(io.BytesIO(blob)) as outer:
                        books = [outer.read(n) for n in outer.namelist() if n.lower().endswith(".xlsx")]
                    bars = [bars_from_workbook(name, book, sheet, mapping) for book in books]
                except (zipfile.BadZipFile, ElementTree.ParseError, KeyError, ValueError, TypeError) as problem:
                    bars = [pd.DataFrame({"file_name": [name], "date": [None], "error": [repr(problem)]})]
                for table in bars:
                    yield table.reindex(columns=COLUMNS).astype({"file_name": object, "error": object})

    return files.select("file_name", "content").mapInPandas(parse, BAR_SCHEMA)
