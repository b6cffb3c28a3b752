"""Decoding raw workbook exports (``.xlsx``) into export rows on the executors.

Spark has no reader for workbooks, so each file is decoded in Python where its
bytes are.  One file is held at a time; it is one channel's export of one run.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhist import schemas

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Header of each export column, as the collector's site writes them.
HEADERS = {"Url": "url", "Social": "social", "Likes": "likes", "Unused": "unused", "Comments": "comments",
           "Views": "views", "ER": "er", "Text": "text", "Date": "date"}
COUNTERS = {"likes", "unused", "comments", "views"}
DECODED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.EXPORT_ROWS) + ", unreadable boolean"


def _text(item) -> str:
    """Text of a string item, its formatted runs joined; reading aids are left out."""
    return "".join(t.text or "" for t in [*item.findall(f"{MAIN}t"), *item.findall(f"{MAIN}r/{MAIN}t")])


def _cell(cell, shared: list[str]) -> str | float | None:
    """A cell's value: text, number, or null where it is empty or an error."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{MAIN}is")
        return None if inline is None else _text(inline)
    value = cell.findtext(f"{MAIN}v")
    if value is None or kind == "e":
        return None
    if kind == "s":
        return shared[int(value)]
    return value if kind in ("str", "d") else float(value)


def _typed(name: str, value: str | float | None):
    """The value in its export column's type; what does not fit is null."""
    if value is None:
        return None
    if name in COUNTERS or name == "er":
        try:
            number = float(value)
        except ValueError:
            return None
        if name == "er":
            return number if math.isfinite(number) else None
        return int(number) if number.is_integer() and abs(number) < 2 ** 63 else None
    if isinstance(value, float):
        if name == "date":  # days since the format's day zero
            try:
                return str(dt.datetime(1899, 12, 30) + dt.timedelta(seconds=round(value * 86400)))
            except (ValueError, OverflowError):
                return None
        return f"{value:.15g}"
    return value


def _elements(book: zipfile.ZipFile, name: str, tag: str) -> Iterator[ElementTree.Element]:
    """Each finished element of a part of the workbook, freed again once the next one is asked for."""
    with book.open(name) as part:
        events = ElementTree.iterparse(part, events=("start", "end"))
        parents = []
        for event, element in events:
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == f"{MAIN}{tag}":
                yield element
                parents[-1].remove(element)


def _column(reference: str | None, following: int) -> int:
    """A cell's column from 1; a cell without a reference stands right of the one before."""
    letters = re.match("[A-Z]*", reference or "")[0]
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    return number or following


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict]]:
    """Rows of the first sheet: their numbers, and their cells' values by column from 1.

    The sheet is read row by row, so it is never in memory as a whole.  Rows and
    cells may leave out their references; they then follow the ones before.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        first = next(ElementTree.fromstring(book.read("xl/workbook.xml")).iter(f"{MAIN}sheet")).get(LINK)
        links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = next(link.get("Target") for link in links if link.get("Id") == first)
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(i) for i in _elements(book, "xl/sharedStrings.xml", "si")]
        number = 0
        for row in _elements(book, target.lstrip("/") if target.startswith("/") else f"xl/{target}", "row"):
            number = int(row.get("r") or number + 1)
            cells, at = {}, 0
            for cell in row.iter(f"{MAIN}c"):
                at = _column(cell.get("r"), at + 1)
                cells[at] = _cell(cell, shared)
            yield number, cells


def read_workbook(content: bytes) -> Iterator[dict]:
    """Rows of the first sheet under its header row, with their sheet row numbers."""
    columns = {}
    for number, cells in sheet_rows(content):
        if number == 1:
            columns = {at: HEADERS[name] for at, name in cells.items() if name in HEADERS}
        elif cells:
            yield {"sheet_row": number} | {n: _typed(n, cells.get(at)) for at, n in columns.items()}


def read_filled_rows(content: bytes) -> Iterator[dict]:
    """As ``read_workbook``, for sheets that people have edited.

    Only the export's own columns count, the first nine, under headers in any case.  Rows without a value there
    are left out, and empty strings are null.
    """
    known = {header.lower(): name for header, name in HEADERS.items()}
    columns = None
    for number, cells in sheet_rows(content):
        cells = {at: value for at, value in cells.items() if at <= len(HEADERS) and value not in (None, "")}
        if columns is None:
            columns = {at: known[str(name).lower()] for at, name in cells.items() if str(name).lower() in known}
        elif cells:
            yield {"sheet_row": number} | {n: _typed(n, cells.get(at)) for at, n in columns.items()}


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [*schemas.EXPORT_ROWS.names, "unreadable"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = [r | {"path": path, "unreadable": False} for r in read_workbook(bytes(content))]
            except Exception:  # whatever is wrong with a file, it is reported and the others load
                rows = [{"path": path, "unreadable": True}]
            yield pd.DataFrame(rows, columns=names, dtype=object)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Export rows of every workbook in ``files`` (``path``, ``content``).

    A file that cannot be read gives one row with only its ``path`` and
    ``unreadable`` set; one that holds only headers gives none.
    """
    return files.select("path", F.coalesce("content", F.lit(b"")).alias("content")).mapInPandas(_decode, DECODED)


ARRIVED = ("path string, sheet_row int, problem string, url string, views long, likes long, comments long, er double, "
           "text string, date string")
UNREADABLE, NO_ROWS = "unreadable", "no rows"


def _decode_arrived(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in ARRIVED.split(", ")]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = list(read_filled_rows(bytes(content))) or [{"sheet_row": 0, "problem": NO_ROWS}]
            except Exception:  # whatever is wrong with a file, it is reported and the others go on
                rows = [{"sheet_row": 0, "problem": UNREADABLE}]
            yield pd.DataFrame([r | {"path": path} for r in rows], columns=names, dtype=object)


def decode_arrived(files: DataFrame) -> DataFrame:
    """Filled rows of every workbook in ``files`` (``path``, ``content``), which may be a stream.

    A workbook that gives none has one row with ``sheet_row`` 0 and the ``problem``: 'unreadable' or 'no rows'.
    """
    books = files.where(F.col("path").endswith(".xlsx"))
    return books.select("path", F.coalesce("content", F.lit(b"")).alias("content")).mapInPandas(_decode_arrived, ARRIVED)
