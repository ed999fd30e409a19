"""Read ``.xlsx`` workbooks as sheet rows ``(file, row_no, cells)``.

A workbook is a zip of XML parts. Cells name most of their texts by number, and the texts stand in another part
that all tabs share. Python only streams through the parts of one workbook at a time and passes on what they list,
one row per cell and per text. Spark joins the cells with their texts and puts the rows together.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..context import materialize

# One row per thing found in a workbook. ``cell``: its row, column and own value, or the number of its shared text.
# ``text``: a shared text and its number. ``refused``: why the workbook cannot be read.
ITEM_SCHEMA = "file string, kind string, row_no int, col int, number int, value string"
ITEMS_PER_BATCH = 50_000


def _name(tag: str) -> str:
    """A tag or attribute without its namespace, which differs between the variants of the format."""
    return tag.rpartition("}")[2]


def _elements(part: io.BufferedIOBase, wanted: str) -> Iterator[ElementTree.Element]:
    """Elements named ``wanted``, each complete with its children and freed once the next is asked for."""
    open_elements = []
    for event, element in ElementTree.iterparse(part, events=("start", "end")):
        if event == "start":
            open_elements.append(element)
            continue
        open_elements.pop()
        if _name(element.tag) == wanted:
            yield element
            if open_elements:
                open_elements[-1].remove(element)


def _text(element: ElementTree.Element) -> str:
    """The text of a shared or inline string, its differently formatted pieces joined; reading aids are left out."""
    pieces = []
    for child in element:
        if _name(child.tag) == "t":
            pieces.append(child.text or "")
        elif _name(child.tag) == "r":
            pieces.extend(t.text or "" for t in child if _name(t.tag) == "t")
    return _unescape("".join(pieces))


def _unescape(text: str) -> str:
    """Characters that XML cannot hold are written as ``_x000B_``."""
    if "_x" not in text:
        return text
    text = re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text)
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _targets(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """The parts that ``part`` refers to: ``{id: (kind, name)}``."""
    folder, name = posixpath.split(part)
    found = {}
    listing = f"{folder}/_rels/{name}.rels".lstrip("/")
    if listing in archive.namelist():
        with archive.open(listing) as relations:
            for r in _elements(relations, "Relationship"):
                target = posixpath.normpath(posixpath.join("/", folder, r.get("Target", "")))
                found[r.get("Id")] = (r.get("Type", "").rpartition("/")[2], target.lstrip("/"))
    return found


def column_number(reference: str) -> int:
    """1 for a reference such as ``A7``, 28 for ``AB7``."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter.upper()) - ord("A") + 1
    return number


def _cells(part: io.BufferedIOBase) -> Iterator[tuple]:
    """Cells with a value. Rows and cells may leave out their place, which then follows the one before."""
    row_no = 0
    for row in _elements(part, "row"):
        before, row_no = row_no, int(row.get("r", row_no + 1))
        if row_no <= before:
            raise ValueError(f"row {row_no} follows row {before}")
        col = 0
        for cell in row:
            if _name(cell.tag) != "c":
                continue
            reference = cell.get("r")
            left, col = col, column_number(reference) if reference else col + 1
            if col <= left:
                raise ValueError(f"cell {reference} stands out of order")
            kind = cell.get("t", "n")
            content = {_name(child.tag): child for child in cell}
            if kind == "inlineStr" and "is" in content:
                yield "cell", row_no, col, None, _text(content["is"])
            elif "v" in content:
                stored = content["v"].text
                if kind == "s" and stored:
                    yield "cell", row_no, col, int(stored), None
                elif kind == "str":
                    yield "cell", row_no, col, None, _unescape(stored or "")
                elif stored:
                    yield "cell", row_no, col, None, stored


def workbook_items(content: bytes) -> Iterator[tuple]:
    """``(kind, row_no, col, number, value)`` for the first tab's cells and for the shared texts."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        book = next((name for kind, name in _targets(archive, "").values() if kind == "officeDocument"), None)
        if book is None:
            raise ValueError("no workbook inside")
        parts = _targets(archive, book)
        with archive.open(book) as listing:
            first = next(_elements(listing, "sheet"), None)
            if first is None:
                raise ValueError("no tab inside")
            link = next(value for key, value in first.items() if key.endswith("}id"))
        with archive.open(parts[link][1]) as sheet:
            yield from _cells(sheet)
        for kind, name in parts.values():
            if kind == "sharedStrings":
                with archive.open(name) as strings:
                    for number, item in enumerate(_elements(strings, "si")):
                        yield "text", None, None, number, _text(item)


UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, LookupError, ValueError,
              StopIteration, NotImplementedError, RuntimeError, OSError)


def _items_or_reason(file: str, content: bytes | None) -> Iterator[tuple]:
    try:
        for item in workbook_items(bytes(content or b"")):
            yield file, *item
    except UNREADABLE as error:
        yield file, "refused", None, None, None, str(error) or type(error).__name__


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in ITEM_SCHEMA.split(", ")]
    for books in batches:
        for file, content in zip(books["file"], books["content"]):
            items = _items_or_reason(file, content)
            while some := list(islice(items, ITEMS_PER_BATCH)):
                found = pd.DataFrame(some, columns=names)
                yield found.astype({"row_no": "Int32", "col": "Int32", "number": "Int32"})


def read_workbooks(workbooks: DataFrame, store: str) -> tuple[DataFrame, DataFrame]:
    """The first tab of every workbook as sheet rows, and the files refused as ``(file, reason)``.

    ``workbooks`` has one row per file: ``file``, its name, and ``content``, its bytes. What the workbooks list is
    stored once under ``store``, so they are unpacked once.

    Every row from 1 to the last one with a value is returned, blank ones with nulls, and all rows of a file are as
    long as its widest. Text cells give their text unchanged, other cells their stored value, so dates stay serial day
    numbers. Files without the ending ``.xlsx`` (in any case) and files that turn out damaged, even at their very end,
    are refused and give no rows. A workbook with an empty first tab gives no rows either, but is not refused.
    """
    fits = F.coalesce(F.lower("file").endswith(".xlsx"), F.lit(False))
    items = workbooks.filter(fits).select("file", "content").mapInPandas(_read_batches, ITEM_SCHEMA)
    items = materialize(items, f"{store}/items")
    damaged = items.filter(F.col("kind") == "refused").select("file", F.col("value").alias("reason"))
    refused = workbooks.filter(~fits).select("file", F.lit("not an .xlsx file").alias("reason")).unionByName(damaged)

    texts = items.filter(F.col("kind") == "text").select("file", "number", F.col("value").alias("text"))
    cells = items.filter(F.col("kind") == "cell").drop("kind").join(damaged, "file", "left_anti")
    size = cells.groupBy("file").agg(F.max("row_no").alias("rows"), F.max("col").alias("width"))
    # Cells with a value of their own have no number and meet no text.
    cells = cells.join(texts, ["file", "number"], "left").withColumn("value", F.coalesce("value", "text"))
    filled = cells.groupBy("file", "row_no").agg(F.map_from_entries(F.collect_list(F.struct("col", "value"))).alias("by_col"))
    rows = size.select("file", "width", F.explode(F.sequence(F.lit(1), "rows")).alias("row_no"))
    cells_in_order = F.transform(F.sequence(F.lit(1), "width"), lambda col: F.try_element_at("by_col", col))
    return rows.join(filled, ["file", "row_no"], "left").select("file", "row_no", cells_in_order.alias("cells")), refused
