"""Shapefiles written by hand: deleted records, points, null shapes, and shapes that are not read."""

import struct

import pandas as pd
import pytest

from parcelwise.sources import shapefiles
from parcelwise.sources.shapefiles import read_shapefiles


def shp(*records: bytes) -> bytes:
    body = b"".join(struct.pack(">ii", n, len(r) // 2) + r for n, r in enumerate(records, 1))
    return bytes(100) + body


def dbf(*records: tuple[str, str]) -> bytes:
    """``(mark, text)`` per record; the mark is a blank, or a star for a deleted record."""
    head = struct.pack("<B3BIHH20x", 3, 126, 1, 1, len(records), 65, 9) + struct.pack("<11sc4xBB14x", b"NAME", b"C", 8, 0)
    return head + b"\x0d" + b"".join(mark.encode() + text.encode().ljust(8) for mark, text in records)


def square(x: float) -> bytes:
    ring = [(x, 0), (x, 1), (x + 1, 1), (x + 1, 0), (x, 0)]
    return struct.pack("<i4d3i", 5, x, 0, x + 1, 1, 1, 5, 0) + b"".join(struct.pack("<2d", *p) for p in ring)


def point(x: float, y: float) -> bytes:
    return struct.pack("<i2d", 1, x, y)


def read(spark, folder, **files):
    for name, (shapes, attributes) in files.items():
        (folder / f"{name}.shp").write_bytes(shapes)
        (folder / f"{name}.dbf").write_bytes(attributes)
    return read_shapefiles(spark, str(folder), 2256).orderBy("file", "record").collect()


def test_a_deleted_record_goes_with_its_shape(spark, tmp_path):
    rows = read(spark, tmp_path, lots=(shp(square(0), square(10), square(20)), dbf((" ", "a"), ("*", "b"), (" ", "ç"))))
    assert [(r.record, r.attributes["NAME"], r.geometry[0][0][0].x) for r in rows] == [(1, "a", 0.0), (3, "ç", 20.0)]


def test_points_and_null_shapes(spark, tmp_path):
    null = struct.pack("<i", 0)
    rows = read(spark, tmp_path, wells=(shp(point(3, 4), null), dbf((" ", "w"), (" ", "x"))), lots=(shp(square(5)), dbf((" ", "l"))))
    assert [(r.file, r.point and tuple(r.point), r.geometry is None) for r in rows] == [
        ("lots", None, False),
        ("wells", (3.0, 4.0), True),
        ("wells", None, True),
    ]


def test_lines_are_an_error(spark, tmp_path):
    line = struct.pack("<i4d3i", 3, 0, 0, 1, 1, 1, 2, 0) + struct.pack("<4d", 0, 0, 1, 1)
    with pytest.raises(Exception, match="neither polygon nor point"):
        read(spark, tmp_path, roads=(shp(line), dbf((" ", "r"))))


def test_records_are_handed_on_in_small_frames(monkeypatch):
    monkeypatch.setattr(shapefiles, "RECORDS_AT_ONCE", 2, raising=False)
    lots = shp(*(square(x) for x in range(5))), dbf(*((" ", str(x)) for x in range(5)))
    files = pd.DataFrame([("a", *lots), ("b", *lots)], columns=["stem", "shp", "dbf"])
    frames = list(shapefiles._parse_pairs(iter([files])))
    assert [list(f["record"]) for f in frames] == [[1, 2], [3, 4], [5]] * 2
    assert [f["attributes"].iloc[0]["NAME"] for f in frames] == ["0", "2", "4"] * 2
