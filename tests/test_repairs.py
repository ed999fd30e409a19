"""Repairs of addresses, parcel ids and points on a hand-built map. All permit rows are made up for the tests.

Lot A is a square with its address point inside. Lot B is an L, so its centre of gravity is worked out by hand.
"""

import pytest

from parcelwise.operators import locate, repair

from .shapes import GEOMETRY_SCHEMA, rect, to_rows

A, B, UNKNOWN = "04000000000010000", "04000000000020000", "04000000000990000"
PERMITS = "source string, year int, permit_number string, geocode string, address string"
LOCATED = f"{PERMITS}, notes string, x double, y double"
L_SHAPE = [(200, 0), (200, 100), (220, 100), (220, 20), (300, 20), (300, 0), (200, 0)]


@pytest.fixture(scope="module")
def parcels(spark):
    return spark.createDataFrame([(A, to_rows([[rect(0, 0, 100, 100)]])), (B, to_rows([[L_SHAPE]]))], f"parcelid string, geometry {GEOMETRY_SCHEMA}")


@pytest.fixture(scope="module")
def addrs(spark):
    rows = [("1 OAK ST", A, (10.0, 10.0)), ("10 N ELM ST", B, (210.0, 50.0)), ("12 N ELM ST", None, (210.0, 90.0)), ("9 FAR RD", UNKNOWN, (900.0, 900.0))]
    schema = "fulladdress string, parcelid string, geometry struct<x:double,y:double>"
    return spark.createDataFrame([(a, p, {"x": x, "y": y}) for a, p, (x, y) in rows], schema)


def by_number(df, *columns):
    rows = df.collect()
    found = {r.permit_number: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_each_year_is_located_by_its_own_method(spark, parcels, addrs):
    permits = spark.createDataFrame(
        [
            ("city", 2012, "addressed", A, "1 OAK ST"),
            ("city", 2012, "no parcel", None, "9 FAR RD"),
            ("city", 2013, "on a parcel", A, "1 OAK ST"),
            ("city", 2013, "no address", A, None),
            ("city", None, "old address", None, "10 ELM ST"),
            ("city", None, "lost", None, None),
        ],
        PERMITS,
    )
    found = by_number(repair.locate_by_method(permits, parcels, addrs), "method", "notes", "x", "y")
    inside = found["no address"][2:]
    assert 0 < inside[0] < 100 and 0 < inside[1] < 100 and inside != (10.0, 10.0)
    assert found == {
        "addressed": ("address", "fulladdr", 10.0, 10.0),
        "no parcel": ("address", "fulladdr", 900.0, 900.0),
        "on a parcel": ("parcel", "geocode", *inside),
        "no address": ("parcel", "geocode", *inside),
        # The repaired address gives the parcel id, and the parcel a point on its land.
        "old address": ("repair", "geocode", *found["old address"][2:]),
        "lost": ("repair", None, None, None),
    }
    x, y = found["old address"][2:]
    assert (200 < x < 220 and 0 < y < 100) or (200 < x < 300 and 0 < y < 20)


def test_unknown_addresses_take_a_known_one(spark, addrs):
    rows = [("city", 2012, "moved", None, "10 ELM ST"), ("city", 2012, "known", None, "1 OAK ST"), ("city", 2012, "other number", None, "11 ELM ST")]
    assert by_number(repair.repair_addresses(spark.createDataFrame(rows, PERMITS), addrs), "address", "notes") == {
        "moved": ("10 N ELM ST", "CHANGED: 10 ELM ST"),
        "known": ("1 OAK ST", None),
        "other number": ("11 ELM ST", None),
    }


def test_address_pieces_are_merged_not_broadcast(spark, tmp_path, capsys):
    known = [("7 N ELM ST",), ("7 ELM RD",), ("8 OAK ST",)]
    spark.createDataFrame(known, "fulladdress string").write.parquet(f"{tmp_path}/known")
    permits = [("city", 2012, f"p{n}", A, a) for n, a in enumerate(["7 ELM ST", "7 S ELM ST", "8 OAK ST", None])]
    repaired = repair.repair_addresses(spark.createDataFrame(permits, PERMITS), spark.read.parquet(f"{tmp_path}/known"))
    assert by_number(repaired, "address") == {"p0": ("7 ELM RD",), "p1": ("7 ELM RD",), "p2": ("8 OAK ST",), "p3": (None,)}
    capsys.readouterr()
    repaired.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [_num" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_misplaced_points_move_onto_their_parcel(spark, parcels):
    rows = [
        ("city", 2012, "inside", A, None, "geocode", 5.0, 5.0),
        ("city", 2012, "outside", B, None, "fulladdr", 290.0, 90.0),
        ("city", 2012, "unlocated", B, None, None, None, None),
        ("city", 2012, "no such parcel", UNKNOWN, None, "fulladdr", 1.0, 1.0),
    ]
    found = by_number(repair.snap_misplaced(spark.createDataFrame(rows, LOCATED), parcels), "moved", "x", "y")
    (moved, x, y) = found.pop("outside")
    assert moved and ((200 < x < 220 and 0 < y < 100) or (200 < x < 300 and 0 < y < 20))
    assert found == {"inside": (False, 5.0, 5.0), "unlocated": (False, None, None), "no such parcel": (False, 1.0, 1.0)}


def test_missing_points_take_the_centre_of_the_parcel_below(spark, parcels, addrs):
    rows = [
        ("city", 2012, "over a parcel", None, "12 N ELM ST", None, None, None),
        ("city", 2012, "over nothing", None, "9 FAR RD", None, None, None),
        ("city", 2012, "located", None, "12 N ELM ST", "geocode", 1.0, 2.0),
    ]
    found = by_number(repair.repair_invalid_points(spark.createDataFrame(rows, LOCATED), parcels, addrs), "fixed", "x", "y")
    # Two rectangles: 20 x 100 around (210, 50), and 80 x 20 around (260, 10).
    centre = ((2000 * 210 + 1600 * 260) / 3600, (2000 * 50 + 1600 * 10) / 3600)
    assert found["over a parcel"] == (True, pytest.approx(centre[0]), pytest.approx(centre[1]))
    assert found["over nothing"] == (False, None, None) and found["located"] == (False, 1.0, 2.0)


def test_missing_points_and_ids_come_from_the_address(spark, addrs):
    rows = [
        ("city", 2012, "filled", UNKNOWN, "1 OAK ST", None, None, None),
        ("city", 2012, "point without parcel", UNKNOWN, "12 N ELM ST", None, None, None),
        ("city", 2012, "unknown", UNKNOWN, "2 OAK ST", None, None, None),
        ("city", 2012, "located", UNKNOWN, "1 OAK ST", "geocode", 1.0, 2.0),
    ]
    assert by_number(repair.fill_null_points(spark.createDataFrame(rows, LOCATED), addrs), "geocode", "x", "y") == {
        "filled": (A, 10.0, 10.0),
        "point without parcel": (None, 210.0, 90.0),
        "unknown": (UNKNOWN, None, None),
        "located": (UNKNOWN, 1.0, 2.0),
    }


def test_condo_units_go_on_their_parent_parcel(spark):
    parents = spark.createDataFrame([(A, 50.0, 60.0)], "parent_id string, x double, y double")
    rows = [
        ("city", 2012, "unit", A[:-3] + "012", None, None, None, None),
        ("city", 2012, "parent itself", A, None, None, None, None),
        ("city", 2012, "other lot", B[:-3] + "012", None, None, None, None),
        ("city", 2012, "located", A[:-3] + "013", None, "geocode", 1.0, 2.0),
    ]
    assert by_number(locate.locate_by_prefix(spark.createDataFrame(rows, LOCATED), parents), "notes", "x", "y") == {
        "unit": ("prefix", 50.0, 60.0),
        "parent itself": (None, None, None),
        "other lot": (None, None, None),
        "located": ("geocode", 1.0, 2.0),
    }


def test_patterns_are_worked_out_for_unknown_addresses_only(spark, addrs, tmp_path):
    spark.createDataFrame([("city", 2014, "p", A, "11 ELM ST")], PERMITS).write.parquet(f"{tmp_path}/permits")
    out = repair.repair_addresses(spark.read.parquet(f"{tmp_path}/permits"), addrs)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    # Nothing but the test for null may be asked of every permit row.
    filters = [line for line in plan.splitlines() if "Filter" in line and "regexp" in line]
    assert not filters, filters
