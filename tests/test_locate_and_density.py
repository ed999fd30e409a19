"""Locating permits and the density chain on a hand-built map whose answers are worked out by hand.

Parcels A and B share the side x = 100; C is a holed lot; D has no shape. All permit rows are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from parcelwise.operators import density, locate, reports

from .shapes import GEOMETRY_SCHEMA, rect, to_rows

A, B, C, D = "04000000000010000", "04000000000020000", "04000000000030000", "04000000000040000"
SQFT_PER_ACRE = 43560.0


@pytest.fixture(scope="module")
def parcels(spark):
    rows = [
        (A, to_rows([[rect(0, 0, 100, 100)]])),
        (B, to_rows([[rect(100, 0, 200, 100)]])),
        # B again with the same shape: one record.
        (B, to_rows([[rect(100, 0, 200, 100)]])),
        (C, to_rows([[rect(300, 0, 400, 100), rect(340, 40, 360, 60)[::-1]]])),
        (D, None),
    ]
    return spark.createDataFrame(rows, f"parcelid string, geometry {GEOMETRY_SCHEMA}")


@pytest.fixture(scope="module")
def addrs(spark):
    rows = [
        ("2 B ST", B, (150.0, 10.0)),
        ("2 B ST", None, (150.0, 10.0)),
        ("2 B ST", B, (150.0, 90.0)),
        ("5 EDGE ST", None, (100.0, 50.0)),
        ("7 D ST", D, (500.0, 500.0)),
        ("8 ORPHAN ST", "04000000000090000", (320.0, 20.0)),
    ]
    return spark.createDataFrame(
        [(a, p, {"x": x, "y": y}) for a, p, (x, y) in rows], "fulladdress string, parcelid string, geometry struct<x:double,y:double>"
    )


@pytest.fixture(scope="module")
def permits(spark):
    rows = [
        # By parcel: A's interior point is its centre.
        ("city", 2014, "P1", A, "1 A ST", 4),
        ("city", 2014, "P1", B, "1 A ST", 4),
        # No parcel shape; by address: smallest (x, y) of '2 B ST'.
        ("city", 2014, "P2", "04000000000099999", "2 B ST", 2),
        # D has no shape, so the address point on D is used.
        ("city", 2014, "P3", D, "9 NOWHERE", 1),
        ("city", 2014, "P4", None, None, 3),
        # On the shared side of A and B: touches both.
        ("county", 2015, "P5", None, "5 EDGE ST", 6),
        ("county", 2015, "P5", None, "5 EDGE ST", 4),
        # Inside C's hole: touches no parcel.
        ("county", 2015, "P6", C, "8 ORPHAN ST", 1),
    ]
    return spark.createDataFrame(rows, "source string, year int, permit_number string, geocode string, address string, dwellings int")


def test_locate_permits_method_order(permits, parcels, addrs):
    out = locate.locate_permits(permits, parcels, addrs).collect()
    assert len(out) == permits.count()
    got = {(r.permit_number, r.geocode): (r.notes, r.x, r.y) for r in out}
    assert got[("P1", A)] == ("geocode", 50.0, 50.0)
    assert got[("P1", B)] == ("geocode", 150.0, 50.0)
    assert got[("P2", "04000000000099999")] == ("fulladdr", 150.0, 10.0)
    assert got[("P3", D)] == ("a.parcelid", 500.0, 500.0)
    assert got[("P4", None)] == (None, None, None)
    assert got[("P5", None)] == ("fulladdr", 100.0, 50.0)
    assert got[("P6", C)][0] == "geocode"


def test_density_chain(spark, permits, parcels, addrs):
    located = locate.locate_permits(permits, parcels, addrs)
    # Move P6 into C's hole, where it touches no parcel.
    located = located.withColumn("x", F.when(F.col("permit_number") == "P6", F.lit(350.0)).otherwise(F.col("x")))
    located = located.withColumn("y", F.when(F.col("permit_number") == "P6", F.lit(50.0)).otherwise(F.col("y")))
    collapsed = {r.permit_number: r for r in density.collapse_permits(located).collect()}
    assert set(collapsed) == {"P1", "P2", "P3", "P5", "P6"}
    assert collapsed["P1"].sum_dwellings == 4 and collapsed["P1"].points == 2
    assert collapsed["P5"].sum_dwellings == 10 and collapsed["P5"].points == 1

    footprints = spark.createDataFrame(
        [("Zed Court", to_rows([[rect(90, 40, 110, 60)]])), ("Alder Court", to_rows([[rect(95, 45, 105, 55)]]))],
        f"name string, geometry {GEOMETRY_SCHEMA}",
    )
    points = density.permit_points(located)
    dens = density.permit_density(
        density.collapse_permits(located), points, density.parcel_records(parcels), footprints
    )
    got = {r.permit_number: r for r in dens.collect()}
    # P3's point lies outside every parcel and P6's in a hole: both are absent.
    assert set(got) == {"P1", "P2", "P5"}
    two_lots = 2 * 100 * 100 / SQFT_PER_ACRE
    assert got["P1"].acres == pytest.approx(two_lots) and got["P1"].geocode == A
    assert got["P1"].duac == float(int(4 / two_lots))
    assert got["P2"].acres == pytest.approx(100 * 100 / SQFT_PER_ACRE) and got["P2"].geocode == B
    assert got["P5"].acres == pytest.approx(two_lots) and got["P5"].condo_proj == "Alder Court"
    assert got["P1"].condo_proj is None

    regions = spark.createDataFrame(
        [("West", to_rows([[rect(-10, -10, 100, 110)]])), ("East", to_rows([[rect(100, -10, 210, 110)]]))],
        f"nhood_name string, geometry {GEOMETRY_SCHEMA}",
    )
    summary = {(r.year, r.region, r.housing_class): r.sum_dwellings for r in reports.region_summary(dens, points, regions).collect()}
    # P1 touches both regions and counts once, in the smallest name; so does P5 on the border.
    assert summary == {(2014, "East", "duplex"): 2, (2014, "East", "multi"): 4, (2015, "East", "multi"): 10}
