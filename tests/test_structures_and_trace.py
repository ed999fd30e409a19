"""Structures in map coordinates, permits placed on them, permits traced through all stages, and built land of projects.

All permits, addresses and structures are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from parcelwise.operators import buildout, density, trace

from .conftest import assert_same_rows
from .shapes import GEOMETRY_SCHEMA, rect, to_rows
from .test_cleaning import CITY_HEADER, COUNTY_HEADER, city_row


def map_feet(longitude, latitude):
    """The textbook formulas of the ellipsoidal conic projection with two standard parallels."""
    e2 = 2 / 298.257222101 - 1 / 298.257222101**2
    e = math.sqrt(e2)
    m = lambda p: math.cos(p) / math.sqrt(1 - e2 * math.sin(p) ** 2)
    t = lambda p: math.tan(math.pi / 4 - p / 2) / ((1 - e * math.sin(p)) / (1 + e * math.sin(p))) ** (e / 2)
    p1, p2, p0, p = map(math.radians, (45, 49, 44.25, latitude))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    scale = 6378137 / 0.3048 * m(p1) / (n * t(p1) ** n)
    angle = n * math.radians(longitude + 109.5)
    return 1968503.937 + scale * t(p) ** n * math.sin(angle), scale * t(p0) ** n - scale * t(p) ** n * math.cos(angle)


@pytest.fixture(scope="module")
def delivered(spark):
    rows = [
        (1, "1 OAK ST", "04", (-114.0, 46.87)), (2, "1 OAK ST", None, (-114.1, 46.87)), (3, None, None, (-104.05, 48.99)),
        (4, "2 OAK ST", None, None), (5, "3 OAK ST", None, (0.0, 0.0)), (6, "4 OAK ST", None, (46.87, -114.0)), (7, "5 oak st ", None, (-109.5, 44.25)),
    ]
    return spark.createDataFrame(
        [(i, a, p, at and {"x": at[0], "y": at[1]}, 4326) for i, a, p, at in rows],
        "OBJECTID long, FullAddress string, ParcelID string, SHAPE struct<x:double,y:double>, SRID int",
    )


def test_exported_permits_count_all_their_rows(spark):
    city = [["x"]] * 4 + [CITY_HEADER] + [city_row(n, None, None, None, None, None) for n in ("B1", "B1", None, "Total Permits")]
    county = [COUNTY_HEADER] + [["C1"] + [None] * 8, ["N/A"] + [None] * 8]
    schema = "file string, row_no int, cells array<string>"
    tables = [
        spark.createDataFrame([(f, i + 1, c) for i, c in enumerate(rows)], schema)
        for f, rows in (("city_2014_01.xlsx", city), ("county_2015_01.xlsx", county))
    ]
    assert_same_rows(trace.exported_permits(*tables).collect(), [("city", 2014, "B1", 2), ("county", 2015, "C1", 1)])


def test_each_outcome_of_a_permit(spark):
    key = "source string, year int, permit_number string"
    names = ["cleaned_out", "removed", "unlocated", "no_parcel", "no_region", "no_dwellings", "counted"]

    def permits(first, extra="", *values):
        return spark.createDataFrame([("city", 2014, n, *values) for n in names[first:]], key + extra)

    exported = permits(0, ", sheet_rows long", 2)
    located = permits(2).withColumn("notes", F.when(F.col("permit_number") != "unlocated", "geocode"))
    dense = permits(4).withColumn("sum_dwellings", F.when(F.col("permit_number") == "counted", 3).otherwise(F.lit(None)))
    points = permits(3).withColumn("x", F.when(F.col("permit_number") == "no_region", 50.0).otherwise(5.0)).withColumn("y", F.lit(5.0))
    regions = spark.createDataFrame([("Elm", to_rows([[rect(0, 0, 10, 10)]]))], f"nhood_name string, geometry {GEOMETRY_SCHEMA}")
    # A permit that was never exported does not appear.
    cleaned = permits(1).unionByName(spark.createDataFrame([("city", 2014, None)], key))
    rows = trace.trace_permits(exported, cleaned, permits(2), located, dense, points, regions).collect()
    assert_same_rows(rows, [("city", 2014, n, 2, n) for n in names])


def test_built_land_counts_units_instead_of_their_lot(spark):
    # The project has two overlapping footprints of 20 x 10 in all. One permit is on unit 1, which is a part of the lot;
    # another on a lot of its own, which reaches over the project's edge.
    lot, unit, other = "04000000000010000", "04000000000010001", "04000000000020000"
    parcels = spark.createDataFrame(
        [(lot, to_rows([[rect(0, 0, 10, 10)]])), (unit, to_rows([[rect(0, 0, 4, 10)]])), (unit, to_rows([[rect(2, 0, 5, 10)]])), (other, to_rows([[rect(15, 0, 30, 10)]]))],
        f"parcelid string, geometry {GEOMETRY_SCHEMA}",
    )
    footprints = spark.createDataFrame(
        [("Elm", to_rows([[rect(0, 0, 12, 10)]])), ("Elm", to_rows([[rect(8, 0, 20, 10)]])), ("Ash", to_rows([[rect(50, 0, 60, 10)]]))],
        f"name string, geometry {GEOMETRY_SCHEMA}",
    )
    permits = spark.createDataFrame(
        [("city", 2014, "P1", 3, "Elm"), ("city", 2015, "P2", None, "Elm"), ("city", 2015, "P3", 9, None)],
        "source string, year int, permit_number string, sum_dwellings long, condo_proj string",
    )
    points = spark.createDataFrame(
        [("city", 2014, "P1", 3.0, 5.0), ("city", 2015, "P2", 16.0, 5.0), ("city", 2015, "P3", 9.0, 5.0)],
        "source string, year int, permit_number string, x double, y double",
    )
    acres = spark.createDataFrame([("Elm", 200 / 43560), ("Ash", 100 / 43560)], "name string, acres double")
    rows = {r.name: r for r in buildout.project_buildout(permits, points, density.parcel_records(parcels), footprints, acres).collect()}
    # The unit's two shapes cover 5 x 10 and the other lot 5 x 10 of the project.
    assert tuple(rows["Elm"])[1:3] == (2, 3) and rows["Elm"].built_share == pytest.approx(0.5)
    assert tuple(rows["Ash"])[1:3] == (0, 0) and (rows["Ash"].built_acres, rows["Ash"].built_share) == (0.0, 0.0)
