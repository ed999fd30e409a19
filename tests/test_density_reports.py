"""Project, yearly and regional figures worked out by hand from one small density table, made up for the tests."""

import pytest

from parcelwise.operators import density, reports

from .conftest import assert_same_rows
from .shapes import GEOMETRY_SCHEMA, rect, to_rows


@pytest.fixture(scope="module")
def permits(spark):
    rows = [
        ("city", 2012, "p1", "1 OAK ST", 3, 1.0, 3.0, "ELM"),
        ("city", 2012, "p2", "1 OAK ST", 5, 1.0, 5.0, "ELM"),
        ("county", 2013, "p3", "2 OAK ST", 1, 4.0, 0.0, None),
        ("county", 2013, "p4", "3 OAK ST", 2, 2.0, 1.0, "ELM"),
        # Its project has no shape, and so no area.
        ("city", 2014, "p1", "4 OAK ST", 4, None, None, "GONE"),
    ]
    schema = "source string, year int, permit_number string, address string, sum_dwellings long, acres double, duac double, condo_proj string"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def acres(spark):
    return spark.createDataFrame([("ELM", 2.5)], "name string, acres double")


@pytest.fixture(scope="module")
def points(spark):
    rows = [("city", 2012, "p1", 5.0, 5.0), ("city", 2012, "p2", 6.0, 5.0), ("county", 2013, "p3", 15.0, 5.0), ("city", 2014, "p1", 99.0, 99.0)]
    return spark.createDataFrame(rows, "source string, year int, permit_number string, x double, y double")


def areas(spark, *columns):
    """Two squares side by side, each with the values given for it."""
    squares = [to_rows([[rect(0, 0, 10, 10)]]), to_rows([[rect(10, 0, 20, 10)]])]
    names = ", ".join(name for name, _, _ in columns)
    return spark.createDataFrame([(*(c[k + 1] for c in columns), s) for k, s in enumerate(squares)], f"{names}, geometry {GEOMETRY_SCHEMA}")


def test_projects_and_final_density(permits, acres):
    projects = density.project_density(permits, acres)
    assert_same_rows(projects.collect(), [("city", 2012, "ELM", 8, 2.5, 3.0), ("county", 2013, "ELM", 2, 2.5, 0.0), ("city", 2014, "GONE", 4, None, None)])
    by_permit = density.project_density(permits, acres, area_per_permit=True).filter("year = 2012")
    assert_same_rows(by_permit.select("acres", "proj_duac").collect(), [(5.0, 1.0)])
    final, raised = density.finalize_density(permits, projects)
    expected = [("p1", 2012, 3.0), ("p2", 2012, 3.0), ("p3", 2013, 1.0), ("p4", 2013, 1.0), ("p1", 2014, None)]
    assert_same_rows(final.select("permit_number", "year", "duac").collect(), expected)
    assert_same_rows(raised.select("year", "proj_duac").collect(), [(2012, 3.0), (2013, 1.0), (2014, None)])


def test_figures_over_the_years(permits, acres):
    assert_same_rows(
        density.cumulative_project_density(permits, acres).collect(),
        [("ELM", 2012, 8, 8, 2.5, 3.0), ("ELM", 2013, 2, 10, 2.5, 4.0), ("GONE", 2014, 4, 4, None, None)],
    )
    assert_same_rows(
        density.merge_density_years(permits).collect(),
        [("p1", "city", 2014, 4, None, None, 2), ("p2", "city", 2012, 5, 1.0, 5.0, 1), ("p3", "county", 2013, 1, 4.0, 0.0, 1), ("p4", "county", 2013, 2, 2.0, 1.0, 1)],
    )
    assert_same_rows(
        reports.housing_trend(permits).collect(),
        [(2012, "multi", 2, 8, 1.0), (2013, "sfr", 1, 1, 1 / 3), (2013, "duplex", 1, 2, 2 / 3), (2014, "multi", 1, 4, 1.0)],
    )


def test_figures_by_area(spark, permits, points):
    regions = areas(spark, ("nhood_name string", "West", "East"))
    assert_same_rows(reports.region_address_detail(permits, points, regions).collect(), [("city", 2012, "1 OAK ST", "West", 8)])
    summary = reports.region_summary(permits, points, regions)
    assert_same_rows(reports.combine_summaries(summary, summary).select("region", "housing_class", "sum_dwellings", "years").collect(),
                     [("West", "multi", 16, 1), ("East", "sfr", 2, 1)])
    zones = areas(spark, ("base string", "R1", "B2"))
    assert_same_rows(reports.dwellings_by_zone(permits, points, zones).collect(), [("city", 2012, "R1", 2, 8), ("county", 2013, "B2", 1, 1)])
    rollup = reports.polygon_rollup(permits, points, areas(spark, ("geoid string", "b1", "b2"), ("d002 double", 40.0, None)))
    assert_same_rows(rollup.collect(), [("b1", 2, 8, 40.0), ("b2", 1, 1, None)])
    households = spark.createDataFrame([("b1", 2.0), ("b1", 3.0)], "geoid string, hd01_s04 double")
    assert_same_rows(reports.new_residents(rollup, households).collect(), [("b1", 8, 2.5, 20.0), ("b2", 1, None, None)])
