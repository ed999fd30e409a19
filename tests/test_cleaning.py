"""Cleaning rules on hand-built export rows, odd rows included. All permit data here is made up for the tests."""

import datetime as dt

import pytest

from parcelwise.operators import clean

CITY_HEADER = [
    "Permit Number", "Geocode", "Permit Issued Date", "Address", None, "Number Of Dwellings",
    "Construction Type", "Subtype", "Description", "Valuation",
]
COUNTY_HEADER = [
    "Permit Id", "Geo Code", "Issued Date", "Property Address", "Type Of Work", "Description",
    "Property City", "Property State", "Status",
]
SHEET_SCHEMA = "file string, row_no int, cells array<string>"


def city_row(permit, geocode, date, address, dwellings, subtype, description="new home"):
    return [permit, geocode, date, address, None, dwellings, "Residential Construction", subtype, description, "100"]


@pytest.fixture(scope="module")
def codes(spark):
    rows = [
        ("BNSFR", "residential", "single family"),
        ("BNMFR", "residential", "multi family"),
        ("", "residential", "blank code"),
        ("None", "residential", "no code"),
        ("BNCON", "residential", "condo"),
        ("BNCON", "commercial", "condo"),
        ("BNCOM", "commercial", "commercial"),
    ]
    return spark.createDataFrame(rows, "code string, code_group string, label string")


@pytest.fixture(scope="module")
def city_rows(spark):
    f = "city_2014_01.xlsx"
    data = [
        city_row("B14-1", "04000000001230000", "2014-03-05 00:00:00", "12 OAK ST", "1", "BNSFR Single"),
        # Second parcel of the same permit.
        city_row("B14-1", "04000000001240000", "41703", "14 OAK ST", "1.0", "BNSFR Single"),
        # Same permit and parcel twice: merged, first non-null date in (address, dwellings, file, row) order.
        city_row("B14-2", "04000000005550000", None, "20 ELM AVE", "3", "BNMFR  Apartments"),
        city_row("B14-2", "04000000005550000", "3/7/2014", "20 ELM AVE", "3", "BNMFR  Apartments"),
        city_row("B14-3", None, "2014-04-01 00:00:00", None, "2", None),
        city_row("B14-4", "04000000007770000", "2014-05-01 00:00:00", "1 MSTR WAY", "4", "BNMFR x"),
        city_row("B14-5", "04000000008880000", "2014-05-02 00:00:00", "5 PINE RD", "", "BNSFR x"),
        city_row("B14-6", "04000000009990000", "2014-05-03 00:00:00", "6 PINE RD", "1", "BNCOM shop"),
        city_row("B14-7", "04000000009990000", "not a date", "7 PINE RD", "2.7", "BNCON x"),
        city_row(None, None, None, None, None, None),
        ["Total Permits", None, None, None, None, "12", None, None, None, None],
    ]
    banner = [["Residential permits"], ["Run 2015-01-02"], [None], ["Filter: all"], CITY_HEADER]
    rows = [(f, i + 1, cells) for i, cells in enumerate(banner + data)]
    return spark.createDataFrame(rows, SHEET_SCHEMA)


def test_clean_city(city_rows, codes):
    got = {(r.permit_number, r.geocode): r for r in clean.clean_city(city_rows, codes).collect()}
    assert set(got) == {
        ("B14-1", "04000000001230000"),
        ("B14-1", "04000000001240000"),
        ("B14-2", "04000000005550000"),
        ("B14-3", None),
        ("B14-7", "04000000009990000"),
    }
    assert got[("B14-1", "04000000001230000")].permit_issued_date == dt.date(2014, 3, 5)
    # Serial day 41703 after 1899-12-30.
    assert got[("B14-1", "04000000001240000")].permit_issued_date == dt.date(2014, 3, 5)
    assert got[("B14-1", "04000000001240000")].dwellings == 1
    b2 = got[("B14-2", "04000000005550000")]
    assert (b2.permit_issued_date, b2.dwellings, b2.permit_type) == (dt.date(2014, 3, 7), 3, "BNMFR")
    b3 = got[("B14-3", None)]
    assert (b3.address, b3.permit_type, b3.year, b3.source) == ("", "None", 2014, "city")
    b7 = got[("B14-7", "04000000009990000")]
    assert (b7.permit_issued_date, b7.dwellings) == (None, 2)
    assert all(r.needs_review is False for r in got.values())


def test_quarantine_and_year_check(spark, city_rows, codes):
    empty_county = spark.createDataFrame([], SHEET_SCHEMA)
    q = {r.row_no: r.reason for r in clean.quarantine(city_rows, empty_county, codes).collect()}
    # Rows 6.. are data; see the order in the fixture.
    assert q == {11: "master_address", 12: "not_residential", 13: "not_residential", 15: "no_permit", 16: "no_permit"}
    years = clean.check_single_year(city_rows).collect()
    assert len(years) == 1
    r = years[0]
    assert (r.years, r.first_year, r.single) == (1, 2014, True)


@pytest.fixture(scope="module")
def county_rows(spark):
    def row(pid, geo, date, addr, work, desc, town):
        return [pid, geo, date, addr, work, desc, town, "MT", "Issued"]

    rows = [
        row("C1", "04-00000000123-0000", "2015-02-03", "  12 oak st ", "New Construction", "New SFR home", "Riverton"),
        # The same row again: repeats stay.
        row("C1", "04-00000000123-0000", "2015-02-03", "  12 oak st ", "New Construction", "New SFR home", "Riverton"),
        row("C2", "N/A", "2/4/2015", "9  ELM AVE", "New Construction", "Duplex and garage", "MILLBROOK"),
        row("C3", "04000000004560000", "02/05/2015 12:00:00 AM", "3 ASH CT", "New Construction", "multi-unit", "riverton"),
        # 'SF' as square feet still reads as a home, as the rule is keyword-only.
        row("C4", "04000000004570000", "42040", "4 ASH CT", "New Construction", "storage 400 sf", "Riverton"),
        row("C5", "04000000004580000", "2015-02-06", "5 ASH CT", "new construction", "SFR", "Riverton"),
        row("C6", "04000000004590000", "2015-02-06", "6 ASH CT", "New Construction", "SFR", "Fernhill"),
        row("C7", "04000000004600000", "2015-02-06", "7 ASH CT", "New Construction", "garage", "Riverton"),
        row("C8", "04000000004610000", "2015-02-06", "8 ASH CT", "New Construction", "na", "NA"),
        [None] * 9,
        ["na", "nan", "N/A", "n/a", "NA", None, "nan", None, None],
    ]
    header = [("county_2015_01.xlsx", 1, COUNTY_HEADER)]
    data = [("county_2015_b_01.xlsx" if i % 2 else "county_2015_01.xlsx", i + 2, c) for i, c in enumerate(rows)]
    return spark.createDataFrame(header + [("county_2015_b_01.xlsx", 1, COUNTY_HEADER)] + data, SHEET_SCHEMA)


def test_clean_county(spark, county_rows, codes):
    out = clean.clean_county(county_rows).collect()
    assert sorted(r.permit_number for r in out) == ["C1", "C1", "C2", "C3", "C4"]
    by = {r.permit_number: r for r in out}
    assert (by["C1"].address, by["C1"].geocode, by["C1"].dwellings) == ("12 OAK ST", "04000000001230000", 1)
    assert (by["C2"].geocode, by["C2"].dwellings, by["C2"].permit_issued_date) == (None, 2, dt.date(2015, 2, 4))
    assert (by["C3"].dwellings, by["C3"].needs_review, by["C3"].permit_issued_date) == (None, True, dt.date(2015, 2, 5))
    assert (by["C4"].dwellings, by["C4"].permit_issued_date) == (1, dt.date(2015, 2, 5))
    assert {r.year for r in out} == {2015}
    q = {r.row_no: r.reason for r in clean.quarantine(spark.createDataFrame([], SHEET_SCHEMA), county_rows, codes).collect()}
    assert sorted(q.values()) == sorted(["not_new_construction", "town", "no_keyword", "town", "blank", "blank"])


def test_classify_counts_a_code_in_two_groups_twice(city_rows, codes):
    got = {(r.permit_type, r.code_group): r.rows for r in clean.classify_permits(city_rows, codes).collect()}
    assert got[("BNCON", "residential")] == 1 and got[("BNCON", "commercial")] == 1
    assert got[("BNSFR", "residential")] == 3
    assert got[("None", "residential")] == 1
