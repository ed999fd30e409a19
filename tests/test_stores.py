"""Stores that reruns must leave unchanged, the export stream, and the file round trips.

All permit rows here are made up for the tests.
"""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from parcelwise.operators import clean
from parcelwise.streaming.exports import read_permit_store, run_export_stream, STREAM_COLUMNS

from .conftest import assert_same_rows
from .test_cleaning import CITY_HEADER, COUNTY_HEADER, city_row


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="parcelwise-store-test-")


@pytest.fixture(scope="module")
def permits(spark):
    rows = [
        ("city", 2012, "B12-1", "04000000001230000", "1 OAK ST", 1),
        ("city", 2013, "B13-1", "04000000001240000", "2 OAK ST", 4),
        ("city", 2013, "B13-1", "04000000001240000", "2 OAK ST", 4),
        ("county", 2013, "C13-1", None, "", None),
        ("city", 2014, "B14-1", "04000000001250000", "3 OAK ST", 2),
        ("county", 2015, "C15-1", "04000000001260000", "4 OAK ST", 1),
    ]
    return spark.createDataFrame(rows, "source string, year int, permit_number string, geocode string, address string, dwellings int")


def _write_sheet_file(folder, name, rows):
    table = pa.table(
        {
            "file": pa.array([r[0] for r in rows], pa.string()),
            "row_no": pa.array([r[1] for r in rows], pa.int32()),
            "cells": pa.array([r[2] for r in rows], pa.list_(pa.string())),
        }
    )
    pq.write_table(table, os.path.join(folder, name))


def _sheet_rows():
    city_file = "city_2014_01.xlsx"
    banner = [["Permits"], ["Run"], [None], ["Filter"], CITY_HEADER]
    data = [
        city_row("B14-1", "04000000001230000", "2014-03-05 00:00:00", "12 OAK ST", "1", "BNSFR x"),
        city_row("B14-2", "04000000001240000", "2014-03-06 00:00:00", "14 OAK ST", "3", "BNMFR x"),
        city_row("B14-2", "04000000001240000", None, "14 OAK ST", "3", "BNMFR x"),
        city_row("B14-3", "04000000001250000", "2014-03-07 00:00:00", "1 MSTR WAY", "3", "BNMFR x"),
    ]
    city = [(city_file, i + 1, c) for i, c in enumerate(banner + data)]
    county_file = "county_2015_01.xlsx"
    county = [(county_file, 1, COUNTY_HEADER)] + [
        (county_file, 2, ["C1", "04-1", "2015-02-03", " 1 elm ", "New Construction", "SFR", "Riverton", "MT", "I"]),
        (county_file, 3, ["C1", "04-1", "2015-02-03", " 1 elm ", "New Construction", "SFR", "Riverton", "MT", "I"]),
        (county_file, 4, ["C2", "04-2", "2015-02-04", "2 elm", "New Construction", "duplex", "Millbrook", "MT", "I"]),
    ]
    return city, county


def test_stream_matches_batch_cleaning_across_restarts(spark, scratch):
    codes = spark.createDataFrame(
        [("BNSFR", "residential", "sfr"), ("BNMFR", "residential", "mfr")], "code string, code_group string, label string"
    )
    city, county = _sheet_rows()
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    # Data rows first, the header later, split over several files and batches.
    _write_sheet_file(incoming, "city_sheet_rows_1.parquet", city[5:7])
    _write_sheet_file(incoming, "county_sheet_rows_1.parquet", county[1:])
    paths = dict(store_path=f"{scratch}/store", landing_path=f"{scratch}/landing", checkpoint=f"{scratch}/checkpoint")
    run_export_stream(spark, incoming, codes=codes, max_files_per_trigger=1, **paths)
    # Stop, then more files arrive and the query restarts from its checkpoint.
    _write_sheet_file(incoming, "city_sheet_rows_2.parquet", city[:5])
    _write_sheet_file(incoming, "city_sheet_rows_3.parquet", city[7:])
    _write_sheet_file(incoming, "county_sheet_rows_2.parquet", county[:1])
    run_export_stream(spark, incoming, codes=codes, max_files_per_trigger=1, **paths)
    # A restart with nothing new changes nothing.
    run_export_stream(spark, incoming, codes=codes, **paths)

    schema = "file string, row_no int, cells array<string>"
    expected = clean.union_permits(
        clean.clean_city(spark.createDataFrame(city, schema), codes),
        clean.clean_county(spark.createDataFrame(county, schema)),
    ).select(*STREAM_COLUMNS)
    got = read_permit_store(spark, paths["store_path"])
    assert got.count() == 5
    assert_same_rows(got.collect(), expected.collect())


def test_stream_of_header_rows_alone_leaves_an_empty_store(spark, scratch):
    codes = spark.createDataFrame([("BNSFR", "residential", "sfr")], "code string, code_group string, label string")
    city, county = _sheet_rows()
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    _write_sheet_file(incoming, "city_sheet_rows_1.parquet", city[:5])
    _write_sheet_file(incoming, "county_sheet_rows_1.parquet", county[:1])
    paths = dict(store_path=f"{scratch}/store", landing_path=f"{scratch}/landing", checkpoint=f"{scratch}/checkpoint")
    run_export_stream(spark, incoming, codes=codes, **paths)
    got = read_permit_store(spark, paths["store_path"])
    assert got.columns == STREAM_COLUMNS and got.count() == 0
