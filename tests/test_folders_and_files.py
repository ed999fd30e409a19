"""Tables stored as folders, export files without data rows, repeated parcels, and reports by region."""

from parcelwise.operators import clean, density, reports
from parcelwise.plans import jobs

from .conftest import as_multiset
from .shapes import GEOMETRY_SCHEMA, rect, to_rows


def test_stream_reads_tables_stored_as_folders(spark, sf0001, tmp_path):
    for name in ("city_sheet_rows", "county_sheet_rows", "permit_codes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    streamed = jobs.stream_permit_exports(spark, str(tmp_path)).collect()
    assert streamed
    assert as_multiset(streamed) == as_multiset(jobs.stream_permit_exports(spark, sf0001).collect())


def test_files_without_data_rows_are_reported(spark):
    rows = "file string, row_no int, cells array<string>"
    city = spark.createDataFrame([("city_2013_01.xlsx", n, [None] * 10) for n in range(1, 5)], rows)
    county = spark.createDataFrame([("county_2014_01.xlsx", 1, ["Permit Id", "Geo Code", "Issued Date"])], rows)
    years = clean.check_single_year(city, county).collect()
    assert {tuple(r) for r in years} == {("city_2013_01.xlsx", 0, None, 0, False), ("county_2014_01.xlsx", 0, None, 0, False)}
    assert {tuple(r) for r in clean.export_quality(city, county).collect()} == {
        ("city_2013_01.xlsx", 0, 0, 0, 0, 0),
        ("county_2014_01.xlsx", 0, 0, 0, 0, 0),
    }


def shapes(spark, name, *named):
    rows = [(n, to_rows(shape)) for n, shape in named]
    return spark.createDataFrame(rows, f"{name} string, geometry {GEOMETRY_SCHEMA}")


def test_repeated_parcel_rows_each_rank(spark):
    lot = [[rect(0, 0, 300, 300)]]
    parcels = density.shaped_parcels(shapes(spark, "parcelid", ("p", lot), ("p", lot), ("q", None)))
    located = spark.createDataFrame(
        [("city", 2014, "A", 9, "parcel", 5.0, 5.0), ("city", 2014, "B", 20, "parcel", 5.0, 5.0), ("city", 2014, "C", 4, None, None, None)],
        "source string, year int, permit_number string, dwellings int, notes string, x double, y double",
    )
    types = spark.createDataFrame([("city", 2014, "A", "BNMUL")], "source string, year int, permit_number string, permit_type string")
    ranked = density.rank_row_density(located.withColumn("permit_type", located.notes), types, parcels)
    assert sorted((r.permit_number, r.duac, r["rank"]) for r in ranked.collect()) == [("A", 4.0, 3), ("A", 4.0, 3), ("B", 9.0, 1), ("B", 9.0, 1)]


def test_reports_by_region(spark):
    key = "source string, year int, permit_number string"
    permits = spark.createDataFrame([("city", 2014, "A", 4), ("county", 2014, "B", 2), ("city", 2015, "C", None)], f"{key}, sum_dwellings long")
    points = spark.createDataFrame(
        [("city", 2014, "A", 1.0, 1.0), ("county", 2014, "B", 8.0, 8.0), ("city", 2015, "C", 1.0, 2.0)], f"{key}, x double, y double"
    )
    regions = shapes(spark, "nhood_name", ("North", [[rect(0, 0, 10, 10)]]))
    blocks = shapes(spark, "geoid", ("b1", [[rect(0, 0, 5, 5)]]))
    sizes = spark.createDataFrame([("b1", 2.0), ("b1", 3.0)], "geoid string, hd01_s04 double")
    found = reports.new_residents_by_region(permits, points, regions, blocks, sizes).collect()
    assert [tuple(r) for r in found] == [("North", 3, 6, 10.0, 2)]
    areas = spark.createDataFrame([("North", 2.0)], "region string, acres double")
    by_year = reports.density_by_region(permits, points, regions, areas).collect()
    assert {tuple(r) for r in by_year} == {("North", 2014, 2, 6, 2.0, 3.0), ("North", 2015, 1, 0, 2.0, 0.0)}
