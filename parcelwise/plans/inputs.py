"""The tables a job starts from, and the shared intermediate results built on them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import expect_compressed_files, materialize, read_table, run_dir
from ..operators import clean, density, layers, locate
from ..sources.sheets import year_from_filename

#: What placing a permit and measuring its density need to know of it.
LOOKUP_COLUMNS = ["source", "year", "permit_number", "geocode", "address", "dwellings"]


class Inputs:
    """Lazily read source tables from one folder and the results most jobs share.

    Nothing is computed until a DataFrame is used; properties only build plans.
    The located permit table, which most density jobs start from, is written to
    the run folder once and read back, so later stages recompute from it rather
    than from the raw exports if an executor is lost.
    """

    def __init__(self, spark: SparkSession, folder: str, job: str = "job", only: DataFrame | None = None, details: bool = False):
        """``only`` limits the exports to files of some ``(source, year)``.

        With ``details``, located permits keep all their columns, for jobs that store them as a result. Else they only
        keep what later steps read: descriptions are most of a permit's size, and every join would move them.
        """
        expect_compressed_files(spark)
        self.spark = spark
        self.folder = folder
        self.job = job
        self.only = only
        self.details = details

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def out(self) -> str:
        return run_dir(self.spark, self.job)

    # Source tables ---------------------------------------------------------
    def exports(self, source: str) -> DataFrame:
        rows = self.table(f"{source}_sheet_rows")
        if self.only is None:
            return rows
        years = self.only.filter(F.col("source") == source).select(F.col("year").alias("_year"))
        return rows.join(years, year_from_filename(F.col("file")).eqNullSafe(F.col("_year")), "left_semi")

    @property
    def city_rows(self):
        return self.exports("city")

    @property
    def county_rows(self):
        return self.exports("county")

    @property
    def codes(self):
        return self.table("permit_codes")

    @property
    def parcels(self):
        return layers.to_working_srid(self.table("tax_parcels"))

    @property
    def addrs(self):
        return self.table("address_points")

    @property
    def footprints(self):
        return layers.condo_projects(self.table("condo_footprints"))

    @property
    def nhoods(self):
        return layers.to_working_srid(self.table("nhood_areas"))

    @property
    def zoning(self):
        return layers.to_working_srid(self.table("zoning_areas"))

    @property
    def blocks(self):
        return layers.to_working_srid(self.table("census_blocks"))

    @property
    def households(self):
        return self.table("household_stats")

    # Cleaned permits ---------------------------------------------------------
    @property
    def city_permits(self):
        return clean.clean_city(self.city_rows, self.codes)

    @property
    def county_permits(self):
        return clean.clean_county(self.county_rows)

    @property
    def permits(self):
        return clean.union_permits(self.city_permits, self.county_permits)

    @property
    def overrides(self):
        return locate.parse_overrides(self.table("permit_overrides"))[0]

    @property
    def overridden(self):
        return locate.apply_overrides(self.permits, self.overrides)

    @cached_property
    def located(self) -> DataFrame:
        permits = self.overridden if self.details else self.overridden.select(*LOOKUP_COLUMNS)
        raw = locate.locate_permits(permits, self.parcels, self.addrs)
        return materialize(raw, f"{self.out}/located")

    # Density model -----------------------------------------------------------
    @property
    def points(self):
        return density.permit_points(self.located)

    @property
    def records(self):
        return density.parcel_records(self.parcels)

    @cached_property
    def project_acres(self) -> DataFrame:
        return materialize(
            layers.dissolve_condo_projects(self.table("condo_footprints")), f"{self.out}/condo_projects"
        )

    @cached_property
    def density(self) -> DataFrame:
        collapsed = density.collapse_permits(self.located)
        raw = density.permit_density(collapsed, self.points, density.shaped_parcels(self.parcels), self.footprints)
        return materialize(raw, f"{self.out}/permit_density")

    @property
    def projects(self):
        return density.project_density(self.density, self.project_acres)

    @property
    def finalized(self):
        return density.finalize_density(self.density, self.projects)

    @property
    def permit_types(self):
        return self.permits.groupBy("source", "year", "permit_number").agg(F.min("permit_type").alias("permit_type"))
