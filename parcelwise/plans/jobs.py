"""End-to-end jobs. Each takes a Spark session and the folder holding the source
tables (``<folder>/<table>.parquet``) and returns its result as a DataFrame.

Jobs that store tables write them under a fresh run folder inside the cluster's
shared checkpoint folder (``spark.checkpoint.dir``) and return what they stored,
read back.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..context import materialize
from ..functions import geometry as G
from ..operators import buildout, clean, density, layers, locate, polygon_repair, repair, reports, spatial, structures, trace
from ..sources import store
from ..sources.workbooks import read_workbooks
from ..streaming.exports import read_permit_store, run_export_stream
from .inputs import Inputs
from .model_store import extend_model


# --------------------------------------------------------------------------- cleaning


def clean_city_permits(spark: SparkSession, folder: str) -> DataFrame:
    """Clean city exports, store them by source and year, and store the per-file year check."""
    i = Inputs(spark, folder, "clean_city_permits")
    clean.check_single_year(i.city_rows).write.mode("overwrite").parquet(f"{i.out}/year_check")
    permits = i.city_permits
    permits.write.mode("overwrite").partitionBy("source", "year").parquet(f"{i.out}/permits")
    return spark.read.schema(permits.schema).parquet(f"{i.out}/permits").select(*clean.PERMIT_COLUMNS)


def clean_county_permits(spark: SparkSession, folder: str) -> DataFrame:
    """Clean county exports (repeated export rows kept) and store them by source and year."""
    i = Inputs(spark, folder, "clean_county_permits")
    permits = i.county_permits
    permits.write.mode("overwrite").partitionBy("source", "year").parquet(f"{i.out}/permits")
    cols = [c for c in clean.PERMIT_COLUMNS if c != "construction_type"]
    return spark.read.schema(permits.schema).parquet(f"{i.out}/permits").select(*cols)


def year_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return clean.file_years(i.city_rows, i.county_rows)


def check_single_year(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return clean.check_single_year(i.city_rows, i.county_rows)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store every export row that cleaning drops, with the first rule it failed."""
    i = Inputs(spark, folder, "quarantine_bad_rows")
    q = clean.quarantine(i.city_rows, i.county_rows, i.codes)
    return materialize(q, f"{i.out}/quarantine")


def load_export_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw workbooks as sheet rows, ready for cleaning; the files refused are stored with a reason."""
    i = Inputs(spark, folder, "load_export_workbooks")
    rows, refused = read_workbooks(i.table("export_workbooks"), i.out)
    materialize(refused, f"{i.out}/refused")
    return rows


def classify_permits(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return clean.classify_permits(i.city_rows, i.codes)


def select_period(spark: SparkSession, folder: str, from_year: int = 2014, to_year: int = 2016, end_date: str = "2016-08-31") -> DataFrame:
    i = Inputs(spark, folder)
    sel = clean.select_period(i.permits, from_year, to_year, end_date)
    return sel.select("source", "year", "permit_number", "geocode", "permit_issued_date", "address", "dwellings")


def export_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return clean.export_quality(i.city_rows, i.county_rows)


def multi_dwelling_permits(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return reports.multi_dwelling_permits(i.permits)


def monthly_permit_volume(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return reports.monthly_volume(i.permits)


def standardize_addresses(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return repair.standardize_addresses(i.permits)


def parent_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return repair.parent_geocodes(i.permits)


def write_permit_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleaned permits as CSV partitioned by source and year and read them back."""
    i = Inputs(spark, folder, "write_permit_files")
    cols = ["source", "year", "permit_number", "geocode", "address", "dwellings", "description"]
    path = f"{i.out}/permit_files"
    store.write_permit_files(i.permits.select(*cols), path)
    schema = T.StructType(
        [
            T.StructField("permit_number", T.StringType()),
            T.StructField("geocode", T.StringType()),
            T.StructField("address", T.StringType()),
            T.StructField("dwellings", T.IntegerType()),
            T.StructField("description", T.StringType()),
            T.StructField("source", T.StringType()),
            T.StructField("year", T.IntegerType()),
        ]
    )
    return store.read_permit_files(spark, path, schema).select(*cols)


# --------------------------------------------------------------------------- overrides


def read_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted corrections; conflicting lines are stored aside."""
    i = Inputs(spark, folder, "read_overrides")
    accepted, rejected = locate.parse_overrides(i.table("permit_overrides"))
    rejected.write.mode("overwrite").parquet(f"{i.out}/rejected")
    return accepted.select("permit_number", "address", "geocode")


def apply_overrides(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return i.overridden.select("source", "year", "permit_number", "geocode", "address", "dwellings", "overridden")


# --------------------------------------------------------------------------- locating


LOCATED_COLUMNS = ["source", "year", "permit_number", "geocode", "address", "dwellings", "notes", "x", "y"]


def locate_permits(spark: SparkSession, folder: str) -> DataFrame:
    """Locate every permit row and store the located table."""
    i = Inputs(spark, folder, "locate_permits", details=True)
    return i.located.select(*LOCATED_COLUMNS)


def locate_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "locate_by_prefix")
    members = layers.parent_parcels(i.parcels, 4)
    parents = layers.member_points(members, "parent_id")
    out = locate.locate_by_prefix(i.located, parents)
    return out.select("source", "year", "permit_number", "geocode", "notes", "x", "y")


def locate_by_coverage(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return locate.locate_by_coverage(i.overridden, i.parcels, i.addrs)


def locate_by_structures(spark: SparkSession, folder: str) -> DataFrame:
    """Located permits, with those that no parcel or address point could place put on the structure at their address."""
    i = Inputs(spark, folder, "locate_by_structures")
    placed, _ = structures.import_structures(i.table("county_structures"))
    return structures.locate_by_structures(i.located, placed).select(*LOCATED_COLUMNS)


def drop_unlocated_siblings(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "drop_unlocated_siblings")
    return locate.drop_unlocated_siblings(i.located).select("source", "year", "permit_number", "geocode", "notes")


def snap_to_project(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "snap_to_project")
    pts = layers.member_points(i.footprints, "name")
    out = locate.snap_to_project(i.located, i.footprints, pts)
    return out.select("source", "year", "permit_number", "geocode", "condo_project", "x", "y")


def locate_and_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The older locating job: each source-year is located by the lookup that covers it, condo
    units go on their parent parcel, then misplaced, unusable and missing points are fixed."""
    i = Inputs(spark, folder, "locate_and_repair")
    permits = materialize(i.overridden, f"{i.out}/permits")
    located = materialize(repair.locate_by_method(permits, i.parcels, i.addrs), f"{i.out}/located")
    members = layers.parent_parcels(i.parcels, 4)
    # Each step reads the one before several times, so every result is stored.
    by_prefix = materialize(locate.locate_by_prefix(located, layers.member_points(members, "parent_id")), f"{i.out}/by_prefix")
    snapped = materialize(repair.snap_misplaced(by_prefix, i.parcels).drop("moved"), f"{i.out}/snapped")
    fixed = repair.repair_invalid_points(snapped, i.parcels, i.addrs).drop("fixed")
    filled = repair.fill_null_points(fixed, i.addrs)
    return filled.select("source", "year", "permit_number", "geocode", "address", "dwellings", "notes", "x", "y", "method")


# ------------------------------------------------------------------------------ audits


def unmatched_parcels(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return repair.unmatched_parcels(i.overridden, i.parcels).select("source", "year", "permit_number", "geocode", "address")


def unmatched_addresses(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return repair.unmatched_addresses(i.overridden, i.addrs).select("source", "year", "permit_number", "address", "has_point")


def match_rates(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return locate.match_rates(i.overridden, i.parcels, i.addrs)


def unknown_addresses(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return repair.unknown_addresses(i.overridden, i.addrs)


# ----------------------------------------------------------------------------- repairs


def repair_addresses(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    out = repair.repair_addresses(i.overridden, i.addrs)
    return out.select("source", "year", "permit_number", "geocode", "address", "notes")


def repair_geocode_by_address(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    out = repair.repair_geocode_by_address(i.overridden, i.parcels, i.addrs)
    return out.select("source", "year", "permit_number", "address", "geocode", "changed")


def repair_address_by_parcel(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    out = repair.repair_address_by_parcel(i.overridden, i.addrs)
    return out.select("source", "year", "permit_number", "geocode", "address", "notes")


def repair_by_affix(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    out = repair.repair_by_affix(i.overridden, i.parcels, i.addrs)
    return out.select("source", "year", "permit_number", "geocode", "address", "repaired")


def propagate_orphan_geocodes(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    out = repair.propagate_orphan_geocodes(i.overridden, i.parcels, i.addrs)
    return out.select("source", "year", "permit_number", "address", "geocode")


def repair_geocode_by_location(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    out = repair.repair_geocode_by_location(i.overridden, i.parcels, i.addrs)
    return out.select("source", "year", "permit_number", "address", "geocode")


def snap_misplaced(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "snap_misplaced")
    out = repair.snap_misplaced(i.located, i.parcels)
    return out.select("source", "year", "permit_number", "geocode", "x", "y", "moved")


def repair_invalid_points(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "repair_invalid_points")
    out = repair.repair_invalid_points(i.located, i.parcels, i.addrs)
    return out.select("source", "year", "permit_number", "geocode", "x", "y", "fixed")


def fill_null_points(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "fill_null_points")
    out = repair.fill_null_points(i.located, i.addrs)
    return out.select("source", "year", "permit_number", "address", "geocode", "x", "y")


def reconcile_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Run the address repairs in order, store the repaired permits and report their match rates."""
    i = Inputs(spark, folder, "reconcile_addresses")
    step1 = repair.repair_geocode_by_address(i.overridden, i.parcels, i.addrs).drop("changed")
    step1 = materialize(step1, f"{i.out}/by_address")
    step2 = materialize(repair.repair_addresses(step1, i.addrs), f"{i.out}/addresses")
    step3 = materialize(repair.repair_address_by_parcel(step2, i.addrs), f"{i.out}/repaired")
    return locate.match_rates(step3, i.parcels, i.addrs)


# ------------------------------------------------------------------------------ layers


SOURCE_LAYERS = ["tax_parcels", "address_points", "condo_footprints", "nhood_areas", "zoning_areas", "census_blocks"]


def load_layers(spark: SparkSession, folder: str, refresh: bool = False, target: str | None = None) -> DataFrame:
    """Copy the map layers into the layer store ``target`` and report each stored layer's rows and empty shapes.

    Layers that the store holds already are only copied again with ``refresh``. Without a ``target``, a new store is made.
    """
    i = Inputs(spark, folder, "load_layers")
    target = target or f"{i.out}/layers"
    store.load_layers(spark, {n: partial(i.table, n) for n in SOURCE_LAYERS}, target, refresh)
    counted = [F.count("*").alias("rows"), F.count_if(F.col("geometry").isNull()).alias("null_shapes")]
    stored = [spark.read.parquet(f"{target}/{n}").agg(*counted).select(F.lit(n).alias("layer"), "rows", "null_shapes") for n in SOURCE_LAYERS]
    return reduce(DataFrame.unionByName, stored)


def prepare_layers(spark: SparkSession, folder: str, refresh: bool = False, target: str | None = None) -> DataFrame:
    """Store every layer in working coordinates with area, box and interior point per feature.

    Layers that the store ``target`` holds already are only prepared again with ``refresh``.
    """
    i = Inputs(spark, folder, "prepare_layers")
    target = target or f"{i.out}/prepared"
    prepared = {n: partial(lambda n: layers.prepare_layer(n, i.table(n)), n) for n in layers.LAYER_KEYS}
    store.load_layers(spark, prepared, target, refresh)
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{target}/{n}") for n in layers.LAYER_KEYS])


def store_dissolved_layers(spark: SparkSession, folder: str, refresh: bool = False, target: str | None = None) -> DataFrame:
    """Store the condo projects and the parent parcels with one shape per feature, and return both as stored."""
    i = Inputs(spark, folder, "store_dissolved_layers")
    target = target or f"{i.out}/dissolved"
    dissolved = {
        "condo_projects": lambda: layers.as_features(i.footprints, "name"),
        "parent_parcels": lambda: layers.as_features(layers.parent_parcels(i.parcels), "parent_id"),
    }
    store.load_layers(spark, dissolved, target, refresh)
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{target}/{n}").select(F.lit(n).alias("layer"), "*") for n in dissolved])


def import_structures(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the county's structure layer in map coordinates and column layout, and set unusable rows aside."""
    i = Inputs(spark, folder, "import_structures")
    target = target or f"{i.out}/structures"
    placed, refused = structures.import_structures(i.table("county_structures"))
    refused.write.mode("overwrite").parquet(f"{target}/refused")
    at = F.col("geometry")[0]
    return materialize(placed, f"{target}/layer").select("objectid", "fulladdress", "parcelid", at.x.alias("x"), at.y.alias("y"), "srid")


def reproject_layer(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return layers.flatten_vertices(i.zoning, "zone_id")


def measure_acres(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return layers.measure_acres(i.parcels)


def interior_points(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return layers.interior_points(i.parcels)


def parcel_centroids(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return layers.centroids(i.parcels)


def dissolve_condo_projects(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return layers.dissolve_condo_projects(i.table("condo_footprints"))


def dissolve_parent_parcels(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return layers.dissolve_parent_parcels(i.parcels)


def audit_layers(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return layers.audit_layers({n: i.table(n) for n in layers.LAYER_KEYS})


def repair_polygons(spark: SparkSession, folder: str) -> DataFrame:
    """Every tax parcel with its validity problem; unclosed and self-crossing shapes rebuilt."""
    i = Inputs(spark, folder)
    return polygon_repair.repair_polygons(i.table("tax_parcels"), "parcelid")


def convert_layer_wkt(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return layers.to_wkt(i.table("tax_parcels"))


# ----------------------------------------------------------------------- spatial joins


def _address_xy(addrs: DataFrame) -> DataFrame:
    return addrs.select("fulladdress", "parcelid", F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y"))


def spatial_join(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    out = spatial.spatial_join(_address_xy(i.addrs), i.nhoods.select("nhood_name", "geometry"))
    return out.select("fulladdress", "parcelid", "x", "y", "nhood_name")


def spatial_tag(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    pts = _address_xy(i.addrs)
    hits = (
        spatial.spatial_join(pts.select("x", "y").distinct(), i.footprints)
        .groupBy("x", "y")
        .agg(F.min("name").alias("condo_project"))
    )
    return pts.join(hits, ["x", "y"], "left").select("fulladdress", "parcelid", "x", "y", "condo_project")


def count_points_within(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return reports.count_points_within(i.addrs, i.nhoods)


def attach_attributes(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    out = reports.attach_attributes(i.table("census_blocks").select("geoid", "d002"), i.households, "geoid")
    return out.select("geoid", "d002", "hd01_s04", "hd01_s07")


# ----------------------------------------------------------------------- density model


DENSITY_COLUMNS = ["source", "year", "permit_number", "geocode", "address", "sum_dwellings", "acres", "duac", "condo_proj"]


def collapse_permits(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "collapse_permits")
    return density.collapse_permits(i.located)


def permit_density(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "permit_density")
    return i.density.select(*DENSITY_COLUMNS)


def project_density(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "project_density")
    return i.projects


def finalize_density(spark: SparkSession, folder: str) -> DataFrame:
    """Final permit densities; the finalized project table is stored aside."""
    i = Inputs(spark, folder, "finalize_density")
    permits, projects = i.finalized
    projects.write.mode("overwrite").parquet(f"{i.out}/projects")
    return permits.select("source", "year", "permit_number", "sum_dwellings", "acres", "duac", "condo_proj")


def run_density_model(spark: SparkSession, folder: str) -> DataFrame:
    """From exports, corrections and layers to the density tables and the region summary.

    Stores the located permits, the per-permit density, the finalized project table
    and the region summary; returns the finalized per-permit rows as stored.
    """
    i = Inputs(spark, folder, "run_density_model", details=True)
    permits, projects = i.finalized
    permits.write.mode("overwrite").parquet(f"{i.out}/density")
    projects.write.mode("overwrite").parquet(f"{i.out}/projects")
    reports.region_summary(i.density, i.points, i.nhoods).write.mode("overwrite").parquet(f"{i.out}/region_summary")
    return spark.read.parquet(f"{i.out}/density").select(*DENSITY_COLUMNS)


def append_model_year(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Add the exported years that the density model stored at ``model`` does not hold yet; return its permit densities."""
    return extend_model(spark, folder, model).select(*DENSITY_COLUMNS)


def project_buildout_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per condo project, how much of its land already carries permitted units."""
    i = Inputs(spark, folder, "project_buildout_status")
    return buildout.project_buildout(i.density, i.points, i.records, i.footprints, i.project_acres)


def trace_permits(spark: SparkSession, folder: str) -> DataFrame:
    """For each exported permit, how many sheet rows it has and where it left the way to the region summary."""
    i = Inputs(spark, folder, "trace_permits")
    exported = trace.exported_permits(i.city_rows, i.county_rows)
    return trace.trace_permits(exported, i.permits, i.overridden, i.located, i.density, i.points, i.nhoods)


def region_summary(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "region_summary")
    return reports.region_summary(i.density, i.points, i.nhoods)


def region_address_detail(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "region_address_detail")
    return reports.region_address_detail(i.density, i.points, i.nhoods)


def zoning_density(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "zoning_density")
    members = layers.parent_parcels(i.parcels, 4)
    acres = layers.dissolve_parent_parcels(i.parcels).select("parent_id", "acres")
    zones = i.zoning.filter(F.col("base").isNotNull()).select("base", "geometry")
    return density.zoning_density(i.density, i.points, zones, members.select("parent_id", "geometry"), acres)


def rank_row_density(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "rank_row_density")
    return density.rank_row_density(i.located, i.permit_types, density.shaped_parcels(i.parcels))


def cumulative_project_density(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "cumulative_project_density")
    return density.cumulative_project_density(i.density, i.project_acres)


def merge_density_years(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "merge_density_years")
    return density.merge_density_years(i.finalized[0])


def combine_summaries(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "combine_summaries")
    return reports.combine_summaries(reports.region_summary(i.density, i.points, i.nhoods))


def write_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export the region summary as ordered pipe-separated text and read it back."""
    i = Inputs(spark, folder, "write_report")
    summary = reports.region_summary(i.density, i.points, i.nhoods)
    order = ["source", "year", "region", "housing_class"]
    path = f"{i.out}/region_summary_txt"
    store.write_report(summary.select(*order, "sum_dwellings"), path, order)
    schema = T.StructType(
        [
            T.StructField("source", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("region", T.StringType()),
            T.StructField("housing_class", T.StringType()),
            T.StructField("sum_dwellings", T.LongType()),
        ]
    )
    return store.read_report(spark, path, schema)


def polygon_rollup(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "polygon_rollup")
    return reports.polygon_rollup(i.density, i.points, i.blocks)


def new_residents_by_block(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "new_residents_by_block")
    return reports.new_residents(reports.polygon_rollup(i.density, i.points, i.blocks), i.households)


def density_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Dwellings permitted per acre of each neighbourhood and year; land that several shapes cover counts once."""
    i = Inputs(spark, folder, "density_by_region")
    land = layers.dissolve(i.nhoods, "nhood_name")
    areas = land.select(F.col("nhood_name").alias("region"), (F.col("union_area") / G.SQUARE_FEET_PER_ACRE).alias("acres"))
    return reports.density_by_region(i.density, i.points, i.nhoods, areas)


def new_residents_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated new residents per neighbourhood, by the household size of the census block of each permit."""
    i = Inputs(spark, folder, "new_residents_by_region")
    return reports.new_residents_by_region(i.density, i.points, i.nhoods, i.blocks, i.households)


def dwellings_by_zone_year(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "dwellings_by_zone_year")
    return reports.dwellings_by_zone(i.density, i.points, i.zoning.filter(F.col("base").isNotNull()))


def housing_trend_by_class(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "housing_trend_by_class")
    return reports.housing_trend(i.density)


def unlocated_permit_report(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder, "unlocated_permit_report")
    return reports.unlocated_report(i.located)


# ---------------------------------------------------------------------------- stream


def stream_permit_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the export rows as a stream into a permit store and return the store."""
    i = Inputs(spark, folder, "stream_permit_exports")
    run_export_stream(spark, folder, f"{i.out}/store", f"{i.out}/landing", f"{i.out}/checkpoint", i.codes)
    return read_permit_store(spark, f"{i.out}/store")
