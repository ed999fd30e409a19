"""Where each exported permit leaves the way from the raw exports to the region summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .clean import city_records, county_records, is_city_data_row
from .density import PERMIT_KEY
from .reports import permit_regions

#: What became of a permit, by the last stage that it reached.
OUTCOMES = ("cleaned_out", "removed", "unlocated", "no_parcel", "no_region", "no_dwellings", "counted")


def exported_permits(city_rows: DataFrame, county_rows: DataFrame) -> DataFrame:
    """``(source, year, permit_number, sheet_rows)`` of every permit number in the exports, before any row is dropped."""
    city = city_records(city_rows).filter(is_city_data_row(F.col("permit_number"))).withColumn("source", F.lit("city"))
    county = county_records(county_rows).filter("permit_number is not null").withColumn("source", F.lit("county"))
    rows = city.select(*PERMIT_KEY).unionByName(county.select(*PERMIT_KEY))
    return rows.groupBy(*PERMIT_KEY).agg(F.count("*").alias("sheet_rows"))


def trace_permits(
    exported: DataFrame, cleaned: DataFrame, overridden: DataFrame, located: DataFrame, density: DataFrame, points: DataFrame, regions: DataFrame
) -> DataFrame:
    """``(source, year, permit_number, sheet_rows, outcome)``: one of ``OUTCOMES`` for each exported permit.

    Every stage names the permits that reached it, and one grouping finds the last stage of each.
    """
    in_region = density.join(permit_regions(points, regions, "nhood_name"), PERMIT_KEY, "left_semi")
    reached = [exported, cleaned, overridden, located.filter("notes is not null"), density, in_region, in_region.filter("sum_dwellings > 0")]
    marks = [
        permits.select(*PERMIT_KEY, F.lit(stage).alias("stage"), F.col("sheet_rows") if stage == 0 else F.lit(None).cast("long").alias("sheet_rows"))
        for stage, permits in enumerate(reached)
    ]
    last = reduce(DataFrame.unionByName, marks).groupBy(*PERMIT_KEY).agg(F.sum("sheet_rows").alias("sheet_rows"), F.max("stage").alias("stage"))
    outcome = F.element_at(F.array(*map(F.lit, OUTCOMES)), F.col("stage") + 1)
    # Rows without a permit number pass through the stages too, but were never exported as a permit.
    return last.filter("sheet_rows is not null").select(*PERMIT_KEY, "sheet_rows", outcome.alias("outcome"))
