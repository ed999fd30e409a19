"""Cleaning of raw city and county permit exports into new-residential permit rows.

Both jobs are chains of column expressions and one grouping, so Catalyst fuses
the per-row rules into a single scan stage and the only shuffle is the city's
per-permit collapse (which aggregates partially before it shuffles).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import CITY_DATE_FORMATS, COUNTY_DATE_FORMATS, parse_issue_date
from ..functions.text import NA_SENTINELS, DWELLING_KEYWORDS, dwelling_keyword, dwellings_for_keyword, truncated_int
from ..sources.sheets import (
    CITY_FIELDS,
    CITY_HEADER_ROW,
    COUNTY_FIELDS,
    COUNTY_HEADER_ROW,
    sheet_records,
    year_from_filename,
)

# Towns of the county service area; county permits elsewhere are not counted.
SERVICE_TOWNS = ("riverton", "millbrook")

# Name written into the ``city`` column of city permits.
CITY_NAME = "Riverton"

# Residential-selection rules for city permits: the stated rule (residential code and
# at least one dwelling), the rule as an old export script wrote it (a bitwise test
# that only passes odd counts), and the stated rule plus any commercial filing with
# three or more dwellings.
CITY_RULES = ("intended", "odd_only", "any_commercial")

PERMIT_COLUMNS = [
    "source",
    "year",
    "permit_number",
    "geocode",
    "permit_issued_date",
    "address",
    "dwellings",
    "construction_type",
    "permit_type",
    "description",
    "city",
    "needs_review",
]


def _codes(codes: DataFrame, group: str) -> DataFrame:
    # The code list is a small hand-kept table; no broadcast hint is given, so adaptive
    # execution broadcasts it only when its measured size is under the broadcast threshold.
    return codes.filter(F.col("code_group") == group).select(F.col("code").alias("permit_type")).distinct()


# ---------------------------------------------------------------------------- city


def city_records(rows: DataFrame) -> DataFrame:
    """Every sheet row below the city header, with fields read and typed but nothing dropped."""
    r = sheet_records(rows, CITY_HEADER_ROW, CITY_FIELDS)
    subtype = F.coalesce(F.col("subtype"), F.lit("None"))
    return r.select(
        "file",
        "row_no",
        "cells",
        year_from_filename(F.col("file")).alias("year"),
        "permit_number",
        "geocode",
        parse_issue_date(F.col("issued"), CITY_DATE_FORMATS).alias("permit_issued_date"),
        F.col("issued").alias("issued_text"),
        F.coalesce(F.col("address"), F.lit("")).alias("address"),
        F.coalesce(truncated_int(F.col("dwellings")), F.lit(0)).alias("dwellings"),
        "construction_type",
        F.substring_index(subtype, " ", 1).alias("permit_type"),
        "description",
    )


def is_city_data_row(permit_number: Column) -> Column:
    """A data row has a permit number and is not the closing ``Total Permits`` line."""
    return permit_number.isNotNull() & ~permit_number.startswith("Total")


def city_residential(records: DataFrame, codes: DataFrame, rule: str = "intended") -> DataFrame:
    """Rows with a residential permit type and, by ``rule``, enough dwellings."""
    if rule not in CITY_RULES:
        raise ValueError(f"rule must be one of {CITY_RULES}")
    residential = records.join(_codes(codes, "residential"), "permit_type", "left_semi")
    if rule == "intended":
        return residential.filter(F.col("dwellings") >= 1)
    if rule == "odd_only":
        return residential.filter(F.col("dwellings") % 2 == 1)
    commercial = records.filter(
        (F.col("construction_type") == "Commercial Construction") & (F.col("dwellings") >= 3)
    )
    return residential.filter(F.col("dwellings") >= 1).unionByName(commercial.join(residential, ["file", "row_no"], "left_anti"))


def first_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per key; each column takes its first non-null value in ``order``."""
    ordering = F.struct(*[F.col(c) for c in order])
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)


def clean_city(rows: DataFrame, codes: DataFrame, *, rule: str = "intended", city_name: str = CITY_NAME) -> DataFrame:
    """Raw city export rows to new-residential permits, one per permit and parcel per year."""
    records = city_records(rows).filter(is_city_data_row(F.col("permit_number")))
    kept = city_residential(records.filter(~F.col("address").contains("MSTR")), codes, rule)
    merged = first_per_key(
        kept,
        ["year", "permit_number", "geocode"],
        ["address", "dwellings", "file", "row_no"],
        ["permit_issued_date", "address", "dwellings", "construction_type", "permit_type", "description"],
    )
    return merged.select(
        F.lit("city").alias("source"),
        "year",
        "permit_number",
        "geocode",
        "permit_issued_date",
        "address",
        F.col("dwellings").cast("int").alias("dwellings"),
        "construction_type",
        "permit_type",
        "description",
        F.lit(city_name).alias("city"),
        F.lit(False).alias("needs_review"),
    )


# -------------------------------------------------------------------------- county


def county_records(rows: DataFrame, keywords=DWELLING_KEYWORDS) -> DataFrame:
    """Every sheet row below the county header with sentinels nulled and fields derived."""
    r = sheet_records(rows, COUNTY_HEADER_ROW, COUNTY_FIELDS)
    cleaned = [
        F.when(F.col(name).isin(*NA_SENTINELS), F.lit(None).cast("string")).otherwise(F.col(name)).alias(name)
        for name in COUNTY_FIELDS
    ]
    r = r.select("file", "row_no", "cells", *cleaned)
    keyword = dwelling_keyword(F.col("description"), keywords)
    return r.select(
        "file",
        "row_no",
        "cells",
        year_from_filename(F.col("file")).alias("year"),
        "permit_number",
        F.translate(F.col("geocode"), "-", "").alias("geocode"),
        parse_issue_date(F.col("issued"), COUNTY_DATE_FORMATS).alias("permit_issued_date"),
        F.col("issued").alias("issued_text"),
        F.upper(F.trim(F.col("address"))).alias("address"),
        "type_of_work",
        "description",
        "city",
        keyword.alias("keyword"),
        dwellings_for_keyword(keyword, keywords).alias("dwellings"),
        F.coalesce(*[F.col(n) for n in COUNTY_FIELDS]).isNull().alias("blank"),
    )


def county_reason(towns=SERVICE_TOWNS) -> Column:
    """First rule a county row fails, or null when it is kept."""
    return (
        F.when(F.col("blank"), F.lit("blank"))
        .when(F.col("type_of_work").isNull() | (F.col("type_of_work") != "New Construction"), F.lit("not_new_construction"))
        .when(F.col("city").isNull() | ~F.lower(F.col("city")).isin(*towns), F.lit("town"))
        .when(F.col("keyword").isNull(), F.lit("no_keyword"))
    )


def clean_county(rows: DataFrame, *, towns=SERVICE_TOWNS, keywords=DWELLING_KEYWORDS) -> DataFrame:
    """Raw county export rows to new-residential permits; every kept sheet row stays a row."""
    records = county_records(rows, keywords).filter(county_reason(towns).isNull())
    return records.select(
        F.lit("county").alias("source"),
        "year",
        "permit_number",
        "geocode",
        "permit_issued_date",
        "address",
        F.col("dwellings").cast("int").alias("dwellings"),
        F.lit(None).cast("string").alias("construction_type"),
        F.col("type_of_work").alias("permit_type"),
        "description",
        "city",
        (F.col("keyword").isNotNull() & F.col("dwellings").isNull()).alias("needs_review"),
    )


def union_permits(city: DataFrame, county: DataFrame) -> DataFrame:
    """Both offices' cleaned permits in one table with the full permit schema."""
    return city.select(*PERMIT_COLUMNS).unionByName(county.select(*PERMIT_COLUMNS))


# --------------------------------------------------------------------- file checks


def _data_rows(city_rows: DataFrame | None, county_rows: DataFrame | None) -> DataFrame:
    cols = ["file", "row_no", "permit_issued_date"]
    parts = []
    if city_rows is not None:
        parts.append(city_records(city_rows).filter(is_city_data_row(F.col("permit_number"))).select(*cols))
    if county_rows is not None:
        parts.append(county_records(county_rows).select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _files(*tables: DataFrame | None) -> DataFrame:
    """The distinct export files, also those that hold a header and no data rows."""
    names = [t.select("file") for t in tables if t is not None]
    return reduce(DataFrame.union, names).distinct()


def check_single_year(city_rows: DataFrame | None, county_rows: DataFrame | None = None) -> DataFrame:
    """Per export file: how many calendar years its issue dates span, the first, and unreadable dates."""
    yr = F.year("permit_issued_date")
    files = _files(city_rows, county_rows)
    out = _data_rows(city_rows, county_rows).groupBy("file").agg(
        F.count_distinct(yr).alias("years"),
        F.min(yr).alias("first_year"),
        F.count_if(F.col("permit_issued_date").isNull()).alias("null_dates"),
    )
    out = files.join(out, "file", "left").fillna(0, ["years", "null_dates"])
    return out.select("file", "years", "first_year", "null_dates", (F.col("years") == 1).alias("single"))


def quarantine(city_rows: DataFrame, county_rows: DataFrame, codes: DataFrame, towns=SERVICE_TOWNS) -> DataFrame:
    """Every export data row that cleaning drops, with the first rule it fails."""
    city = city_records(city_rows)
    residential = _codes(codes, "residential").withColumn("_res", F.lit(True))
    city = city.join(residential, "permit_type", "left")
    city_reason = (
        F.when(~is_city_data_row(F.col("permit_number")) | F.col("permit_number").isNull(), F.lit("no_permit"))
        .when(F.col("address").contains("MSTR"), F.lit("master_address"))
        .when(F.col("_res").isNull() | (F.col("dwellings") < 1), F.lit("not_residential"))
    )
    city_out = city.select("file", "row_no", city_reason.alias("reason"))
    county_out = county_records(county_rows).select("file", "row_no", county_reason(towns).alias("reason"))
    return city_out.unionByName(county_out).filter(F.col("reason").isNotNull())


def classify_permits(city_rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Data rows per city permit type and code group; a code in two groups counts in both."""
    records = city_records(city_rows).filter(is_city_data_row(F.col("permit_number")))
    # Counting per type first leaves one row per type to join, however many rows a common type has.
    per_type = records.groupBy("permit_type").agg(F.count(F.lit(1)).alias("rows"))
    labels = codes.groupBy(F.col("code").alias("permit_type"), "code_group").agg(F.min("label").alias("label"))
    joined = per_type.join(labels, "permit_type", "left")
    return joined.select("permit_type", "code_group", "label", "rows")


def select_period(permits: DataFrame, from_year: int, to_year: int, end_date: str) -> DataFrame:
    """Permits of the years ``from_year..to_year`` issued on or before ``end_date``."""
    return permits.filter(
        F.col("year").between(from_year, to_year) & (F.col("permit_issued_date") <= F.lit(end_date).cast("date"))
    )


def export_quality(city_rows: DataFrame, county_rows: DataFrame) -> DataFrame:
    """Profile of each raw export file: data rows, exact repeats, blanks, missing geocodes, bad dates."""
    city = city_records(city_rows).select(
        "file", "cells", F.col("geocode"), F.col("issued_text"), F.col("permit_issued_date")
    )
    county = sheet_records(county_rows, COUNTY_HEADER_ROW, COUNTY_FIELDS).select(
        "file",
        "cells",
        "geocode",
        F.col("issued").alias("issued_text"),
        parse_issue_date(F.col("issued"), COUNTY_DATE_FORMATS).alias("permit_issued_date"),
    )
    rows = city.unionByName(county)
    all_null = F.forall(F.col("cells"), lambda c: c.isNull())
    profile = rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("data_rows"),
        (F.count(F.lit(1)) - F.count_distinct(F.col("cells"))).alias("repeats"),
        F.count_if(all_null).alias("blank_rows"),
        F.count_if(F.col("geocode").isNull() | (F.col("geocode") == "N/A")).alias("null_geocodes"),
        F.count_if(F.col("issued_text").isNull() | F.col("permit_issued_date").isNull()).alias("bad_dates"),
    )
    return _files(city_rows, county_rows).join(profile, "file", "left").fillna(0)


def file_years(city_rows: DataFrame, county_rows: DataFrame) -> DataFrame:
    """One row per export file: its office, the year in its name and its sheet-row count."""
    city = city_rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit("city"))
    county = county_rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit("county"))
    return city.unionByName(county).select("source", "file", year_from_filename(F.col("file")).alias("year"), "rows")
