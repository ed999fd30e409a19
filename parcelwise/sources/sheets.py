"""Raw spreadsheet exports held as one row per sheet row: ``(file, row_no, cells)``.

Each export names its columns in one header row; the position of a column can
differ between files, so fields are looked up by header text per file rather
than by a fixed index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header row and the header text of each field, per issuing office.
CITY_HEADER_ROW = 5
CITY_FIELDS = {
    "permit_number": "Permit Number",
    "geocode": "Geocode",
    "issued": "Permit Issued Date",
    "address": "Address",
    "dwellings": "Number Of Dwellings",
    "construction_type": "Construction Type",
    "subtype": "Subtype",
    "description": "Description",
}

COUNTY_HEADER_ROW = 1
COUNTY_FIELDS = {
    "permit_number": "Permit Id",
    "geocode": "Geo Code",
    "issued": "Issued Date",
    "address": "Property Address",
    "type_of_work": "Type Of Work",
    "description": "Description",
    "city": "Property City",
}


def year_from_filename(file: Column) -> Column:
    """First run of decimal digits in the file name, as an int; null when there is none."""
    name = F.regexp_extract(file, r"([^/\\]*)$", 1)
    digits = F.regexp_extract(name, r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def header_positions(rows: DataFrame, header_row: int, fields: dict[str, str]) -> DataFrame:
    """One row per file: the 1-based cell position of each field in its header row (0 if absent)."""
    header = rows.filter(F.col("row_no") == header_row).select("file", "cells").dropDuplicates(["file"])
    return header.select(
        "file", *[F.array_position(F.col("cells"), text).cast("int").alias(f"_pos_{name}") for name, text in fields.items()]
    )


def sheet_records(rows: DataFrame, header_row: int, fields: dict[str, str]) -> DataFrame:
    """Data rows below the header as named string columns, plus ``file``, ``row_no`` and ``cells``.

    The positions are one short row per file, which Spark cannot tell from the size of ``rows``. They are broadcast, so
    that sheet rows stay where they are read.
    """
    positions = F.broadcast(header_positions(rows, header_row, fields))
    data = rows.filter(F.col("row_no") > header_row).join(positions, "file")
    named = [
        F.when(F.col(f"_pos_{name}") > 0, F.try_element_at(F.col("cells"), F.col(f"_pos_{name}"))).alias(name)
        for name in fields
    ]
    return data.select("file", "row_no", "cells", *named)
