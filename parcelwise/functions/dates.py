"""Issue-date parsing for permit exports whose date cells come in several spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet serial day numbers count from this day (day 1 is 1899-12-31).
SHEET_EPOCH = "1899-12-30"

# Date spellings seen in the exports, by issuing office.
CITY_DATE_FORMATS = ("iso", "m/d/yyyy", "serial")
COUNTY_DATE_FORMATS = ("iso", "m/d/yyyy", "m/d/yyyy h:mm:ss a", "serial")


def parse_issue_date(cell, formats=CITY_DATE_FORMATS) -> Column:
    """Read a date cell written in any of ``formats``; anything else gives null.

    ``iso`` is ``YYYY-MM-DD`` optionally followed by a time, ``m/d/yyyy`` takes one-
    or two-digit month and day, ``m/d/yyyy h:mm:ss a`` adds a 12-hour clock, and
    ``serial`` is a spreadsheet day count after 1899-12-30.
    """
    t = F.trim(cell if isinstance(cell, Column) else F.col(cell))
    options = []
    for fmt in formats:
        if fmt == "iso":
            options.append(
                F.when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}([ T].*)?$"), F.try_to_date(F.regexp_extract(t, r"^(\S+)", 1), "yyyy-M-d"))
            )
        elif fmt == "m/d/yyyy":
            options.append(F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "M/d/yyyy")))
        elif fmt == "m/d/yyyy h:mm:ss a":
            options.append(
                F.when(
                    t.rlike(r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)$"),
                    F.to_date(F.try_to_timestamp(t, F.lit("M/d/yyyy h:mm:ss a"))),
                )
            )
        elif fmt == "serial":
            days = F.regexp_extract(t, r"^(\d{1,6})(\.0*)?$", 1).try_cast("int")
            options.append(F.when(t.rlike(r"^\d{1,6}(\.0*)?$"), F.date_add(F.lit(SHEET_EPOCH).cast("date"), days)))
        else:
            raise ValueError(f"unknown date format {fmt!r}")
    return F.coalesce(*options)
