"""Text rules for permit fields: dwelling keywords and street-address standardisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Description keywords that reveal how many homes a county permit builds; None means
# "several, count unknown" and sends the row to review.
DWELLING_KEYWORDS = {"sfr": 1, "sf": 1, "single": 1, "duplex": 2, "multi": None}

# Street-type words recognised when standardising addresses, in the order they are tried.
STREET_SUFFIXES = ("AVE", "ST", "RD", "WAY", "DR", "LN", "CT", "PL", "BLVD", "LP", "RISE")

# Cell texts that county exports use for "no value".
NA_SENTINELS = ("na", "n/a", "NA", "N/A", "nan")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dwelling_keyword(description, keywords=DWELLING_KEYWORDS) -> Column:
    """Leftmost keyword in the description, case ignored; the longest wins at one position."""
    alternatives = "|".join(sorted(keywords, key=lambda k: (-len(k), k)))
    found = F.regexp_extract(F.lower(_c(description)), f"({alternatives})", 1)
    return F.when(found != "", found)


def dwellings_for_keyword(keyword, keywords=DWELLING_KEYWORDS) -> Column:
    """Dwelling count for a keyword: null for an unknown count, 0 when there is no keyword."""
    kw = _c(keyword)
    expr = F.when(kw.isNull(), F.lit(0))
    for word, count in keywords.items():
        expr = expr.when(kw == word, F.lit(count).cast("int"))
    return expr


def truncated_int(text) -> Column:
    """Whole-number part of a numeric text ('3', '3.0', '2.7' give 3, 3, 2); null if unreadable."""
    return _c(text).try_cast("double").try_cast("int")


def standardized_address(address) -> Column:
    """Split a street address into ``struct<number, name, suffix, pattern, parsed>``.

    The text is upper-cased; a ``#unit`` tail is cut; a hyphenated first word keeps
    its left side; whitespace runs collapse; a final ``APT <word>`` and then a final
    lone non-digit character are removed. ``number`` is the first digit run followed
    by a space and ``name`` the last word of at least three characters followed by a
    space, with leading zeros dropped (``03RD`` reads ``3RD``). ``pattern`` is the
    ``LIKE`` pattern ``'<number> %<name> %'`` used to find the same address written
    differently. ``suffix`` is the first whole word that is a known street type.
    """
    a = F.upper(_c(address))
    s = F.trim(F.regexp_replace(a, r"(?s)#.*$", ""))
    s = F.regexp_replace(s, r"^([^\s-]*)-\S*", "$1")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    s = F.regexp_replace(s, r" APT \S+$", "")
    s = F.regexp_replace(s, r" \D$", "")
    suffix = F.regexp_extract(s, r"(?:^|\s)(" + "|".join(STREET_SUFFIXES) + r")(?=\s|$)", 1)
    number = F.regexp_extract(s, r"(\d+) ", 1)
    names = F.regexp_extract_all(s, F.lit(r"(\w{3,}) "), 1)
    name = F.regexp_replace(F.try_element_at(names, F.lit(-1)), r"^0+", "")
    number = F.when(number != "", number)
    name = F.when(name != "", name)
    parsed = number.isNotNull() & name.isNotNull()
    empty = a.isNull() | (F.trim(a) == "")
    return F.when(
        ~empty,
        F.struct(
            F.when(parsed, number).alias("number"),
            F.when(parsed, name).alias("name"),
            F.when(suffix != "", suffix).alias("suffix"),
            F.when(parsed, F.concat(number, F.lit(" %"), name, F.lit(" %"))).alias("pattern"),
            parsed.alias("parsed"),
        ),
    ).otherwise(
        F.struct(
            F.lit(None).cast("string").alias("number"),
            F.lit(None).cast("string").alias("name"),
            F.lit(None).cast("string").alias("suffix"),
            F.lit(None).cast("string").alias("pattern"),
            F.lit(False).alias("parsed"),
        )
    )
