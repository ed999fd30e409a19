"""Reference SQL (DuckDB dialect) for the jobs whose results plain SQL can state.

Each ``sql/<job>.sql`` file is the query for the job of that name, written over
the source tables and a few shared relations (``city_permits``,
``county_permits``, ``permits``, ``overrides``, ``overridden``). This module
prepends those shared relations as common table expressions, so every
statement runs on its own over views named after the source tables. Tests run
the statement in DuckDB and compare it with the Spark job row for row.
"""

from __future__ import annotations

from importlib import resources

# Shared relations, in dependency order: name -> (file, relations it reads).
_SHARED = {
    "city_permits": ("clean_city_permits", ()),
    "county_permits": ("clean_county_permits", ()),
    "permits": ("union_permits", ("city_permits", "county_permits")),
    "overrides": ("read_overrides", ()),
    "overridden": ("apply_overrides", ("permits", "overrides")),
    "parcel_acres": ("measure_acres", ()),
    "located_notes": ("located_notes", ("overridden", "parcel_acres")),
}

# Job -> shared relations its statement reads.
_NEEDS = {
    "clean_city_permits": (),
    "clean_county_permits": (),
    "read_overrides": (),
    "apply_overrides": ("permits", "overrides"),
    "year_from_filename": (),
    "classify_permits": (),
    "attach_attributes": (),
    "select_period": ("permits",),
    "multi_dwelling_permits": ("permits",),
    "monthly_permit_volume": ("permits",),
    "parent_geocodes": ("permits",),
    "unmatched_parcels": ("overridden",),
    "unknown_addresses": ("overridden",),
    "unmatched_addresses": ("overridden",),
    "match_rates": ("overridden",),
    "locate_by_coverage": ("overridden",),
    "repair_geocode_by_address": ("overridden",),
    "propagate_orphan_geocodes": ("overridden",),
    "repair_address_by_parcel": ("overridden",),
    "measure_acres": (),
    "spatial_join": (),
    "spatial_tag": (),
    "count_points_within": (),
    "unlocated_permit_report": ("located_notes",),
    "drop_unlocated_siblings": ("located_notes",),
    "reproject_layer": (),
    "repair_geocode_by_location": ("overridden",),
    "repair_by_affix": ("overridden",),
    "check_single_year": (),
    "export_quality_report": (),
    "stream_permit_exports": ("permits",),
    "write_permit_files": ("permits",),
    "quarantine_bad_rows": (),
    "standardize_addresses": ("permits",),
    "load_layers": (),
}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def _closure(needs) -> list[str]:
    order: list[str] = []

    def visit(rel):
        if rel in order:
            return
        for dep in _SHARED[rel][1]:
            visit(dep)
        order.append(rel)

    for rel in needs:
        visit(rel)
    return order


def with_shared(body: str, needs=()) -> str:
    """``body`` made self-contained: the shared relations it reads come first as common table expressions."""
    rels = _closure(needs)
    if not rels:
        return body
    ctes = ",\n".join(f"{rel} AS (\n{_text(_SHARED[rel][0])}\n)" for rel in rels)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def reference_sql(job: str) -> str:
    """A self-contained DuckDB statement giving the rows ``job`` must return."""
    return with_shared(_text(job), _NEEDS[job])


def available() -> list[str]:
    return sorted(_NEEDS)
