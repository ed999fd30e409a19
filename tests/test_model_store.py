"""Stores that outlive a run: what is stored is neither worked out nor written again."""

from pathlib import Path
from parcelwise.plans import jobs

from .conftest import assert_same_rows


def files(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*") if path.is_file()}


def test_layers_are_written_once_unless_refreshed(spark, sf0001, tmp_path):
    for job in (jobs.load_layers, jobs.prepare_layers, jobs.store_dissolved_layers):
        target = str(tmp_path / job.__name__)
        first = job(spark, sf0001, target=target).collect()
        written = files(target)
        assert_same_rows(map(str_row, job(spark, sf0001, target=target).collect()), map(str_row, first))
        assert files(target) == written
        assert_same_rows(map(str_row, job(spark, sf0001, refresh=True, target=target).collect()), map(str_row, first))
        assert not set(files(target).items()) & set(written.items())


def str_row(row):
    """The row without its shape, whose rings may start anywhere."""
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row if not isinstance(v, list))


def test_traced_permits_add_up_to_the_region_summary(spark, sf0001):
    counted = jobs.trace_permits(spark, sf0001).filter("outcome = 'counted'")
    dense = jobs.permit_density(spark, sf0001).join(counted, ["source", "year", "permit_number"])
    total = jobs.region_summary(spark, sf0001).groupBy().sum("sum_dwellings").first()[0]
    assert dense.groupBy().sum("sum_dwellings").first()[0] == total > 0
