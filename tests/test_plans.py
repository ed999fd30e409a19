"""Plan shape of the flagship summary: equi-joins only, no Python, pruned scans."""

import contextlib
import io

from pyspark.sql import functions as F

from parcelwise.operators import spatial
from parcelwise.plans import jobs
from parcelwise.plans.inputs import Inputs
from parcelwise.sources.sheets import CITY_FIELDS, sheet_records


def _plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_region_summary_plan(spark, sf0001):
    plan = _plan_text(jobs.region_summary(spark, sf0001))
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, bad
    assert "HashJoin" in plan
    # Raw export cells are never carried into the summary's scans.
    read_schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert read_schemas and not any("cells" in line for line in read_schemas)


def test_spatial_join_plan_is_keyed_by_cell(spark, sf0001):
    plan = _plan_text(jobs.spatial_join(spark, sf0001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "_cx" in plan and "_cy" in plan


def test_points_are_never_broadcast(spark):
    points = spark.range(1000).select((F.col("id") + 0.5).alias("x"), F.lit(0.5).alias("y"))
    corners = [F.struct((F.col("id") + dx).cast("double").alias("x"), F.lit(float(dy)).alias("y")) for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]
    squares = spark.range(20_000).select("id", F.array(F.array(F.array(*corners))).alias("geometry"))
    for layer, join in ((squares, "SortMergeJoin"), (squares.filter("id < 500"), "BroadcastHashJoin")):
        joined = spatial.spatial_join(points, layer)
        plan = _plan_text(joined)
        assert join in plan and ("BroadcastExchange" in plan) == (join == "BroadcastHashJoin")
        assert joined.filter("id = floor(x)").count() == joined.count() == min(1000, layer.count())


def test_tables_are_judged_by_their_rows(spark, tmp_path):
    # A few megabytes of files, but many more of rows.
    rows = spark.range(400_000).select(F.format_string("%d OAK ST", "id").alias("fulladdress"), F.hex(F.md5(F.col("id").cast("string"))).alias("parcelid"))
    rows.select("fulladdress").coalesce(1).write.parquet(f"{tmp_path}/address_points.parquet")
    rows.coalesce(1).write.parquet(f"{tmp_path}/tax_parcels.parquet")
    i = Inputs(spark, str(tmp_path))
    plan = _plan_text(i.table("tax_parcels").join(i.table("address_points"), "fulladdress"))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_sheet_rows_stay_where_they_are_read(spark, tmp_path):
    rows = spark.createDataFrame([("city_2014_01.xlsx", 5, list(CITY_FIELDS.values()))], "file string, row_no int, cells array<string>")
    rows.write.parquet(f"{tmp_path}/rows")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan_text(sheet_records(spark.read.parquet(f"{tmp_path}/rows"), 5, CITY_FIELDS))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_only_stored_permits_keep_their_descriptions(spark, sf0001):
    assert "description" not in Inputs(spark, sf0001).located.columns
    assert "description" in Inputs(spark, sf0001, details=True).located.columns
