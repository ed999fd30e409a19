"""Keep the permit store current while raw export rows arrive as a stream.

Sheet rows of both offices are read with Structured Streaming from a folder of
Parquet files. Each micro-batch is handled by ``foreachBatch``:

1. the batch's raw rows are written to a landing table partitioned by source,
   year and batch id with dynamic partition overwrite, so replaying a batch after
   a failure overwrites its own folders and never doubles rows;
2. the ``(source, year)`` slices the batch touches are cleaned again from the
   landed rows of those slices only (partition pruning skips every other slice;
   a header row may arrive after its data rows, and the city's per-permit
   collapse spans files), and
3. those slices are replaced in the permit store by dynamic partition overwrite.

Progress lives in the query's checkpoint, so a restarted query resumes with the
next unprocessed files; because steps 1 and 3 are idempotent, a batch that was
half-done when the query stopped is simply done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean
from ..sources.sheets import year_from_filename

SHEET_SCHEMA = "file string, row_no int, cells array<string>"
PERMIT_SCHEMA = (
    "source string, year int, permit_number string, geocode string, permit_issued_date date, address string, "
    "dwellings int, permit_type string, needs_review boolean"
)
STREAM_COLUMNS = [column.split()[0] for column in PERMIT_SCHEMA.split(", ")]


def _sheet_stream(spark: SparkSession, folder: str, pattern: str, source: str, max_files: int | None) -> DataFrame:
    # The pattern is part of the path, so that it matches tables stored as one file and as folders of part files.
    reader = spark.readStream.schema(SHEET_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}").withColumn("source", F.lit(source))


LANDING_SCHEMA = f"{SHEET_SCHEMA}, source string, year int, batch_id long"


def clean_slices(landing: DataFrame, codes: DataFrame, slices: list[tuple[str, int | None]]) -> DataFrame:
    """Cleaned permits of the given ``(source, year)`` slices from their landed raw rows.

    ``slices`` is the short list of source-years one batch touched (at most two
    offices times the years in the batch), so it is applied as a literal filter
    that prunes the landing table's partitions.
    """
    wanted = F.lit(False)
    for source, year in slices:
        year_match = F.col("year").isNull() if year is None else (F.col("year") == year)
        wanted = wanted | ((F.col("source") == source) & year_match)
    raw = landing.filter(wanted)
    city = clean.clean_city(raw.filter(F.col("source") == "city").select("file", "row_no", "cells"), codes)
    county = clean.clean_county(raw.filter(F.col("source") == "county").select("file", "row_no", "cells"))
    return clean.union_permits(city, county)


def batch_handler(landing_path: str, store_path: str, codes: DataFrame):
    """The ``foreachBatch`` function: land the batch, then rebuild the slices it touched."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed_rows = batch.withColumn("year", year_from_filename(F.col("file"))).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        (
            landed_rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source", "year", "batch_id")
            .parquet(landing_path)
        )
        # One row per source and year in the batch: a handful of values.
        slices = [(r["source"], r["year"]) for r in landed_rows.select("source", "year").distinct().collect()]
        landed = spark.read.schema(LANDING_SCHEMA).parquet(landing_path)
        cleaned = clean_slices(landed, codes, slices)
        (
            cleaned.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source", "year")
            .parquet(store_path)
        )

    return handle


def run_export_stream(
    spark: SparkSession,
    folder: str,
    store_path: str,
    landing_path: str,
    checkpoint: str,
    codes: DataFrame,
    *,
    city_pattern: str = "city_sheet_rows*.parquet",
    county_pattern: str = "county_sheet_rows*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every export file now in ``folder`` and stop (an ``availableNow`` trigger).

    Run it on a schedule, or swap the trigger for ``processingTime`` to keep it
    running; either way the checkpoint makes each file count exactly once.
    """
    rows = _sheet_stream(spark, folder, city_pattern, "city", max_files_per_trigger).unionByName(
        _sheet_stream(spark, folder, county_pattern, "county", max_files_per_trigger)
    )
    query = (
        rows.writeStream.foreachBatch(batch_handler(landing_path, store_path, codes))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_permit_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored permits. The schema is given, as a store that has only seen header rows holds no file to take it from."""
    return spark.read.schema(PERMIT_SCHEMA).parquet(store_path).select(*STREAM_COLUMNS)
