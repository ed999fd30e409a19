"""Where jobs read their tables and write their outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
FILE_GROWTH_CONF = "spark.sql.sources.fileCompressionFactor"
#: Rows of the map layers and exports take 8 to 10 times the room of their Parquet files.
FILE_GROWTH = "10.0"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def expect_compressed_files(spark: SparkSession) -> None:
    """Have Spark judge tables by the size of their rows rather than of their files, unless the session says otherwise.

    Else a table whose files are just under the broadcast threshold is sent whole through the driver, at many times that size.
    """
    if spark.conf.get(FILE_GROWTH_CONF, None) is None:
        spark.conf.set(FILE_GROWTH_CONF, FILE_GROWTH)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage that every executor can reach,
    and it is used as is. Only in a local session is a fresh local folder created
    and registered when it is unset; on a cluster that would leave each executor
    writing to its own disk, so there a missing setting is an error.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="parcelwise-")
    spark.conf.set(CHECKPOINT_DIR_CONF, local)
    try:
        spark.sparkContext.setCheckpointDir(local)
    except Exception:
        pass
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the shared folder; writers create the folder."""
    return f"{shared_dir(spark)}/parcelwise/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet at ``path`` and return it read back.

    Used to cut lineage between stages of a long job: a lost executor then
    recomputes from the stored table, not from the raw exports. The schema is
    kept, so a table without rows can be read back too.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the shared checkpoint folder, its lineage cut.

    A reliable checkpoint, not a local one: the stored copy survives the loss of
    the executors that computed it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
