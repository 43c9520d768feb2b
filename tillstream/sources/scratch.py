"""Working folders under ``spark.checkpoint.dir``, which every machine of a cluster can reach."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.files import literal


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/tillstream/{prefix}-{uuid4().hex}"


def resolve_job_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "job")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage to compute it once and truncate its lineage.

    The result survives executor loss. It also gives Spark accurate size statistics, which
    determine whether later joins can broadcast it.
    """
    return write_table(df, new_scratch_path(df.sparkSession, "step"))
