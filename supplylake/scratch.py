"""Scratch storage shared by all executors, so intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from supplylake.files import FileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode may fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/supplylake-{label}-{uuid.uuid4().hex}"
    FileSystem(spark, scratch_dir).make_temporary(scratch_dir)
    return scratch_dir


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. This also gives the planner accurate size statistics."""
    return write_and_reload(df, f"{create_scratch_dir(df.sparkSession, label)}/rows")
