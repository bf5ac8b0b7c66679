"""Helpers that persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from trendloom.session import is_local_mode
from trendloom.sources.folders import Folder, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendloom-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary directory under the shared directory. It is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).make_temporary(
        f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory and return it with its lineage truncated."""
    spark = df.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared directory and read it back. Use this in loops that join their own output.

    A checkpoint preserves the planner's size estimate, and each join multiplies the estimates of its inputs. After a
    dozen iterations the estimate has millions of digits and planning stalls. Reading files resets it to the actual size.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def checkpoint_with_totals(df: DataFrame, *agg_exprs: Column) -> tuple[DataFrame, list]:
    """Checkpoint `df` and also return the values of `agg_exprs`, collected as observed metrics with no extra job."""
    # An `Observation` object would leave the session unserializable in Spark 4.1, which breaks MLlib models.
    observed_df = df.observe("checkpoint_totals", *agg_exprs)
    checkpointed_df = checkpoint(observed_df)
    metrics = (
        observed_df._jdf.queryExecution().observedMetrics().apply("checkpoint_totals")
    )
    return checkpointed_df, [metrics.get(i) for i in range(len(agg_exprs))]
