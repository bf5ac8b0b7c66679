"""Backfill by replaying stored data through a streaming job in waves that simulate incremental arrival.

The job processes each wave and stops, then resumes from its checkpoint for the next one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.sources.folders import Folder
from trendloom.sources.packed import unpack_files
from trendloom.streaming.files import LiveTagCounts
from trendloom.streaming.job import StreamJob, read_parquet_stream

DEFAULT_WAVES = 3


def assign_wave_by_hash(num_waves: int, *columns: str) -> Column:
    """Assign a wave number by hashing `columns`, for rows that have no arrival timestamp."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_waves))


def replay_rows(
    job: StreamJob, df: DataFrame, wave_col: Column, folder: str
) -> DataFrame:
    """Replay `df` through `<folder>/inbox` in `wave_col` order and return the job's output table."""
    staging_dir = Folder(job.spark, folder)
    df.withColumn("wave", wave_col).write.partitionBy("wave").parquet(
        f"{staging_dir.path}/waiting"
    )
    wave_dirs = Folder(job.spark, f"{staging_dir.path}/waiting").subfolders()
    staging_dir.make("inbox")
    for wave_dir in sorted(wave_dirs, key=lambda name: int(name.removeprefix("wave="))):
        staging_dir.move(f"waiting/{wave_dir}", f"inbox/{wave_dir.replace('=', '-')}")
        job.catch_up(
            read_parquet_stream(job.spark, f"{staging_dir.path}/inbox", df.schema)
        )
    return job.read()


def replay_files(
    job: LiveTagCounts, files_df: DataFrame, num_waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Unpack (file_path, file_text) rows into the job's landing directory in waves and return its output table."""
    for wave in range(num_waves):
        unpack_files(
            files_df.filter(assign_wave_by_hash(num_waves, "file_path") == wave),
            job.folder,
        )
        job.catch_up(job.source())
    return job.read()
