"""Batch and streaming readers for keyed logs stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from leadline.schemas import LOG_SCHEMA
from leadline.sources.files import Location


def read_log(spark: SparkSession, path: str, schema: str = LOG_SCHEMA) -> DataFrame:
    """Read a log from a file or directory tree, adding the arrival time as ``ts_ms``."""
    return with_arrival_ms(
        spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    )


def stream_log(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a log as a stream, processing files in the order they were written."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file stream source rejects a single file's path, but accepts a glob that matches it.
        parent_dir, sep, file_name = path.rpartition("/")
        path = f"{parent_dir}{sep}{{{file_name}}}"
    return with_arrival_ms(reader.parquet(path))


def with_arrival_ms(log_df: DataFrame) -> DataFrame:
    """Add ``ts_ms``, the arrival time in epoch milliseconds that operators use to order records."""
    return log_df.withColumn("ts_ms", unix_millis("ts"))


def last_arrival_ms(log_df: DataFrame) -> int | None:
    """Return the latest arrival time in a bounded log, or None if the log is empty."""
    return log_df.agg(F.max("ts_ms")).first()[0]
