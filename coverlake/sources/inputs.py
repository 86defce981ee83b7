"""Read input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from coverlake.schemas import INPUT_SCHEMAS
from coverlake.session import OPEN_COST_BYTES, with_job_settings
from coverlake.storage.files import FileSystem, file_stream


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema, falling back to the Parquet schema."""
    reader = with_job_settings(spark).read
    return reader.load(
        f"{input_dir}/{name}.parquet", "parquet", INPUT_SCHEMAS.get(name)
    )


def read_for_parsing(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Like ``read_input``, but repartition if needed for expensive per-row processing.

    Spark plans tasks by bytes, but Parquet splits only at row group boundaries. If a table has
    fewer row groups than tasks across all its files, it is repartitioned to avoid idle tasks.
    """
    df = read_input(spark, input_dir, name)
    return _repartition_if_needed(df, df.inputFiles())


def stream_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` as an append-only stream: existing rows first, then new files."""
    # The streaming file source rejects a single file path, but accepts a glob matching that file.
    glob_pattern = f"{input_dir}/{{{name}}}.parquet"
    df = file_stream(spark).load(glob_pattern, "parquet", INPUT_SCHEMAS[name])
    return _repartition_if_needed(df, read_input(spark, input_dir, name).inputFiles())


def _repartition_if_needed(df: DataFrame, files: list[str]) -> DataFrame:
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if len(files) >= parallelism:
        return df
    file_stats = [FileSystem(spark, file).parquet_layout(file) for file in files]
    total_bytes, num_row_groups = (
        sum(stats[index] for stats in file_stats) for index in (0, 1)
    )
    num_partitions = min(parallelism, total_bytes // OPEN_COST_BYTES)
    return df.repartition(num_partitions) if num_partitions > num_row_groups else df
