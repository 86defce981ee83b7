"""Default Spark configuration for the jobs. Explicit session settings always take precedence."""

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression dominates short jobs' runtime.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A pipeline generates more classes than the default cache holds, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Parsing a file costs far more than opening it, so balance tasks by bytes, not by file count.
OPEN_COST_BYTES = 256 << 10

JOB_SETTINGS = {
    # Split large join partitions over twice the median size, even if that adds a shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
    # Compressed files expand about tenfold in a task that caches or sorts their rows.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Let AQE coalesce the partitions of small incremental batches even when they are cached.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Library-specific settings: bucket count for new keyed tables, and max input per micro-batch.
BUCKETS_CONF_KEY = "spark.coverlake.buckets"
MAX_BATCH_BYTES_CONF_KEY = "spark.coverlake.maxBatchBytes"
BATCH_BYTES_PER_CORE = 1 << 30

# Spark runs one listing task per subdirectory or file, which is costly with many small files.
_LISTING_PARALLELISM_CONF_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("coverlake")
    if master:
        builder = builder.master(master)
    return with_job_settings(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def with_job_settings(spark: SparkSession) -> SparkSession:
    """Apply any ``JOB_SETTINGS`` not already set on ``spark`` and return the session."""
    listing_conf = {
        _LISTING_PARALLELISM_CONF_KEY: str(spark.sparkContext.defaultParallelism)
    }
    for key, value in (JOB_SETTINGS | listing_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def bucket_count(spark: SparkSession) -> int:
    """Return the number of hash buckets to use for a full write of a keyed table.

    Defaults to the shuffle partition count if explicitly set, otherwise the default parallelism.
    """
    configured = spark.conf.get(BUCKETS_CONF_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions", None
    )
    return int(configured or spark.sparkContext.defaultParallelism)


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch. A single large file may exceed it."""
    default = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(MAX_BATCH_BYTES_CONF_KEY, None) or default)
