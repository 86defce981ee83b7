"""Materialize intermediate results so that they survive executor loss."""

from pyspark.sql import DataFrame

from coverlake.runtime import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_stage(df: DataFrame) -> DataFrame:
    """Call ``materialize`` and have Spark delete the shuffle files as soon as ``df`` is written.

    If cleanup were left to garbage collection, shuffle files from all of an operator's steps would
    accumulate on disk. An explicitly configured cleanup setting is respected.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)
