"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

# None of these settings affect query results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting sales when lookup partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Nearly every sale is distinct, so the small first-level aggregation map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with recommended defaults, which cluster config and ``settings`` override."""
    builder = SparkSession.builder.appName(app_name)
    cluster_conf = SparkConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not cluster_conf.contains(key):
            builder = builder.config(key, value)
    return builder.config(map=dict(settings or {})).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input split size in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (file size for a scan) without running the query."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(df: DataFrame) -> int:
    """Return the source size of a batch DataFrame with a single file-based source, otherwise 0."""
    if df.isStreaming:
        return 0
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    if sources.size() != 1 or not df.inputFiles():
        return 0
    return int(str(sources.head().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark would broadcast ``df`` without first shuffling the other join side."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, for cases where Spark has no per-call option."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
