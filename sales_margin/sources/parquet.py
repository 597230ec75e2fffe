"""Parquet I/O tuned for files with many narrow rows, which expand 10-20x in memory."""

import uuid
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from sales_margin.session import estimated_bytes, split_bytes

# About a million sales, which a task can aggregate or sort in a few hundred megabytes of memory.
SPLIT_BYTES = 16 << 20


def read_parquet(
    spark: SparkSession,
    *paths: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read Parquet files, limiting each input split to ``SPLIT_BYTES`` or a single row group.

    Spark has no per-scan split size option, but a scan keeps the setting of the session that created
    it. Large tables are therefore opened in a separate session, leaving the caller's config intact.
    """

    def read(session: SparkSession) -> DataFrame:
        return session.read.load(list(paths), "parquet", schema, **options)

    df = read(spark)
    if min(estimated_bytes(df), split_bytes(spark)) <= SPLIT_BYTES:
        return df
    view_name = f"scan_{uuid.uuid4().hex}"
    read(_with_small_splits(spark)).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with zstd compression and row groups sized for ``read_parquet`` splits."""
    return df.write.option("compression", "zstd").option(
        "parquet.block.size", SPLIT_BYTES
    )


def _with_small_splits(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Configs that cannot be set at runtime are application-wide, so both sessions share them.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", SPLIT_BYTES // 32)
    return session
