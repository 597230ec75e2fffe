"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sales_margin.sources import files
from sales_margin.sources.parquet import compact_writer, read_parquet


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sales-margin-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root without creating the directory."""
    return f"{get_scratch_root(spark)}/sales_margin/{unique_name(prefix)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a large DataFrame so that it can be reused without recomputation."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize a lookup or other reused DataFrame as a temporary Parquet table for this run.

    Unlike a checkpoint, a table gives the planner accurate size statistics. Small tables are then
    broadcast without first shuffling the other side of the join, and large ones are not broadcast.
    """
    return IterationCheckpointer().store(rows)


def store_bulk(rows: DataFrame) -> DataFrame:
    """Like ``store``, but with higher compression and smaller splits for fact-table-sized data."""
    table_dir = _create_table_folder(rows.sparkSession)
    compact_writer(rows).mode("append").parquet(table_dir.path)
    return read_parquet(rows.sparkSession, table_dir.path, schema=rows.schema)


class IterationCheckpointer:
    """Materializes each iteration's result, then deletes the previous iteration's table."""

    def __init__(self):
        self._latest: files.ManagedFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        table_dir = _create_table_folder(spark)
        rows.write.mode("append").parquet(table_dir.path)
        if self._latest:
            self._latest.remove()
        self._latest = table_dir
        return spark.read.schema(rows.schema).parquet(table_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        # Populate the cache eagerly so that the planner has accurate size statistics.
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def _create_table_folder(spark: SparkSession) -> files.ManagedFolder:
    return files.ManagedFolder(
        spark, f"{get_scratch_root(spark)}/sales_margin", until_exit=True
    )
