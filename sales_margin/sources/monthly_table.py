"""Storage for enriched sales, partitioned by UTC month of sale."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.calendar import utc_month
from sales_margin.functions.fingerprints import FILING, fingerprint, with_filing
from sales_margin.schemas import ENRICHED_SALE_SCHEMA, to_ddl
from sales_margin.sources import files
from sales_margin.sources.parquet import compact_writer, read_parquet

log = logging.getLogger(__name__)

_STORED_SCHEMA = {**ENRICHED_SALE_SCHEMA, **FILING}


def collect_sale_months(sales_df: DataFrame) -> list[date | None]:
    """Return the sorted distinct sale months. None represents sales with a null timestamp."""
    months = sales_df.select(utc_month("sold_at")).distinct().collect()
    return sorted((month for (month,) in months), key=lambda month: month or date.min)


def in_months(months: list[date | None]) -> Column:
    """Build a null-safe predicate that checks whether ``sale_month`` is in ``months``."""
    sale_month = F.col("sale_month")
    is_listed = sale_month.isin([month for month in months if month is not None])
    return (
        is_listed | sale_month.isNull()
        if None in months
        else is_listed & sale_month.isNotNull()
    )


@dataclass(frozen=True)
class MonthlyTable:
    """A plain Parquet table partitioned by month, with a separate partition for null timestamps.

    New partitions are fully written to a staging directory before being swapped in. If a swap is
    interrupted, the next job to read or write the table completes it from the staged data.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read all rows, including the ``fingerprint`` and ``sale_month`` columns."""
        self._finish_swaps()
        return self._rows_in(self.path)

    def read_months(self, months: list[date | None]) -> DataFrame:
        """Read the given months, pruning all other partitions."""
        return self.read().filter(in_months(months))

    def replace_months(self, sales_df: DataFrame) -> None:
        """Overwrite the month partitions present in ``sales_df``, leaving the others untouched.

        The input may be derived from this table.
        """
        self._finish_swaps()
        is_initial_load = not self._month_folders(self.path)
        staging_dir = files.ManagedFolder(self.spark, self._swaps)
        output_df = with_filing(sales_df.select(*ENRICHED_SALE_SCHEMA))
        # Fingerprints are over half the data size, so omit them if the staged data will be rewritten.
        writer = compact_writer(
            output_df if is_initial_load else output_df.drop("fingerprint")
        )
        writer.mode("append").partitionBy("sale_month").parquet(staging_dir.path)
        files.create_marker_file(self.spark, f"{staging_dir.path}.begun")
        (self._move_in if is_initial_load else self._swap_in)(staging_dir.path)
        staging_dir.remove()

    @property
    def _swaps(self) -> str:
        return f"{self.path}/_swaps"

    def _finish_swaps(self) -> None:
        names = set(files.list_names(self.spark, self._swaps))
        for name in sorted(names):
            if f"{name}.begun" in names and f"{name}.done" not in names:
                log.warning(
                    "Finishing a swap of months that was cut off in %s", self.path
                )
                self._swap_in(f"{self._swaps}/{name}")

    def _month_folders(self, directory: str) -> list[str]:
        names = files.list_names(self.spark, directory)
        return [name for name in names if name.startswith("sale_month=")]

    def _move_in(self, staging_path: str) -> None:
        """Move staged partitions into an empty table to avoid rewriting the data."""
        for name in self._month_folders(staging_path):
            files.move(self.spark, f"{staging_path}/{name}", f"{self.path}/{name}")
        files.create_marker_file(self.spark, f"{staging_path}.done")

    def _swap_in(self, staging_path: str) -> None:
        staged_df = self._rows_in(staging_path).withColumn("fingerprint", fingerprint())
        writer = (
            compact_writer(staged_df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy("sale_month").parquet(self.path)
        expected_counts = dict(staged_df.groupBy("sale_month").count().collect())
        actual_count = (
            self._rows_in(self.path).filter(in_months(list(expected_counts))).count()
        )
        if actual_count != sum(expected_counts.values()):
            raise RuntimeError(
                f"{self.path} has {actual_count} of the {sum(expected_counts.values())} new rows"
            )
        files.create_marker_file(self.spark, f"{staging_path}.done")

    def _rows_in(self, directory: str) -> DataFrame:
        paths = [directory] if files.exists(self.spark, directory) else []
        return read_parquet(self.spark, *paths, schema=to_ddl(_STORED_SCHEMA))
