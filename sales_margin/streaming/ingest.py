"""Streaming ingestion of raw sales CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.functions.amounts import sum_if
from sales_margin.operators import deliveries
from sales_margin.schemas import SALE_SCHEMA
from sales_margin.sources.batch_tables import BatchTable
from sales_margin.sources.scratch import new_scratch_path
from sales_margin.sources.tables import read_table
from sales_margin.streaming.job import StreamJob

_LINE_SCHEMA = {"line_id": "bigint", "file_id": "bigint"}


class LineIngestJob(StreamJob):
    """Parses each line using its file's header and routes it to typed ``records`` or ``quarantine``.

    Each table tracks its committed batches, so a failure between the two writes causes no duplicates.
    """

    source_table = "source_lines"
    arrival_column = "line_id"

    def __init__(self, files: DataFrame, inbox: str, root: str, **options: int):
        super().__init__(files.sparkSession, inbox, root, **options)
        self.files = deliveries.files_of(files, deliveries.SALES)
        self.records = BatchTable(
            self.spark, f"{root}/records", {**_LINE_SCHEMA, **SALE_SCHEMA}
        )
        self.quarantine = BatchTable(
            self.spark,
            f"{root}/quarantine",
            {**_LINE_SCHEMA, "reason": "string", "line_text": "string"},
        )

    @property
    def table(self) -> BatchTable:
        return self.quarantine

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = deliveries.judge_lines(self.files, batch_df)
        self.records.append(
            batch_id, deliveries.accepted_records(validated_df, deliveries.SALES)
        )
        self.quarantine.append(batch_id, deliveries.rejected_lines(validated_df))

    def result(self) -> DataFrame:
        """Return accepted and quarantined line counts and the sum of positive prices per file."""
        accepted_df = self.records.read().select("file_id", "sales_price")
        rejected_df = self.quarantine.read().select("file_id", "reason")
        price = F.col("sales_price")
        return (
            accepted_df.unionByName(rejected_df, allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                F.count_if(F.col("reason").isNull()).alias("accepted_count"),
                F.count("reason").alias("quarantined_count"),
                sum_if(price > 0, price).alias("positive_revenue"),
            )
        )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw lines into the records and quarantine tables and return counts per sales file."""
    root = new_scratch_path(spark, "stream")
    job = LineIngestJob(
        read_table(spark, data_dir, "source_files"), f"{root}/inbox", root
    )
    return job.backfill(read_table(spark, data_dir, "source_lines"))
