"""Identify incoming sales that are not yet in the target table."""

from datetime import date

from pyspark.sql import DataFrame

from sales_margin.functions.fingerprints import FILING, with_filing
from sales_margin.operators.cleaning import ARRIVAL_COLUMN, get_first_arrivals, paid
from sales_margin.operators.joins import join_sparse
from sales_margin.schemas import TABLE_SCHEMAS, conform_to_schema
from sales_margin.sources.monthly_table import in_months
from sales_margin.sources.scratch import store_bulk

# A Bloom filter pays off below this ratio of incoming to existing sales in the same months.
SPARSE_SHARE = 0.25


def find_new_sales(batch_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return a raw batch's paid, valid sales not yet in ``target_df``, with ``first_received_on``.

    The target may be far larger than the batch, so only its ``fingerprint`` is read, and only for
    the ``sale_month`` values in the batch. The result also includes these two columns. The anti
    join against duplicates runs only for months that contain both new and duplicate sales.
    """
    sales = get_first_arrivals(
        paid(conform_to_schema(batch_df, TABLE_SCHEMAS["option_sales"]))
    )
    incoming = with_filing(
        store_bulk(sales.withColumnRenamed(ARRIVAL_COLUMN, "first_received_on"))
    )
    incoming_counts = _count_rows_by_month(incoming)
    existing = target_df.filter(in_months(list(incoming_counts))).select(*FILING)
    existing_counts = _count_rows_by_month(existing)
    if not existing_counts:
        return incoming
    candidate_keys = incoming.filter(in_months(list(existing_counts))).select(
        "fingerprint"
    )
    # With the target on the left, a small batch or its Bloom filter can be broadcast, which avoids
    # shuffling the target.
    if sum(incoming_counts[month] for month in existing_counts) < SPARSE_SHARE * sum(
        existing_counts.values()
    ):
        matches = join_sparse(existing, candidate_keys, ["fingerprint"], "left_semi")
    else:
        matches = existing.join(candidate_keys, "fingerprint", "left_semi")
    duplicates = store_bulk(matches.distinct())
    duplicate_counts = _count_rows_by_month(duplicates)
    in_mixed_month = in_months(
        [
            month
            for month, count in duplicate_counts.items()
            if count < incoming_counts[month]
        ]
    )
    unmatched = incoming.filter(in_mixed_month).join(
        duplicates.filter(in_mixed_month), "fingerprint", "left_anti"
    )
    return incoming.filter(~in_months(list(duplicate_counts))).unionByName(unmatched)


def _count_rows_by_month(df: DataFrame) -> dict[date | None, int]:
    return dict(df.groupBy("sale_month").count().collect())
