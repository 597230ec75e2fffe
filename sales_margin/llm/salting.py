"""A salted lookup join that distributes skewed keys across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_margin.session import shuffle_partitions

_MIN_ROWS_PER_SALT = 100


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join ``df`` to a materialized lookup whose ``copies`` column counts ``df`` rows per key.

    Keys with more than half an average partition's rows are salted by a hash of ``salt_by``, and
    their lookup rows are replicated once per salt. The skewed keys are safe to broadcast: there can
    be at most twice as many as there are shuffle partitions.
    """
    total_rows = lookup_df.agg(F.sum("copies")).first()[0] or 0
    rows_per_salt = max(
        total_rows / (2 * shuffle_partitions(df.sparkSession)), _MIN_ROWS_PER_SALT
    )
    num_salts = F.ceil(F.col("copies") / rows_per_salt)
    skewed_keys_df = lookup_df.filter(num_salts > 1).select(
        join_key, num_salts.alias("salts")
    )
    salted_df = df.join(F.broadcast(skewed_keys_df), join_key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.coalesce("salts", F.lit(1)))
    )
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [join_key, "salt"], "left").drop(
        "salt", "salts"
    )
