"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.llm.decontamination import find_leaks, with_contamination
from sales_margin.llm.quality import fit_quality_model, with_quality
from sales_margin.llm.queries import (
    read_corpus_table,
    get_surrogate_key,
    build_training_pieces,
)
from sales_margin.llm.simhash import drop_near_duplicates
from sales_margin.llm.surrogates import replace_entities
from sales_margin.llm.text_statistics import with_statistics
from sales_margin.sources.files import list_names, create_marker_file
from sales_margin.sources.scratch import IterationCheckpointer, unique_name


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on labelled documents. Without labels, keep all."""
    features_df = with_statistics(_with_row_struct(docs))
    model = fit_quality_model(features_df, read_corpus_table(spark, sf_dir, "labels"))
    return (
        with_quality(features_df, model).filter(F.col("predicted") == 1).select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark items. Null and empty texts are kept."""
    leaks_df = find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), question="text"
    )
    flagged_df = with_contamination(_with_row_struct(docs), leaks_df)
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars``, if present, for modified texts."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.size("entities") > 0, length).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    pseudonymized_df = replace_entities(
        _with_row_struct(docs), get_surrogate_key(spark)
    )
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token IDs and position."""
    return build_training_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each to shared scratch storage.

    Each checkpoint is deleted once the next is written, so at most two corpus copies are stored.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but keep all checkpoints under ``folder`` and skip completed stages on rerun.

    Each stage attempt writes its own table, committed by a marker file. Nothing is deleted, so the
    directory contains PII until it is expired. Use a new directory for new input.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker_dir = f"{folder}/{name}/_finished"
        attempt = min(list_names(spark, marker_dir), default=None)
        if attempt is None:
            attempt = unique_name("attempt")
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}/{attempt}")
            create_marker_file(spark, f"{marker_dir}/{attempt}")
        docs = spark.read.parquet(f"{folder}/{name}/{attempt}")
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select ID and text, plus a ``row`` struct that protects input columns from overwrites."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
