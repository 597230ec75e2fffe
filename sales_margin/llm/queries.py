"""Queries that run the corpus operators on the full tables in a data directory, with production settings.

The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark``, each as ``<name>.parquet``.
Queries that train a model reserve a holdout set, flagged ``held_out``, for evaluation.
"""

import logging
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sales_margin.llm.context_mixing import fit_context_model, with_code_length
from sales_margin.llm.decontamination import find_leaks, with_contamination
from sales_margin.llm.language_id import fit_language_filters, with_language
from sales_margin.llm.packing import pack_documents
from sales_margin.llm.quality import fit_quality_model, with_quality
from sales_margin.llm.simhash import find_near_duplicate_groups
from sales_margin.llm.surrogates import replace_entities
from sales_margin.llm.text_statistics import with_statistics
from sales_margin.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from sales_margin.llm.warc_files import read_archives, write_archives
from sales_margin.llm.warc_pages import extract_archived_pages, pages_to_chunks
from sales_margin.llm.word_unigrams import fit_unigrams, compute_unigram_scores
from sales_margin.sources.files import make_temporary_folder
from sales_margin.sources.scratch import get_scratch_root, store
from sales_margin.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "byte_bpe_50k.json"
SURROGATE_KEY_CONF = "spark.sales_margin.surrogates.secret"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

_PUBLIC_FALLBACK_KEY = "public key for trial runs"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the secret from the session config. If unset, warn and use a public fallback key."""
    key = spark.conf.get(SURROGATE_KEY_CONF, None)
    if not key:
        logging.getLogger(__name__).warning(
            "%s is not set: surrogates are guessable", SURROGATE_KEY_CONF
        )
    return (key or _PUBLIC_FALLBACK_KEY).encode()


def build_training_pieces(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents for training, returning each piece with its ``ids`` and ``ids_crc32`` checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(documents_df, tokenizer_file, END_ID, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on an 80% split."""
    documents_df = _with_holdout_flag(
        read_corpus_table(spark, data_dir, "documents"), 5, 0
    )
    filters = fit_language_filters(documents_df.filter(~F.col("held_out")))
    return with_language(
        documents_df.select("doc_id", "held_out", "text"), filters
    ).drop("text")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with duplicate payloads as revisit records, and read them back."""
    chunks = pages_to_chunks(
        read_corpus_table(spark, data_dir, "pages"), datetime.now(timezone.utc)
    )
    temp_dir = make_temporary_folder(spark, get_scratch_root(spark))
    return extract_archived_pages(read_archives(write_archives(chunks, temp_dir)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return build_training_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a model learned from them."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, URL_RULES).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and list the leaked items."""
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    leaks = find_leaks(
        documents_df, read_corpus_table(spark, data_dir, "benchmark"), question="text"
    )
    return with_contamination(documents_df, leaks).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under context mixing and a unigram baseline."""
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    documents_df = _with_holdout_flag(documents_df, 7, 2)
    train_df = documents_df.filter(~F.col("held_out"))
    scored_df = with_code_length(documents_df, fit_context_model(train_df))
    return compute_unigram_scores(scored_df, fit_unigrams(train_df)).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on two thirds of the labels."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    statistics_df = store(with_statistics(documents_df).select("doc_id", "statistics"))
    split_df = _with_holdout_flag(statistics_df, 3, 1)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    model = fit_quality_model(split_df.filter(~F.col("held_out")), labels_df)
    return with_quality(split_df, model).drop("statistics")


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with their positions."""
    documents_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    pseudonymized_df = replace_entities(documents_df, get_surrogate_key(spark))
    return pseudonymized_df.withColumn("n_entities", F.size("entities"))


def _with_holdout_flag(
    documents_df: DataFrame, num_folds: int, holdout_fold: int
) -> DataFrame:
    """Flag documents whose id hashes to ``holdout_fold``. Rows with a null id are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return documents_df.withColumn("held_out", fold.eqNullSafe(holdout_fold))
