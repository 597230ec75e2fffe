"""Small synthetic corpora for tests."""

import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SYLLABLES = "ba ke li mo nu ra se ti vo zu pan der gil hos".split()
# Column names that could collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "row",
    "added",
    "salt",
    "label",
    "key",
    "count",
    "first",
    "row_key",
    "text_hash",
    "a.b",
)


def generate_text(num_words, seed, syllables=SYLLABLES):
    """Generate ``num_words`` random words with punctuation and line breaks."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice([" "] * 14 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    ).strip()


# Exceeds the batch size, so it is processed on its own.
LONG_TEXT = generate_text(50_000, "long")
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r "),
    (-4, "12 + 34"),
    (-5, "x"),
    (-6, "ÉCOLE İstanbul Straße\xa0ΣΟΦΟΣ 取付けます \U0001f697 e\u0301 \x00 \x1f end"),
    (None, "a text without an id"),
    (None, None),
    (-7, "the very same row, twice"),
    (-7, "the very same row, twice"),
    (-7, "and another text under that id"),
    (-8, LONG_TEXT),
]


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) tuples with at most ``num_partitions`` partitions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(num_partitions)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_survive(table):
    for name in CLASHING_COLUMNS:
        assert set(table[name].to_pylist()) == {name}


def read_sample_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_reference_sql(statement, data_dir):
    """Run a DuckDB statement on the sample pages and documents and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in ("pages", "documents"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def in_fold(doc_id, num_folds, fold):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold
