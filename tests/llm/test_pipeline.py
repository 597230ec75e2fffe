"""End-to-end tests of the five pipeline stages on a synthetic corpus with injected cases."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sales_margin.sources.files import exists
from tests.helpers import to_sorted_tuples
from tests.llm import corpora
from tests.llm.test_packing import validate_sequence_lengths, reference_token_ids

BENCHMARK_ITEM = corpora.generate_text(40, "item")
CLEAN_TEXTS = {n: corpora.generate_text(200 + 40 * n, n) for n in range(60)}
LOW_QUALITY_TEXTS = {
    100 + n: "!! ".join(corpora.generate_text(100 + 80 * n, -n).upper().split())
    for n in range(30)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[5],
    201: f"{CLEAN_TEXTS[59]} ba",
    202: f"{corpora.generate_text(400, 'a')} {BENCHMARK_ITEM} {corpora.generate_text(400, 'b')}",
    203: f"{corpora.generate_text(400, 'c')} jo@made-up.test {corpora.generate_text(400, 'd')}",
}


def write_folder(folder, texts, labels, benchmark_items):
    tables = {
        "documents": ("doc_id", "text", pa.string(), texts),
        "labels": ("doc_id", "quality", pa.int32(), labels),
        "benchmark": ("item_id", "text", pa.string(), benchmark_items),
    }
    for name, (key_col, value_col, value_type, rows) in tables.items():
        columns = {
            key_col: pa.array(rows, pa.int64()),
            value_col: pa.array(rows.values(), value_type),
        }
        if name == "documents":
            columns["n_chars"] = pa.array(map(len, rows.values()), pa.int64())
        pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    labels = {
        doc_id: int(doc_id in CLEAN_TEXTS)
        for doc_id in CLEAN_TEXTS | LOW_QUALITY_TEXTS
        if doc_id % 4 != 2
    }
    return write_folder(
        tmp_path_factory.mktemp("corpus"),
        CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS,
        labels,
        {1: BENCHMARK_ITEM},
    )


def test_each_stage_processes_previous_stage_output(spark, data_dir, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == ["doc_id", "text", "n_chars"] and docs.inputFiles()
            rows = to_sorted_tuples(docs)
            assert all(len(text) == n_chars for _, text, n_chars in rows)
            stage_inputs.append({doc_id: text for doc_id, text, _ in rows})
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    segments = corpus_pipeline.run(spark, data_dir).toArrow()

    _, quality_filtered, deduplicated, decontaminated, redacted = stage_inputs
    assert quality_filtered == CLEAN_TEXTS | INJECTED_TEXTS
    assert deduplicated.keys() == {*CLEAN_TEXTS, 202, 203}
    assert decontaminated == CLEAN_TEXTS | {203: INJECTED_TEXTS[203]}
    assert (
        redacted == CLEAN_TEXTS | {203: redacted[203]}
        and "made-up" not in redacted[203]
    )
    tokens_by_doc = defaultdict(list)
    for doc_id, _, ids in to_sorted_tuples(segments, "doc_id", "start", "ids"):
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(text), 1] for doc_id, text in redacted.items()
    }
    assert max(validate_sequence_lengths(segments)) == 2048


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_retained_edge_case_rows(spark, data_dir, name):
    internal_columns = (
        "score",
        "predicted",
        "statistics",
        "contaminated",
        "overlap",
        "entities",
    )
    input_df = corpora.with_clashing_columns(
        corpora.documents(spark, corpora.EDGE_CASE_ROWS)
    )
    input_df = input_df.withColumns(
        {
            "n_chars": F.lit(None).cast("int"),
            **dict.fromkeys(internal_columns, F.lit("x")),
        }
    )
    output_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, data_dir)
    assert output_df.dtypes == input_df.dtypes
    output_rows = to_sorted_tuples(output_df)
    input_rows = to_sorted_tuples(input_df)
    assert set(output_rows) <= set(input_rows)
    assert len(input_rows) - len(output_rows) == (4 if name == "near_duplicates" else 0)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_folder(tmp_path, {}, {}, {})).collect() == []
    )


def test_intermediate_output_is_deleted_after_next_stage_writes(
    spark, data_dir, monkeypatch
):
    input_paths = []

    def keep_all(spark, docs, sf_dir):
        input_paths.append(docs.inputFiles()[0])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("keep_all", keep_all)] * 3)
    assert corpus_pipeline.run(spark, data_dir).count() == len(
        CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS
    )
    assert [exists(spark, path) for path in input_paths] == [True, False, False]


def test_resume_from_checkpoint_reruns_only_failed_stage(
    spark, data_dir, folder, monkeypatch
):
    calls = []

    def drop_low_quality(spark, docs, sf_dir):
        calls.append("drop_junk")
        return docs.filter(~F.col("doc_id").isin(*LOW_QUALITY_TEXTS))

    def fail_once(spark, docs, sf_dir):
        calls.append("break_once")
        return docs if len(calls) > 2 else docs.filter(F.raise_error("text").isNull())

    stages = [("drop_junk", drop_low_quality), ("break_once", fail_once)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, folder)
    for _ in range(2):
        output_df = corpus_pipeline.run_with_checkpoints(spark, data_dir, folder)
        assert (
            dict(to_sorted_tuples(output_df, "doc_id", "text"))
            == CLEAN_TEXTS | INJECTED_TEXTS
        )
    assert calls == ["drop_junk", "break_once", "break_once"]
