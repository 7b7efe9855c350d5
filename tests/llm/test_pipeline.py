"""Tests for each corpus pipeline stage using injected cases. The injected credential is fake."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from roomtone.sources.scratch import write_and_read
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS, sample_table
from tests.support import make_df, rows

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def corpus(spark, data):
    full_rows = [(*row, None, len(row[1]) if row[1] else None) for row in data]
    return make_df(spark, full_rows, CORPUS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def test_each_stage_affects_only_its_injected_document(spark, data_dir, tmp_path):
    sample = sample_table(data_dir, "documents", "doc_id", "text", "lang")
    # Reversing the word order preserves the language but avoids matching any benchmark item.
    reversed_texts = {
        " ".join(text.split()[::-1]): lang
        for _, text, lang in sample
        if "=" not in text
    }
    by_length_bucket = {
        len(text) // 150: (text, lang) for text, lang in reversed_texts.items()
    }
    clean_rows = [
        (bucket, *row) for bucket, row in by_length_bucket.items() if 3 <= bucket <= 40
    ]
    (_, base_text, lang), (benchmark_text,) = (
        clean_rows[0],
        sample_table(data_dir, "benchmark", "text")[0],
    )
    injected_rows = [
        (100, "1234 5678", lang),
        (101, base_text.replace(" ", "\n"), None),
        (102, f"{base_text[:200]} {benchmark_text}", lang),
        (103, f'{base_text[:300]} token = "made-up-value"', lang),
    ]
    docs_df = corpus(spark, [*clean_rows, *injected_rows])
    expected = {doc_id: text for doc_id, text, _ in [*clean_rows, *injected_rows]}

    for injected_id, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=100):
        result_df = write_and_read(
            stage(spark, docs_df, data_dir), f"{tmp_path}/{name}"
        )
        text = expected.pop(injected_id)
        if name == "secret_scan":
            expected[injected_id] = text.replace("made-up-value", "[SECRET]")
        assert result_df.dtypes == docs_df.dtypes
        assert sorted(rows(result_df, "doc_id", "text")) == sorted(expected.items())
        docs_df = result_df
    assert all(
        len(text) == n_chars for text, n_chars in rows(docs_df, "text", "n_chars")
    )
    packed = rows(corpus_pipeline.pack(spark, docs_df, data_dir), "doc_id")
    assert {doc_id for (doc_id,) in packed} == set(expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    edge_cases_df = corpus(
        spark,
        [(*row, "en" if i % 2 else None) for i, row in enumerate(EDGE_CASE_DOCUMENTS)],
    )
    result_df = stage(spark, edge_cases_df, data_dir)
    if name == "packing":
        result_df = result_df.filter("start = 0")
    expected_dropped = {"language_id": 4, "simhash_near_dedup": 4}.get(name, 0)
    assert len(rows(result_df)) == len(EDGE_CASE_DOCUMENTS) - expected_dropped
    assert rows(stage(spark, corpus(spark, []), data_dir)) == []


def test_full_pipeline_packs_most_documents_without_duplicates(spark, data_dir):
    texts = dict(sample_table(data_dir, "documents", "doc_id", "text"))
    packed = rows(corpus_pipeline.run(spark, data_dir).filter("start = 0"), "doc_id")
    assert (
        0.8 * len(texts) < len(packed) == len({texts[doc_id] for (doc_id,) in packed})
    )
