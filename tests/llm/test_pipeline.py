"""Tests that each pipeline stage applies its changes and every query handles an empty table."""

import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ownershift.llm import queries
from ownershift.sources.scratch import stage
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

BENCHMARK_ITEM = generate_text(7000, 30)
QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
    and "data_dir" in inspect.signature(query).parameters
]


@pytest.fixture
def empty_dir(tmp_path):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, empty_dir):
    languages = list(SYLLABLES)
    passage = generate_text(8000, 60)
    clean_texts = {n: generate_text(n, 90, languages[n % 4]) for n in range(100, 180)}
    dirty_texts = {
        200: "1234 !!",
        201: clean_texts[100].upper(),
        202: f"{generate_text(202, 100)} {passage}",
        203: f"{passage}\n{generate_text(203, 100)}",
        204: f"{generate_text(204, 100)} {BENCHMARK_ITEM}",
    }
    rows = [(n, text, languages[n % 4], "web") for n, text in clean_texts.items()]
    rows += [(n, text, "en", "web") for n, text in dirty_texts.items()]
    docs = with_conflicting_columns(documents(spark, [*rows, *EDGE_CASE_ROWS]))
    expected_dtypes, texts = docs.dtypes, clean_texts | dirty_texts

    changes = {}
    for stage_name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, empty_dir))
        output_rows = collect_rows(docs.where("doc_id >= 100"))
        assert docs.dtypes == expected_dtypes and all(
            row["n_chars"] == len(row["text"]) for row in output_rows
        )
        previous_texts, texts = texts, {
            row["doc_id"]: row["text"] for row in output_rows
        }
        changes[stage_name] = {
            n: texts.get(n) for n in previous_texts if texts.get(n) != previous_texts[n]
        }
    assert changes == {
        "language_id": {200: None},
        "simhash_near_dedup": {201: None},
        "substring_dedup": {
            202: f"{generate_text(202, 100)} ",
            203: generate_text(203, 100),
        },
        "benchmark_decontamination": {204: None},
    }
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, empty_dir)
    assert packed_df.where("piece = 0").count() == docs.count()


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_table_returns_empty_result(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    assert result_df.collect() == [] and "doc_id" in result_df.columns


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_null_and_blank_texts_return_one_row_per_document(spark, empty_dir, query):
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate([None, "", "\n"])
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), f"{empty_dir}/documents.parquet"
    )
    assert sorted(row.doc_id for row in query(spark, empty_dir).collect()) == [0, 1, 2]
