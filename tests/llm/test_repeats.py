"""Tests for exact substring deduplication using window counting and a sparse suffix array."""

import random
from collections import defaultdict
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ownershift.distributed.sizes import HOT_KEY_ROWS
from ownershift.llm import (
    minimisers,
    queries,
    queries_sql,
    spans,
    substrings,
    suffix_array,
)
from ownershift.llm.substrings import remove_repeated_windows
from ownershift.llm.suffix_array import remove_repeated_passages
from ownershift.session import scoped_settings
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import bag, collect_rows, run_sql, read_stored_rows

parametrize_removal_methods = pytest.mark.parametrize(
    "remove", [remove_repeated_windows, remove_repeated_passages]
)


def generate_overlapping_texts(seed, length):
    """Generate texts mixing shared passage slices, random text, periodic runs and a/b sequences."""
    rng = random.Random(seed)
    passages = [generate_text(n, 3 * length).split() for n in range(4)]

    def make_segment():
        start = rng.randrange(length)
        return rng.choice(
            [
                rng.choice(passages)[
                    start : start + rng.randint(length - 2, 2 * length)
                ],
                generate_text(rng.random(), rng.randint(1, 2 * length)).split(),
                passages[0][: rng.randint(1, 3)] * rng.randint(1, length + 2),
                rng.choices("ab", k=2 * length),
            ]
        )

    def make_text():
        words = [word for _ in range(rng.randint(0, 5)) for word in make_segment()]
        return "".join(word + rng.choice([" ", " ", "\n", "\t "]) for word in words)

    texts = {n: make_text() for n in rng.sample(range(-50, 500), 120)}
    return texts | dict.fromkeys(range(500, 540), max(texts.values(), key=len))


def outcome(result_df):
    return {
        row.doc_id: (row.n_repeated, brute_force.words(row.text))
        for row in result_df.collect()
    }


@parametrize_removal_methods
@pytest.mark.parametrize(
    ("length", "keep_first", "hot_rows"),
    [(35, False, 50_000), (12, True, 50_000), (12, True, 3)],
)
def test_removal_matches_brute_force(spark, remove, length, keep_first, hot_rows):
    texts = generate_overlapping_texts(hot_rows, length)
    conf_overrides = {
        HOT_KEY_ROWS: str(hot_rows),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with scoped_settings(spark, conf_overrides):
        deduped_df = remove(
            documents(spark, texts.items()), length, keep_first, minimiser_words=3
        )
        assert outcome(deduped_df) == brute_force.repeats(texts, length, keep_first)


@parametrize_removal_methods
def test_removal_preserves_formatting_and_reports_spans(spark, remove):
    rows = [(1, " keep\n\na b c\td  end\n"), (2, "a  b\nc d"), (3, " b c  e ")]
    deduped_rows = remove(documents(spark, rows), 3, False).orderBy("doc_id").collect()
    assert [row.text for row in deduped_rows] == ["keep\n\nend\n", "", " b c  e "]
    assert [row.removed_spans for row in deduped_rows] == [[(1, 5)], [(0, 4)], []]
    assert [(row.n_words, row.n_removed) for row in deduped_rows] == [
        (6, 4),
        (4, 4),
        (3, 0),
    ]


@parametrize_removal_methods
def test_removal_preserves_edge_case_texts_and_columns(spark, remove):
    deduped_rows = collect_rows(
        remove(create_edge_case_documents(spark), keep_first=False)
    )
    expected = [
        {"id": row[0], "text": "" if row[0] == 8 else row[1]} for row in EDGE_CASE_ROWS
    ]
    assert bag(
        [{"id": row["doc_id"], "text": row["text"]} for row in deduped_rows]
    ) == bag(expected)
    assert sum(row["n_words"] for row in deduped_rows) == sum(
        len(brute_force.words(r[1])) for r in EDGE_CASE_ROWS
    )
    assert all(
        deduped_rows[0][name] == f"own {name}"
        for name in CONFLICTING_COLUMNS
        if name != "n_words"
    )


def test_task_emits_at_most_two_copies_per_text():
    def count_emitted_rows(doc_ids):
        batch = pa.record_batch(
            {
                "doc": doc_ids,
                "variant": doc_ids,
                "text": [generate_text(1, 500)] * len(doc_ids),
            }
        )
        rows = minimisers._SuperKmerEmitter(minimisers._EncodingScheme(35, 5)).rows(
            batch
        )
        return len(rows["packed"].drop_null()), rows["packed"].null_count

    num_super_kmers, _ = count_emitted_rows([0])
    assert num_super_kmers < 500 / 10 and count_emitted_rows(range(100)) == (
        2 * num_super_kmers,
        98,
    )
    assert count_emitted_rows([7] * 100) == (num_super_kmers, 0)


@pytest.mark.parametrize(
    "match", [substrings._count_windows, suffix_array._extend_matches]
)
@settings(deadline=None, max_examples=300, database=None)
@given(
    texts=st.lists(st.none() | st.text("ab  \n", max_size=80), min_size=2, max_size=8),
    window=st.integers(1, 6),
    minimiser_words=st.integers(1, 3),
)
def test_two_tasks_with_small_caches_match_brute_force(
    match, texts, window, minimiser_words
):
    scheme = minimisers._EncodingScheme(window, min(minimiser_words, window))
    doc_ids = range(len(texts))
    docs = pa.record_batch(
        {"doc": doc_ids, "variant": doc_ids, "text": pa.array(texts, pa.string())}
    )
    with patch.object(minimisers, "_MAX_REMEMBERED", 6):
        map_outputs = [
            minimisers._SuperKmerEmitter(scheme).rows(docs.take(list(doc_ids[task::2])))
            for task in (0, 1)
        ]
    sort_keys = [(name, "ascending") for name in ("bucket", "doc", "start")]
    shuffled = (
        pa.Table.from_batches(map_outputs)
        .sort_by(sort_keys)
        .to_batches(max_chunksize=5)
    )
    spans_by_doc = defaultdict(list)
    for batch in minimisers._match_buckets(filter(len, shuffled), scheme, match):
        for span in batch.to_pylist():
            spans_by_doc[span["doc"]].append(span)
    deduped_rows = [
        spans._remove_text_spans(
            (texts[n] or "").encode(), spans_by_doc[n], keep_first=True
        )
        for n in doc_ids
    ]
    actual = [(row["n_repeated"], row["text"].decode().split()) for row in deduped_rows]
    assert dict(enumerate(actual)) == brute_force.repeats(
        dict(enumerate(texts)), window, True
    )


def test_substring_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.SUBSTRING_DEDUP, tables=["documents"])
    assert bag(queries.substring_dedup(spark, sample_dir)) == bag(expected)


def test_suffix_array_query_matches_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(sample_dir, "documents")
    }
    expected = brute_force.repeats(texts, 50, keep_first=True)
    assert outcome(queries.suffix_array_dedup(spark, sample_dir)) == expected


def test_bucket_buffers_two_copies_regardless_of_task_count():
    def make_row(doc_id):
        metadata = {
            "bucket": 7,
            "doc": doc_id,
            "variant": 0,
            "start": 0,
            "length": 9,
            "anchor": 0,
        }
        return metadata | {"packed": b"odd" if doc_id % 2 else b"even"}

    rows = [make_row(doc_id) for doc_id in range(500) for _ in range(3)]
    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=50)
    *flushed_batches, buffered_batch = minimisers._align_batches_to_buckets(
        iter(batches)
    )
    known_duplicates = pa.concat_batches(flushed_batches)
    assert buffered_batch["doc"].to_pylist() == [0, 1, 2, 3] and known_duplicates[
        "packed"
    ].null_count == len(known_duplicates)
    assert set(known_duplicates["doc"].to_pylist()) == set(range(4, 500))


@parametrize_removal_methods
def test_bucket_compaction_does_not_change_results(spark, remove):
    texts = {
        n: f"{generate_text(n, n % 3)} {generate_text(99, 30)} {generate_text(n % 5, 12)}"
        for n in range(40)
    }
    docs = documents(spark, [*texts.items(), (0, texts[0]), (0, texts[0])]).repartition(
        8
    )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        deduped_rows = remove(docs, 10, keep_first=True, minimiser_words=3).collect()
    actual = {row.doc_id: (row.n_repeated, row.text.split()) for row in deduped_rows}
    assert actual == brute_force.repeats(texts, 10, keep_first=True)
