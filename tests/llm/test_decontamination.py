"""Tests that the q-gram filter has no false negatives and banded edit distances are exact."""

import random

import pytest

from ownershift.llm import qgrams, queries
from ownershift.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import bag, collect_as_dict, read_stored_rows


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def edited(text, num_edits, rng):
    """Return the text with random character insertions, deletions or substitutions applied."""
    chars = list(text)
    edit_types = rng.choice(["i", "d", "s", "ids"])
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        edit_type = rng.choice(edit_types)
        chars[pos : pos + (edit_type != "i")] = "" if edit_type == "d" else "#"
    return "".join(chars)


@pytest.mark.parametrize(("q", "edit_rate"), [(8, 0.1), (4, 0.2), (3, 0.0)])
def test_search_matches_brute_force(q, edit_rate, monkeypatch):
    monkeypatch.setattr(qgrams, "_CHARS_PER_PASS", 1000)
    monkeypatch.setattr(qgrams, "_MAX_HITS_PER_PASS", 300)
    rng = random.Random(q)
    passages = [
        generate_text(n, 30, "fr")[: rng.randint(40, 120)] for n in range(5)
    ] + ["ab" * 25]
    texts = [
        generate_text(n, rng.randint(0, 9), "fr")
        + edited(rng.choice(passages), rng.randint(0, int(130 * edit_rate) + 1), rng)
        + generate_text(-n, rng.randint(0, 9), "fr")
        for n in range(10, 160)
    ]
    actual = {}
    for arrays in qgrams.PassageIndex(passages, q, edit_rate).search(texts):
        for text_idx, passage_idx, edits in zip(*arrays):
            actual[text_idx, passage_idx] = min(
                edits, actual.get((text_idx, passage_idx), edits)
            )
    expected = {
        (t, p): edits
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
        if (edits := brute_force.substring_edit_distance(passage, text))
        <= edit_rate * len(passage) + 1e-9
    }
    assert actual == expected and 30 < len(expected) < len(texts)


def test_match_does_not_cross_text_boundaries():
    passage = generate_text(1, 20)
    halves = [passage[: len(passage) // 2], passage[len(passage) // 2 :]]
    assert not any(
        len(t) for t, *_ in qgrams.PassageIndex([passage], 8, 0.1).search(halves)
    )


@pytest.mark.parametrize("block_chars", [300, 10**6])
def test_flags_exact_fuzzy_and_partial_matches(spark, block_chars):
    short_text = generate_text(1, 25)
    long_text = generate_text(2, 150)
    items = [
        (1, short_text),
        (1, short_text),
        (2, long_text),
        (3, None),
        (4, "th"),
        (None, generate_text(3, 20)),
    ]
    texts = {
        "exact": f"{generate_text(4, 50)} {short_text} {long_text}",
        "reformatted": short_text.upper().replace(" ", "\n  "),
        "edited": short_text[:20] + "#" + short_text[21:60] + short_text[62:],
        "partial": long_text[100:600],
        "unnamed": generate_text(3, 20),
        "clean": generate_text(5, 500) + short_text[:40],
    }
    docs = documents(spark, enumerate(texts.values()))
    config = ContaminationConfig(block_chars=block_chars)
    flagged = (
        flag_contaminated(docs, benchmark(spark, items), config)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(texts, (row[1:] for row in flagged))) == {
        "exact": (True, [1, 2], 0),
        "reformatted": (True, [1], 0),
        "edited": (True, [1], 3),
        "partial": (True, [2], 0),
        "unnamed": (True, [], 0),
        "clean": (False, [], None),
    }


@pytest.mark.parametrize("block_chars", [300, 10**6])
def test_flags_excerpts_at_every_offset(spark, block_chars):
    items = {
        1: generate_text(1, 25).replace(" ", "-"),
        2: generate_text(2, 110).replace(" ", "-"),
    }
    excerpts = [
        (
            item_id,
            f"{generate_text(offset, 9, 'fr')} {item[offset : offset + length]} {generate_text(-offset, 9, 'es')}",
        )
        for item_id, item in items.items()
        for length in (80, 110, 285)
        for offset in range(len(item) - length + 1)
    ]
    docs = documents(spark, enumerate(text for _, text in excerpts))
    args = (
        docs,
        benchmark(spark, list(items.items())),
        ContaminationConfig(block_chars=block_chars),
    )
    flagged = flag_contaminated(*args).orderBy("doc_id").collect()
    assert [row[1:] for row in flagged] == [
        (True, [item_id], 0) for item_id, _ in excerpts
    ]
    assert drop_contaminated(*args).isEmpty()


@pytest.mark.parametrize(("q", "edit_rate"), [(8, 0.1), (4, 0.2), (3, 0.0)])
def test_subpassage_search_matches_brute_force(q, edit_rate, monkeypatch):
    monkeypatch.setattr(qgrams, "_CHARS_PER_PASS", 1000)
    monkeypatch.setattr(qgrams, "_MAX_HITS_PER_PASS", 300)
    monkeypatch.setattr(qgrams, "_WINDOWS_PER_PASS", 200)
    rng = random.Random(q)
    passages = [
        generate_text(1, 40, "fr")[:120],
        generate_text(2, 40, "fr")[:70],
        "ab" * 25,
    ]
    texts = []
    for n in range(10, 55):
        passage = rng.choice(passages)
        excerpt = passage[rng.randrange(len(passage) - 40) :][: rng.randint(30, 120)]
        edited_excerpt = edited(excerpt, rng.randint(0, int(80 * edit_rate) + 1), rng)
        texts.append(
            generate_text(n, rng.randint(0, 4), "fr")
            + edited_excerpt
            + generate_text(-n, n % 3, "fr")
        )
    expected = {}
    for t, text in enumerate(texts):
        for p, passage in enumerate(passages):
            distances = brute_force.subpassage_edit_distances(passage, text, 40)
            if matches := [
                (n < len(passage), k) for n, k in distances if k <= edit_rate * n + 1e-9
            ]:
                expected[t, p] = (
                    min(matches)[1]
                    if len(passage) <= 80
                    else min(k for _, k in matches)
                )
    search_results = qgrams.PassageIndex(passages, q, edit_rate, (40, 80)).search(texts)
    actual = {
        (t, p): edits for arrays in search_results for t, p, edits in zip(*arrays)
    }
    assert actual == expected and 10 < len(expected) < len(texts)


def test_short_items_are_matched_exactly_and_reported_separately(spark):
    long_text = generate_text(1, 25)
    items = benchmark(
        spark, [(1, "What is 2+2?"), (2, "cat"), (3, " "), (4, long_text), (5, "CAT")]
    )
    expected = {
        "Quiz (WHAT is\n2+2?)": (False, [], None, [1]),
        "somewhat is 2+2? what is 2+3? cats écat": (False, [], None, []),
        f"{long_text} cat, cat.": (True, [4], 0, [2, 5]),
        "cat": (False, [], None, [2, 5]),
    }
    docs = documents(spark, enumerate(expected))
    flagged = (
        flag_contaminated(docs, items, list_short=True).orderBy("doc_id").collect()
    )
    assert dict(zip(expected, (row[1:] for row in flagged))) == expected
    assert {row.doc_id for row in drop_contaminated(docs, items).collect()} == {0, 1, 3}
    assert {
        row.doc_id for row in drop_contaminated(docs, items, drop_short=True).collect()
    } == {1}


def test_edge_case_rows_are_retained_unless_contaminated(spark):
    docs = create_edge_case_documents(spark)
    items = benchmark(
        spark,
        [(1, EDGE_CASE_ROWS[5][1][-150:]), (2, EDGE_CASE_ROWS[-1][1]), (3, "x" * 100)],
    )
    assert bag(drop_contaminated(docs, items)) == bag(
        docs.where("doc_id NOT IN (6, 7)")
    )
    assert drop_contaminated(docs, items.limit(0)).count() == len(EDGE_CASE_ROWS)


def test_query_finds_all_verbatim_items_with_few_extra_matches(spark, sample_dir):
    items = read_stored_rows(sample_dir, "benchmark")
    item_ids_by_doc = collect_as_dict(
        queries.decontamination(spark, sample_dir), "doc_id", "item_ids"
    )
    verbatim_pairs = {
        (doc["doc_id"], item["item_id"])
        for doc in read_stored_rows(sample_dir, "documents")
        for item in items
        if item["text"] in doc["text"]
    }
    flagged_pairs = {
        (doc_id, item_id)
        for doc_id, item_ids in item_ids_by_doc.items()
        for item_id in item_ids
    }
    assert (
        verbatim_pairs
        and verbatim_pairs <= flagged_pairs
        and len(flagged_pairs) <= 1.1 * len(verbatim_pairs)
    )
