"""Tests that SimHash fingerprints are exact and fuzzy hashing misses no near-duplicates."""

import random
from itertools import combinations

import numpy as np
import pytest

from ownershift import InvalidArgument
from ownershift.llm.golay import WORD_BITS, nearby_indices
from ownershift.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import bag, collect_as_dict


def test_words_within_hamming_distance_two_share_golay_index():
    words = np.random.default_rng(0).integers(0, 2**WORD_BITS, 3000)
    indices = nearby_indices(words)
    assert {len(set(row)) for row in indices.tolist()} == {
        1,
        6,
    } and indices.max() < 2**12
    for first_bit, second_bit in combinations(range(WORD_BITS + 1), 2):
        neighbor_indices = nearby_indices(
            (words ^ 1 << first_bit ^ 1 << second_bit) % 2**WORD_BITS
        )
        assert (
            (indices[:, :, None] == neighbor_indices[:, None, :]).any(axis=(1, 2)).all()
        )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(2, 1), (2, 4), (2, 10**6), (1, 2)]
)
def test_near_duplicate_pairs_form_expected_connected_components(
    spark, max_distance, max_bucket
):
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(500):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 3))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    signed_fingerprints = {bits - (bits >> 63 << 64) for bits in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in signed_fingerprints], "bits long"
    )

    components = {bits: {bits} for bits in signed_fingerprints}
    for a, b in find_near_duplicate_pairs(
        fingerprints_df, max_distance, max_bucket
    ).collect():
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = brute_force.find_connected_components(
        {bits: bits for bits in signed_fingerprints}, max_distance
    )
    assert {bits: min(members) for bits, members in components.items()} == expected


def test_groups_near_duplicates_when_hot_keys_are_salted(spark, as_if_huge):
    base_words = generate_text(0, 1500).split()
    texts = {
        n: " ".join([*base_words[: 30 * n], "edit", *base_words[30 * n + 1 :]])
        for n in range(40)
    }
    texts |= {n: generate_text(n % 3 + 1, 40) for n in range(40, 70)} | {
        70: generate_text(1, 40).upper()
    }
    expected = brute_force.find_connected_components(
        {n: brute_force.simhash(text) for n, text in texts.items()}
    )
    assert 4 <= len(set(expected.values())) < 30
    groups_df = group_near_duplicates(documents(spark, texts.items()))
    assert collect_as_dict(groups_df, "doc_id", "component_id") == expected


def test_edge_case_fingerprints_match_brute_force(spark):
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{brute_force.simhash(text):016x}",
            "component_id": doc_id if brute_force.words(text) else 1,
        }
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert bag(group_near_duplicates(create_edge_case_documents(spark))) == bag(
        expected
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs = create_edge_case_documents(spark)
    expected = docs.where("doc_id IS NULL OR doc_id NOT IN (2, 3)").distinct()
    assert bag(drop_near_duplicates(docs)) == bag(expected)


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_deduplication_tie_break_is_independent_of_input_order(
    spark, as_if_huge, sources
):
    docs = documents(
        spark, [(1, generate_text(1, 20), "en", source) for source in sources]
    )
    assert [row.source for row in drop_near_duplicates(docs).collect()] == ["a"]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(InvalidArgument):
        find_near_duplicate_pairs(spark.range(1).toDF("bits"), max_distance=3)
