"""Tests that word-by-word encoding produces the same token IDs as tokenizing the full text."""

from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from ownershift.llm import tokens
from ownershift.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from tests.llm.corpus import generate_text

EDGE_CASE_FRAGMENTS = [*" \n\t\r.,'!<|aZ7é̸́ \u0085 　 \x1c\x00😀ΣİЖ", "'s", "'re"]
TEXTS = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]), max_size=30
).map("".join)


@cache
def encoder_and_tokenizer(name):
    path = tokens.get_tokenizer_path(name)
    return tokens.Encoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:], end_id=5
    )
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [5]
        for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, max_examples=400, database=None)
@given(texts=st.lists(st.none() | TEXTS | st.text(max_size=20), max_size=5))
def test_encoder_matches_tokenizer_on_arbitrary_text(name, texts):
    assert_same_ids(*encoder_and_tokenizer(name), texts)


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
def test_word_cache_size_is_bounded(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_CACHED_WORDS", 100)
    encoder, tokenizer = encoder_and_tokenizer(name)
    for seed in range(20):
        assert_same_ids(encoder, tokenizer, [generate_text(seed, 50, "fr")])
    assert 50 < len(encoder._known) <= 150 and encoder._spelling


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path(FILE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_same_ids(
        tokens.Encoder(tokenizer.to_str()), tokenizer, ["One, two.\nThree!"]
    )


def test_added_tokens_are_matched_inside_words():
    tokenizer = Tokenizer.from_file(tokens.get_tokenizer_path(FILE_TOKENIZER))
    tokenizer.add_special_tokens(["MASK", "a.b"])
    assert_same_ids(
        tokens.Encoder(tokenizer.to_str()), tokenizer, ["one unMASKed data.base"]
    )
