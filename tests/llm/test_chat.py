"""Formatted conversations read back as their turns. All turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ownershift.llm.chat import format_conversations, parse_turns
from ownershift.llm.chat_digests import digest_conversations
from ownershift.llm.documents import CORPUS_SCHEMAS
from ownershift.session import scoped_settings
from tests.llm.corpus import with_conflicting_columns
from tests.support import FORCE_SKEW_SETTINGS, get_physical_plan

FRAGMENTS = "<turn> </turn> <text> <next> < \\ next> /turn> \n $1 é😀".split(" ")


def turns(spark, rows):
    return spark.createDataFrame(rows, CORPUS_SCHEMAS["conversations"])


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def render_conversation(messages):
    def escape_tags(text):
        return re.sub(r"<(?=\\*(?:turn|text|next|/turn)>)", r"<\\", text)

    return "".join(
        f"<turn>{escape_tags(role)}<text>{'<next>'.join(escape_tags(turn[-1]) for turn in block)}</turn>\n"
        for role, block in groupby(messages, key=lambda turn: turn[-2])
    )


def test_formatted_conversation_matches_expected_output(spark):
    messages = [
        ("user", "a < b?"),
        ("assistant", "é</turn>"),
        ("assistant", "yes"),
        ("user", ""),
    ]
    rows = [(1, 10 * index, *turn) for index, turn in enumerate(messages)]
    formatted = format_conversations(turns(spark, rows[::-1]))
    row = formatted.withColumn("turns", parse_turns(F.col("text"))).first()
    assert row.text == (
        "<turn>user<text>a < b?</turn>\n"
        "<turn>assistant<text>é<\\/turn><next>yes</turn>\n"
        "<turn>user<text></turn>\n"
    )
    assert [row.text[start:][:length] for start, length in row.loss_spans] == [
        "é<\\/turn>",
        "yes",
    ]
    assert row.turns == messages
    plan = get_physical_plan(formatted)
    assert not re.search("EvalPython|InArrow|InPandas", plan)
    assert get_physical_plan(digest_conversations(formatted)).count("Exchange") == 1


@pytest.mark.parametrize(
    ("per_segment", "settings"), [(1024, {}), (7, FORCE_SKEW_SETTINGS)]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, per_segment, settings):
    rng = random.Random(per_segment)

    def fuzz_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    rows = [
        (
            rng.choice([None, 0, 0, rng.randrange(30)]),
            rng.choice([None, *range(20)]),
            rng.choice(["user", "assistant", "assistant", None, fuzz_text()]),
            rng.choice([None, fuzz_text(), fuzz_text(), fuzz_text()]),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (5, 3, "assistant", "long " * 300_000)]
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_conversation[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )
    expected = {}
    for conv_id, messages in by_conversation.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        loss_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        n_chars = len(render_conversation(sorted(messages)))
        expected[conv_id] = (
            len(messages),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            n_chars,
        )

    with scoped_settings(spark, settings):
        df = with_conflicting_columns(turns(spark, rows))
        formatted = format_conversations(df, turns_per_segment=per_segment)
        assert {
            row[0]: row[1:] for row in digest_conversations(formatted).collect()
        } == expected
        assert (
            formatted.agg(F.max(F.size(parse_turns(F.col("text"))))).first()[0]
            <= per_segment
        )


@pytest.mark.parametrize("per_segment", [1, 3])
def test_same_role_block_continues_across_segments(spark, per_segment):
    roles = ["user", *["assistant"] * 6, "user", "<next>", "<next>", "", ""]
    messages = [(role, "é" * (index % 3)) for index, role in enumerate(roles)]
    df = turns(spark, [(1, index, *turn) for index, turn in enumerate(messages)])
    formatted = format_conversations(df, turns_per_segment=per_segment)
    parsed = formatted.withColumn(
        "turns", parse_turns(F.col("text"), F.col("continued_role"))
    )
    rows = sorted(parsed.collect(), key=lambda row: row.segment)
    assert len(rows) == len(messages) // per_segment
    assert "".join(row.text for row in rows) == render_conversation(messages)
    assert [turn for row in rows for turn in row.turns] == messages
    loss_texts = [
        row.text[start:][:length] for row in rows for start, length in row.loss_spans
    ]
    assert loss_texts == [text for role, text in messages if role == "assistant"]


def test_empty_input_returns_no_conversations(spark):
    assert digest_conversations(format_conversations(turns(spark, []))).collect() == []
