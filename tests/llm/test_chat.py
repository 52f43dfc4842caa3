"""Chat formatting tests. Conversations are synthetic, and many deliberately mimic the template."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pressbox.llm import chat
from pressbox.llm.chat import ChatTemplate
from tests.llm import corpus

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATES = [ChatTemplate(), ChatTemplate("### ", ":\n", "[END]", reserved=("|]^",))]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def adversarial_rows(template):
    fragments = [
        *template.controls,
        *"\\<>/#$\n tsé😀",
        "<\\turn>",
        "<\\/",
        "\\\\",
        "##",
        "$1",
    ]
    rng = random.Random(3)

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def random_role():
        return rng.choice(["user", "assistant", "assistant", None, random_text()])

    rows = [
        (n % 90, rng.choice([None, *range(9)]), random_role(), random_text())
        for n in range(900)
    ]
    edge_cases = [
        (None, 0, "assistant", None),
        (-1, 0, "assistant", corpus.generate_prose(30_000, 1) + "\\"),
    ]
    return (
        rows
        + rows[:40]
        + edge_cases
        + [(-2, n, "assistant", f"é{n}") for n in range(3000)]
    )


@pytest.mark.parametrize("template", TEMPLATES)
def test_formatted_conversations_round_trip(spark, template):
    rows = adversarial_rows(template)
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    formatted_df = chat.format_conversations(
        corpus.make_dataframe(spark, rows, SCHEMA), template
    )
    actual = chat.compute_round_trip_digests(formatted_df, template).collect()
    assert len(actual) == len(turns_by_conv)
    for row in actual:
        turns = [turn[2:] for turn in sorted(turns_by_conv[row.conv_id])]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert row[1:5] == (
            len(turns),
            sha256_hex(full_text),
            len(loss_text),
            sha256_hex(loss_text),
        )


def test_content_is_minimally_escaped(spark):
    texts = ["C:\\dir é", "a</turn>b", "<\\turn> \\\\"]
    df = corpus.make_dataframe(
        spark, [(1, n, "assistant", text) for n, text in enumerate(texts)], SCHEMA
    )
    expected_bodies = ["C:\\dir é", "a<\\/turn>b", "<\\\\turn> \\\\\\\\"]
    turns = sorted(chat.format_turns(df).select("escaping", "body").collect())
    assert turns == list(
        zip(
            [chat.VERBATIM, chat.CONTROLS, chat.EVERYTHING],
            expected_bodies,
            strict=True,
        )
    )

    [result] = chat.format_conversations(df).collect()
    assert result.formatted == "".join(
        f"<turn>assistant<says>{body}</turn>\n" for body in expected_bodies
    )
    assert [
        result.formatted[span.start :][: span.length] for span in result.loss_spans
    ] == expected_bodies


def test_parse_returns_null_for_malformed_input(spark):
    valid = "<turn>user<says>hi</turn>\n"
    malformed = [
        "",
        "x" + valid,
        valid + "x",
        valid[:-1],
        valid.replace("hi", "<turn>"),
        "<turn>" * 3,
    ]
    df = spark.createDataFrame([(text,) for text in malformed], "text string")
    assert df.select(ChatTemplate().parse(F.col("text"))).collect() == [(None,)] * len(
        malformed
    )


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="contain"):
        ChatTemplate(opening="<t>", closing="<<t>>")


def test_empty_input_returns_no_rows_with_one_shuffle_and_no_python_udfs(spark):
    digests_df = chat.compute_round_trip_digests(
        chat.format_conversations(corpus.make_dataframe(spark, [], SCHEMA))
    )
    plan = corpus.get_executed_plan(digests_df)
    assert digests_df.collect() == []
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
