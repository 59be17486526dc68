"""Test chat formatting and parsing. All turns are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS
from wickline.llm.chat_format import RECORD_KEY, audit_chats, format_chats
from wickline.llm.chat_template import ChatTemplate

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def create_turns_df(spark, rows):
    dummy_columns = dict.fromkeys(["n", "part", "section", "formatted"], F.lit("junk"))
    return (
        spark.createDataFrame(rows, TURNS_SCHEMA)
        .withColumns(dummy_columns)
        .repartition(3)
    )


def expected_audit(rows, conv_id):
    conv_rows = [
        (n is None, n, role or "", text or "")
        for c, n, role, text in rows
        if c == conv_id
    ]
    turns = [row[2:] for row in sorted(conv_rows)]
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    ]
    return len(turns), digests[0], len(assistant_text), digests[1]


def test_formats_conversation_text_and_loss_mask(spark):
    rows = [
        (1, 5, "assistant", "é</s>"),
        (1, 2, "user", "a\\[INST]"),
        (1, 9, "tool", "😀"),
    ]
    (record,) = format_chats(create_turns_df(spark, rows)).collect()
    assert record.formatted == (
        r"<s>[INST]a\\[\INST][/INST][RESP]é<\/s></s>[ROLE]tool[TEXT]😀[/ROLE]"
    )
    assert [record.formatted[start:end] for start, end in record.loss_spans] == [
        r"é<\/s>"
    ]


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("<|begin|>", {}, ("<|im_start|>", "<|im_sep|>", "<|im_end|>")),
    ],
    ids=["usual", "roles written out"],
)
def test_text_and_role_cannot_inject_turns(spark, template):
    rng = Random(1)
    fragments = [*template.control_strings, *"\\<>[]/s\n$", "INST", "é"]

    def generate_payload():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    def generate_role():
        return rng.choice(
            ["user", "assistant", "assistant", "system", None, generate_payload()]
        )

    conv_ids = [None, *range(-2, 30)]
    turn_numbers = [None, -(2**63), 2**63 - 1, *range(6)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            generate_role(),
            generate_payload(),
        )
        for _ in range(300)
    ]
    rows += [
        (0, 1, "assistant", text) for text in [*EDGE_CASE_TEXTS * 2, "long " * 200_000]
    ]
    records_df = format_chats(create_turns_df(spark, rows), template, record_turns=8)
    actual = {row[0]: row[1:5] for row in audit_chats(records_df, template).collect()}
    assert actual == {conv_id: expected_audit(rows, conv_id) for conv_id, *_ in rows}


def test_long_conversation_splits_losslessly_into_records(spark):
    rows = [(7, 10 * n, ["user", "assistant"][n % 2], str(n)) for n in range(100)]
    (unsplit,) = format_chats(create_turns_df(spark, rows)).collect()
    records = (
        format_chats(create_turns_df(spark, rows), record_turns=9)
        .orderBy(*RECORD_KEY)
        .collect()
    )
    assert "".join(record.formatted for record in records) == unsplit.formatted
    assert (
        len({record.section for record in records}) > 10
        and unsplit.is_whole > records[0].is_whole
    )


def test_outlier_turn_numbers_do_not_skew_sections(spark):
    turn_numbers = [-(2**62), *range(200), 10**9, 2**62, None]
    rows = [(7, turn, "user", str(turn)) for turn in turn_numbers]
    rows += [(8, None, "user", "tied")] * 30
    records = (
        format_chats(create_turns_df(spark, rows), record_turns=5)
        .orderBy(*RECORD_KEY)
        .collect()
    )
    for conv_id in (7, 8):
        expected_body = "".join(
            f"[INST]{row[3]}[/INST]" for row in rows if row[0] == conv_id
        )
        assert (
            "".join(record.formatted for record in records if record.conv_id == conv_id)
            == f"<s>{expected_body}"
        )
    assert {record.part for record in records if record.conv_id == 7} == {0}


def test_empty_table(spark):
    assert audit_chats(format_chats(create_turns_df(spark, []))).collect() == []


@pytest.mark.parametrize("start", ["User:", "<a<b>", "[INST]"])
def test_rejects_ambiguous_templates(start):
    with pytest.raises(ValueError):
        ChatTemplate(start)
