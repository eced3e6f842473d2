"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest

from supplylake.frames import create_local_dataframe
from supplylake.llm.chat import (
    INSTRUCTION_TEMPLATE,
    RoleMarkup,
    audit_conversations,
    format_conversations,
)

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def run_format_conversations(spark, rows, **options):
    turns_df = create_local_dataframe(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "0 AS block", "0 AS position", "0 AS state"
    )
    return format_conversations(turns_df.repartition(3), **options)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_includes_only_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "Yes."),
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Well?"),
    ]
    segments = [
        segment
        for turn in run_format_conversations(spark, rows).orderBy("position").collect()
        for segment in turn.segments
    ]
    text = "".join(segment.text for segment in segments)
    assert text == "<s><<SYS>>Be brief.<</SYS>>[INST]Well?[/INST][REPLY]Yes.</s>"
    assert [segment.text for segment in segments if segment.loss] == ["Yes."]


def test_role_order_state_carries_across_blocks(spark):
    roles = [
        "user",
        "assistant",
        "assistant",
        "user",
        "system",
        "user",
        None,
        "user",
        "assistant",
    ]
    rows = [(1, turn * 3, role, "") for turn, role in enumerate(roles)] + [
        (2, 0, "assistant", "")
    ]
    turns = (
        run_format_conversations(spark, rows, block_turns=5)
        .orderBy("conv_id", "position")
        .collect()
    )
    assert [turn.position for turn in turns] == [*range(1, 10), 1]
    assert [turn.allowed for turn in turns] == [
        True,
        True,
        False,
        True,
        False,
        True,
        False,
        False,
        True,
        False,
    ]


def test_adversarial_and_malformed_turns_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        *INSTRUCTION_TEMPLATE.controls,
        "\\",
        "<",
        "<<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$0",
        "é😀",
        " ",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", "system", "[/ROLE]", None]),
            "".join(rng.choices(fragments, k=6)),
        )
        for conv_id in (None, *range(40))
        for turn in (None, 0, 1, 1, 7)
    ]
    rows += [
        (50, 0, "user", None),
        (50, 1, "assistant", "long " * 200_000),
        (51, 0, "user", "x"),
        (51, 0, "user", "x"),
    ]
    audits = {
        row.conv_id: row
        for row in audit_conversations(
            run_format_conversations(spark, rows, block_turns=2)
        ).collect()
    }

    assert audits.keys() == {row[0] for row in rows}
    for conv_id, audit in audits.items():
        turns = (row[1:] for row in rows if row[0] == conv_id)
        expected_turns = sorted(
            (-1 if turn is None else turn, role or "", text or "")
            for turn, role, text in turns
        )
        loss_text = "".join(
            text for _, role, text in expected_turns if role == "assistant"
        )
        assert audit.turns_sha256 == sha256(
            "".join(f"{role}\n{text}\n" for _, role, text in expected_turns)
        )
        assert (audit.n_turns, audit.loss_chars, audit.loss_sha256) == (
            len(expected_turns),
            len(loss_text),
            sha256(loss_text),
        )
    assert [
        (audits[conv_id].well_ordered, audits[conv_id].complete) for conv_id in (50, 51)
    ] == [(True, True), (False, False)]


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(run_format_conversations(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks", [("[INST]", "</s>"), ("<a>", "><"), ("#", "</s>"), ("<\\>", "</s>")]
)
def test_rejects_template_vulnerable_to_marker_injection(marks):
    with pytest.raises(ValueError):
        replace(
            INSTRUCTION_TEMPLATE,
            roles={**INSTRUCTION_TEMPLATE.roles, "tool": RoleMarkup(*marks)},
        )
