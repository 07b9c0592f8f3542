"""Tests for chat message reconstruction and formatting. All conversations are synthetic."""

from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from skysieve.llm import queries
from skysieve.llm.chat import (
    ChatTemplate,
    reconstruct_messages,
    format_conversations,
    turns_to_events,
)
from skysieve.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_conflicting_columns,
    get_physical_plan,
    runs_python,
    table,
    collect_row_counts,
)

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TURNS_SCHEMA = SCHEMAS["conversations"]


def test_applies_deltas_edits_and_regenerations(spark):
    event_log = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", "Wh"),
        (1, "delta", None, "at?"),
        (0, "edit", None, "Hello </s>"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi "),
        (1, "typing", None, "..."),
        (1, "delta", None, "🛰"),
        (2, "message", "user", "oops"),
        (2, "delete", None, None),
    ]
    rows = [(7, turn, 0, seq, *event) for seq, (turn, *event) in enumerate(event_log)]
    events_df = add_conflicting_columns(
        table(spark, rows[::-1] * 2, EVENTS_SCHEMA), "section event formatted offset"
    )
    formatted_df = format_conversations(events_df)
    expected_text = "<s><|user|>\nHello <\\/s></s>\n<|assistant|>\nHi 🛰</s>\n"
    assert (
        not runs_python(formatted_df)
        and get_physical_plan(formatted_df).count("Exchange") == 2
    )
    assert formatted_df.collect() == [
        (7, 2, expected_text, [(expected_text.index("Hi"), 4)])
    ]


def test_reconstruction_matches_sequential_replay_of_random_events(spark):
    rng, rows, state = Random(1), [], {}
    kinds = ["message", "edit", "regenerate", "delete", *["delta"] * 5]
    for seq in range(3_000):
        message_key = rng.randrange(20), rng.randrange(12), rng.randrange(2)
        kind, role, text = rng.choice(kinds), rng.choice(["u", "a", None]), f"{seq} "
        rows.append((*message_key, seq, kind, role, text))
        is_active, previous_role, previous_text = state.get(message_key, (True, "", ""))
        if kind == "delta":
            state[message_key] = is_active, role or previous_role, previous_text + text
        else:
            state[message_key] = kind != "delete", role or previous_role, text
    rng.shuffle(rows)
    expected = Counter(
        (*key, role, text)
        for key, (is_active, role, text) in state.items()
        if is_active
    )
    messages_df = reconstruct_messages(
        table(spark, rows, EVENTS_SCHEMA), section_turns=5
    )
    assert collect_row_counts(messages_df.drop("section", "first_seq")) == expected


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<<", "##", "#>", "$$", ("..",))]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng, fragments = Random(2), [*template.controls, *"\\\n<>|/s#$.é🛰\ufeff"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    messages = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(600)
    ]
    turns_df = table(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        TURNS_SCHEMA,
    )
    text = F.col("formatted")
    mask = F.col("loss_mask")
    formatted_df = format_conversations(
        turns_to_events(turns_df), template, section_turns=7
    )
    formatted_text, parsed_turns, target_texts = formatted_df.select(
        text, template.turns(text), template.masked_texts(text, mask)
    ).first()
    assert parsed_turns == messages and target_texts == [
        text for role, text in messages if role == "assistant"
    ]
    assert (
        formatted_text.count(template.begin) == 1
        and template.reserved[0] not in formatted_text
    )


def test_conversation_digests_handle_edge_case_turns(spark):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    ordered_turns = {
        1: [(n - 3, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        None: [(0, None, "z"), (0, "user", "a"), (0, "user", "b"), (0, "user", "b")],
        2: [(2**63 - 1, "user", "greatest"), (None, "assistant", "last")],
    }
    expected = Counter()
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        target_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected[
            conv_id,
            len(turns),
            digest(transcript),
            len(target_text),
            digest(target_text),
        ] += 1
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in turns[::-1]
    ]
    digests_df = queries.conversation_digests(
        add_conflicting_columns(table(spark, rows, TURNS_SCHEMA), "count seq kind")
    )
    assert collect_row_counts(
        digests_df.drop("formatted_chars")
    ) == expected and not runs_python(digests_df)


def test_handles_empty_log_and_rejects_invalid_template(spark):
    assert queries.conversation_digests(table(spark, [], TURNS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(end_turn="#")
