"""Test event replay against a sequential reference and rendering with a round trip. All turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from millrace.llm.chat import (
    Template,
    digest_conversations,
    replay_events,
    render_conversations,
)
from millrace.operators.skew import GROUP_ROWS_SETTING
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    SMALL_GROUP_SPLIT_CONF,
    assert_rows_equal,
    frame,
    settings,
    watched,
)

EVENTS_SCHEMA = (
    "conv_id long, seq long, message_id long, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id long, position long, role string, text string"


def replay(events):
    conversations = defaultdict(dict)
    for conv_id, _, message_id, kind, role, text in sorted(
        set(events), key=lambda event: event[1] or 10**9
    ):
        if kind in ("start", "delta", "edit", "regenerate", "delete"):
            prev_role, prev_text, deleted = conversations[conv_id].get(
                message_id, ("", "", False)
            )
            if kind != "delta":
                prev_text, deleted = "", kind == "delete"
            conversations[conv_id][message_id] = (
                prev_role if role is None else role,
                prev_text + (text or ""),
                deleted,
            )
    for conv_id, messages in conversations.items():
        active_messages = [
            (role, text) for role, text, deleted in messages.values() if not deleted
        ]
        yield from (
            (conv_id, position, *message)
            for position, message in enumerate(active_messages)
        )


@pytest.mark.parametrize(
    "block_bits, busy_from",
    [(0, "25"), (4, "25"), (20, "25"), (5, "650"), (10, "200000")],
)
def test_out_of_order_log_with_duplicates_matches_sequential_replay(
    spark, block_bits, busy_from
):
    rng = random.Random(block_bits)
    kinds = ["start", "edit", "regenerate", "delete", "typing", None, *["delta"] * 8]
    choices = (
        [None, *range(60)],
        kinds,
        ["user", "assistant", None, None],
        ["a", "🔧 ", "", None],
    )
    events = [
        (rng.choice([1, 1, 2, None]), seq, *map(rng.choice, choices))
        for seq in range(1, 1500)
    ]
    events += [(1, None, 0, "delta", None, "last " * 50_000), *rng.sample(events, 300)]
    rng.shuffle(events)
    with settings(spark, {**SMALL_GROUP_SPLIT_CONF, GROUP_ROWS_SETTING: busy_from}):
        assert_rows_equal(
            replay_events(
                with_conflicting_columns(frame(spark, EVENTS_SCHEMA, events)),
                block_bits,
            ),
            replay(events),
        )


@pytest.mark.parametrize("busy_from", ["1", "200000"])
def test_seq_ties_apply_deltas_last_and_order_messages_by_id(spark, busy_from):
    events = [
        *(
            (1, 5, 2, "delta", None, "b"),
            (1, 5, 2, "start", "assistant", "a"),
            (1, 5, 1, "start", "user", "q"),
        ),
        *(
            (1, 5, None, "start", None, None),
            (2, 1, 1, "start", "user", "gone"),
            (2, 2, 1, "delete", None, None),
        ),
    ]
    with settings(spark, {GROUP_ROWS_SETTING: busy_from}):
        messages_df = replay_events(frame(spark, EVENTS_SCHEMA, events))
        assert_rows_equal(
            messages_df,
            [(1, 0, "", ""), (1, 1, "user", "q"), (1, 2, "assistant", "ab")],
        )


def test_unskewed_conversations_need_one_shuffle_from_log_to_digest(spark, tmp_path):
    events = [
        (seq % 50, seq, seq // 150, "delta", "assistant", "word ") for seq in range(900)
    ]
    with watched(spark, tmp_path / "log") as activity:
        digests_df = digest_conversations(
            render_conversations(replay_events(frame(spark, EVENTS_SCHEMA, events)))
        )
        assert_rows_equal(
            digests_df.select("conv_id", "n_turns", "loss_chars"),
            [(conv_id, 6, 90) for conv_id in range(50)],
        )
    assert len(re.findall(r"\(\d+\) Exchange", activity.plans[-1])) == 1
    assert not re.search("EvalPython|InArrow|InPandas", "".join(activity.plans))


def test_loss_mask_covers_assistant_text_and_excludes_markers(spark):
    messages_df = frame(
        spark, MESSAGES_SCHEMA, [(1, 1, "assistant", "🔧</s>"), (1, 0, "user", "a\\b")]
    )
    text = "<s>[INST]user[/INST]a\\\\b</s><s>[INST]assistant[/INST]🔧<\\/s></s>"
    assert_rows_equal(
        render_conversations(messages_df),
        [(1, 0, text, [{"start": text.index("🔧"), "length": 6}])],
    )


@pytest.mark.parametrize(
    "template", [Template(), Template("<|start|>", "<|say|>", "<|end|>\n", ())]
)
def test_adversarial_turns_round_trip_without_python_udfs(spark, tmp_path, template):
    rng = random.Random(0)
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|end|>\n",
        "<|say|>",
        "<",
        "/s>",
        "\\",
        "\\\\",
        "\n",
        "\r",
        "$1",
        "🔧",
        "x",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        n: [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(n or 9)
        ]
        for n in (None, *range(30))
    }
    messages = [
        (conv_id, position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]

    def compute_expected_digests(turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        return (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    with watched(spark, tmp_path / "log") as activity:
        rendered_df = render_conversations(
            frame(spark, MESSAGES_SCHEMA, messages), template, part_turns=4
        )
        digests_df = digest_conversations(rendered_df, template).drop("formatted_chars")
        assert_rows_equal(
            digests_df,
            [
                (conv_id, *compute_expected_digests(turns))
                for conv_id, turns in conversations.items()
            ],
        )
    assert not re.search("EvalPython|InArrow|InPandas", "".join(activity.plans))


@pytest.mark.parametrize(
    "markers", [("<a>", "\n", "<c>"), ("<a>", "<a>", "<c>"), ("<a>", "<b>", "###")]
)
def test_template_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        Template(*markers)


def test_empty_log_renders_no_rows(spark):
    assert_rows_equal(
        digest_conversations(
            render_conversations(replay_events(frame(spark, EVENTS_SCHEMA, [])))
        ),
        [],
    )
