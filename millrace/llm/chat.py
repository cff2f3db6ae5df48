"""Convert chat event logs to training text using only built-in Spark functions."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    get,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from millrace.llm.rows import let, stage
from millrace.operators.ordered import rank_in_group, scan_ranges
from millrace.operators.skew import find_hot_keys, max_group_rows

START = "start"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

_MAX_SEQ = (1 << 63) - 1

# Conversations with more events than this are hot keys: too large to collect into a single array.
_EVENT_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Template:
    """A chat template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    ``reserved`` lists additional control strings. Roles and texts are escaped by doubling backslashes and inserting
    a backslash after the first character of each control string. Escaped text contains no control strings, and
    removing the escape backslashes restores the original.
    """

    opening: str = "<s>[INST]"
    separator: str = "[/INST]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "<unk>")

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self._controls()):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        markers = self._controls()[:3]
        suffixes = [marker[i:] for marker in markers for i in range(1, len(marker))]
        if len(set(markers)) < 3 or any(
            a.startswith(b) or b.startswith(a) for a in markers for b in suffixes
        ):
            raise ValueError(
                "The three markers must differ and must not overlap, or turns could not be told apart"
            )

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(map(re.escape, self._controls()))
        return regexp_replace(
            coalesce(text, lit("")), rf"(?s)(?=\\|{control_pattern})(.)", r"$1\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of turns, each with its original ``role`` and ``text``."""

        def parse_turn(fields: Column) -> Column:
            role = substr(fields[0], lit(len(self.opening) + 1))
            return struct(
                self.unescape(role).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        raw_turns = F.filter(
            split(rendered, re.escape(self.closing)), lambda turn: turn != ""
        )
        return transform(
            raw_turns,
            lambda turn: let(split(turn, re.escape(self.separator), 2), parse_turn),
        )

    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.separator, self.closing, *self.reserved


def replay_events(events: DataFrame, block_bits: int = 10) -> DataFrame:
    """Replay an event log into its final messages: ``conv_id``, zero-based ``position``, ``role`` and ``text``.

    Each event has ``conv_id``, a per-conversation sequence number ``seq``, ``message_id``, ``kind``, ``role`` and
    ``text``. A ``delta`` appends to the message text. A ``start``, ``edit`` or ``regenerate`` replaces the text,
    and a ``delete`` removes the message until one of those three follows. Each message takes its last non-null role.
    Messages are ordered by their first event.

    Events may arrive out of order, and redelivered events are deduplicated. Ties on ``seq`` are broken
    deterministically, with deltas last, and a null ``seq`` sorts last. A null text or role becomes an empty string,
    and null IDs are treated as regular keys. Events with a null or unknown kind are ignored, as are extra columns.
    An empty log returns no rows.

    A regular conversation is shuffled once, and rendering it needs no further shuffle. A hot conversation must be
    spread across tasks. Merging changes is associative, so its events are pre-aggregated in blocks of
    ``2 ** block_bits`` sequence numbers and the partial results are then merged.
    """
    kind = col("kind")
    seq = coalesce(col("seq").cast("long"), lit(_MAX_SEQ))
    change = _change_struct(
        seq, kind == DELTA, kind == DELETE, col("role"), coalesce("text", lit(""))
    )
    valid_events = events.filter(kind.isin(START, DELTA, EDIT, REGENERATE, DELETE))
    changes = valid_events.select("conv_id", "message_id", change.alias("change"))
    hot_keys = find_hot_keys(
        events,
        ["conv_id"],
        limit=min(_EVENT_BATCH_SIZE, max_group_rows(events.sparkSession)),
    )
    messages = hot_keys.route(
        changes, _replay_in_array, partial(_replay_in_blocks, block_bits=block_bits)
    )
    return messages.select(
        "conv_id",
        col("position").cast("long"),
        coalesce("role", lit("")).alias("role"),
        "text",
    )


def render_conversations(
    messages: DataFrame,
    template: Template = Template(),
    trained_role: str = "assistant",
    part_turns: int = 1024,
) -> DataFrame:
    """Render the output of `replay_events` as ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    Each loss span gives the zero-based ``start`` and the ``length``, in code points, of a ``trained_role`` message's
    text. Conversations longer than ``part_turns`` turns are split into parts, numbered from 0, that concatenate to
    the full text.
    """
    header = concat(
        lit(template.opening), template.escape(col("role")), lit(template.separator)
    )
    is_trained = col("role").eqNullSafe(trained_role)
    turn = struct(
        "position",
        header.alias("head"),
        template.escape(col("text")).alias("body"),
        is_trained.alias("trained"),
    )
    parts = messages.groupBy(
        "conv_id", floor(col("position") / part_turns).alias("part")
    )
    parts = parts.agg(sort_array(collect_list(turn)).alias("turns"))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        length = F.length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return struct(
            (start + length + len(template.closing)).alias("at"), spans.alias("spans")
        )

    initial = struct(
        lit(0).alias("at"),
        array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    text = array_join(
        transform(
            "turns",
            lambda turn: concat(turn["head"], turn["body"], lit(template.closing)),
        ),
        "",
    )
    return parts.select(
        "conv_id",
        "part",
        text.alias("text"),
        aggregate("turns", initial, accumulate_spans)["spans"].alias("loss_spans"),
    )


def digest_conversations(
    rendered: DataFrame, template: Template = Template()
) -> DataFrame:
    """Parse and checksum rendered conversations to verify that the turns and loss mask round-trip.

    Returns ``n_turns``, the SHA-256 of the turns (each serialized as role, newline, text, newline), the code point
    count and SHA-256 of the unescaped text in the loss spans, and ``formatted_chars``. Parts are parsed independently,
    but partial SHA-256 digests cannot be merged, so each conversation must fit in a single task.
    """

    def concat_parts(column: str) -> Column:
        return array_join(sort_array(collect_list(struct("part", column)))[column], "")

    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_texts = transform(
        "loss_spans",
        lambda span: template.unescape(
            substring("text", span["start"] + 1, span["length"])
        ),
    )
    parsed = rendered.withColumn("turns", template.parse(col("text")))
    parsed = parsed.withColumns(
        {"lines": array_join(lines, ""), "loss": array_join(loss_texts, "")}
    )
    return parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sha2(concat_parts("lines"), 256).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        sha2(concat_parts("loss"), 256).alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )


def _change_struct(
    seq: Column, is_append: Column, is_delete: Column, role: Column, text: Column
) -> Column:
    """Build a struct describing the effect of one event, or a sequence of events, on a message."""
    return struct(
        seq.alias("seq"),
        is_append.alias("appends"),
        is_delete.alias("deletes"),
        role.alias("role"),
        text.alias("text"),
    )


def _replay_in_array(changes: DataFrame) -> DataFrame:
    """Replay conversations that fit in a single array. Sorting the array makes each message's changes contiguous."""

    def build_messages(log: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            def is_boundary(i: Column) -> Column:
                neighbor = get(log, i + offset)
                return neighbor.isNull() | ~neighbor["message_id"].eqNullSafe(
                    log[i]["message_id"]
                )

            return F.filter(sequence(lit(0), size(log) - 1), is_boundary)

        def build_message(first: Column, last: Column) -> Column:
            merged = let(
                transform(sequence(first, last), lambda i: log[i]["change"]),
                _merge_changes,
            )
            return struct(
                log[first]["change"]["seq"],
                log[first]["message_id"],
                merged.alias("final"),
            )

        sorted_messages = sort_array(
            zip_with(find_boundaries(-1), find_boundaries(1), build_message)
        )
        return F.filter(sorted_messages["final"], lambda message: ~message["deletes"])

    logs = changes.groupBy("conv_id").agg(
        sort_array(collect_set(struct("message_id", "change"))).alias("log")
    )
    numbered = logs.select(
        "conv_id", posexplode(build_messages(col("log"))).alias("position", "final")
    )
    return numbered.select("conv_id", "position", "final.role", "final.text")


def _replay_in_blocks(changes: DataFrame, block_bits: int) -> DataFrame:
    """Replay conversations of any size using two-phase aggregation. Results match `_replay_in_array`."""
    merged_change = let(sort_array(collect_set("change")), _merge_changes).alias(
        "change"
    )
    blocks = changes.groupBy(
        "conv_id", "message_id", shiftright("change.seq", block_bits)
    ).agg(merged_change)
    messages = (
        blocks.groupBy("conv_id", "message_id")
        .agg(merged_change)
        .select("conv_id", "message_id", "change.*")
    )
    active_messages = stage(messages)[0].filter(~col("deletes"))
    numbered = scan_ranges(
        active_messages, ["conv_id"], ["seq", "message_id"], rank=rank_in_group()
    )
    return numbered.select(
        "conv_id", (col("rank") - 1).alias("position"), "role", "text"
    )


def _merge_changes(changes: Column) -> Column:
    """Merge sorted changes into one by combining the last non-append change with all subsequent appends."""

    def merge_from(start: Column) -> Column:
        text = array_join(F.slice(changes["text"], start + 1, size(changes)), "")
        role = try_element_at(array_compact(changes["role"]), lit(-1))
        return _change_struct(
            changes[0]["seq"],
            changes[start]["appends"],
            changes[start]["deletes"],
            role,
            text,
        )

    return let(
        array_max(
            transform(
                changes, lambda change, i: when(change["appends"], 0).otherwise(i)
            )
        ),
        merge_from,
    )
