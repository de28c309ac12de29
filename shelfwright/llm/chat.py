"""Reconstructs conversations from event logs and applies a chat template for training.

Each event has a ``conv_id``, a sequence number ``seq``, the ``turn`` it applies to, a ``kind``, a
``role`` and a ``text``. This module uses only native Spark expressions.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.expressions import extract_substrings

# Start and end tokens per role. Other roles start with their name wrapped in ``_ROLE_DELIMITERS``.
TEMPLATE = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
_BOS_TOKEN = "<s>"
_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]")
_DEFAULT_END_TOKEN = "[/TURN]"
# Regex matching the rest of a control token after its first character.
_CONTROL_TOKEN_SUFFIX = r"/?(?:s>|(?:SYSTEM_PROMPT|INST|ROLE|TURN)\])"
_RESET_EVENTS = ("message", "edit", "regenerate", "delete")
_MIN_SEQ = -(1 << 63)


def resolve_turns(events: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Return the final ``role`` and ``text`` per ``conv_id`` and ``turn``, with its ``part``.

    Events apply in ``seq`` order: a ``message``, ``edit`` or ``regenerate`` resets the turn's text,
    a ``delta`` appends to it, and a ``delete`` removes the turn until its text is reset. The latest
    non-null role is used. The log is partitioned by conversation, and long conversations are split
    into parts of ``turns_per_part`` turns.

    Duplicate events count once. Ties on ``seq`` put resets before deltas, then sort by kind and
    text. A null ``seq`` sorts first. Null texts and roles become empty strings, a null conversation
    or turn forms its own group, and other event kinds and columns are ignored.
    """
    kind, role = F.col("kind"), F.col("role")
    seq = F.coalesce("seq", F.lit(_MIN_SEQ)).alias("seq")
    text = F.coalesce("text", F.lit("")).alias("text")
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    turn_states = (
        events.filter(kind.isin("delta", *_RESET_EVENTS))
        .select("conv_id", part, "turn", seq, kind, role, text)
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn")
        .agg(
            F.max(F.when(role.isNotNull(), F.struct("seq", role)))["role"].alias(
                "role"
            ),
            F.max(F.when(kind != "delta", F.struct("seq", kind, "text"))).alias(
                "restart"
            ),
            F.collect_set(F.when(kind == "delta", F.struct("seq", "text"))).alias(
                "deltas"
            ),
        )
    )
    reset_seq = F.coalesce("restart.seq", F.lit(_MIN_SEQ))
    delta_texts = F.sort_array(
        F.filter("deltas", lambda delta: delta["seq"] >= reset_seq)
    )["text"]
    return turn_states.filter(~F.col("restart.kind").eqNullSafe("delete")).select(
        "conv_id",
        "part",
        "turn",
        F.coalesce(role, F.lit("")).alias("role"),
        F.concat_ws("", "restart.text", delta_texts).alias("text"),
    )


def format_conversations(
    events: DataFrame, turns_per_part: int = 1024, learn_end_mark: bool = False
) -> DataFrame:
    """Resolve the events and render each ``conv_id`` and ``part`` as one ``formatted`` string.

    Concatenating the parts in order gives the full conversation, and the part containing turn 0
    starts with ``<s>``. ``loss_spans`` holds the ``start`` and ``end`` of each assistant text as
    code point offsets within the part, including the end token if ``learn_end_mark`` is set. Empty
    input returns no rows.
    """
    role, text = F.col("role"), escape(F.col("text"))
    start_tokens, end_tokens = (
        F.create_map(
            *(F.lit(s) for name, tokens in TEMPLATE.items() for s in (name, tokens[i]))
        )
        for i in (0, 1)
    )
    header = F.concat(
        F.lit(_ROLE_DELIMITERS[0]), escape(role), F.lit(_ROLE_DELIMITERS[1])
    )
    rendered = F.concat(
        F.coalesce(start_tokens[role], header),
        text,
        F.coalesce(end_tokens[role], F.lit(_DEFAULT_END_TOKEN)),
    )
    loss_length = F.when(
        role == "assistant", F.length(rendered if learn_end_mark else text)
    )
    turn = F.struct("turn", rendered.alias("marked"), loss_length.alias("learned"))
    parts = resolve_turns(events, turns_per_part).groupBy("conv_id", "part")
    parts = parts.agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    prefix = F.when(F.col("part") == 0, _BOS_TOKEN).otherwise("")
    turn_offsets = F.aggregate(
        F.col("turns.marked"),
        F.array(F.length(prefix)),
        lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + F.length(x)),
    )
    spans = F.zip_with(turn_offsets, "turns.learned", _span)
    return parts.select(
        "conv_id",
        "part",
        F.concat_ws("", prefix, "turns.marked").alias("formatted"),
        F.filter(spans, lambda span: span["end"].isNotNull()).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """Insert a backslash after each control token's first character, even if already escaped."""
    return F.regexp_replace(text, rf"([<\[])(?=\\*+{_CONTROL_TOKEN_SUFFIX})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*+{_CONTROL_TOKEN_SUFFIX})", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""
    end_pattern = "|".join(
        re.escape(end) for _, end in [*TEMPLATE.values(), ("", _DEFAULT_END_TOKEN)]
    )
    custom_role_pattern = "(?s)^{}(.*?){}(.*){}".format(
        *map(re.escape, (*_ROLE_DELIMITERS, _DEFAULT_END_TOKEN))
    )

    def parse_turn(turn: Column) -> Column:
        role, text = (
            F.regexp_extract(turn, custom_role_pattern, group) for group in (1, 2)
        )
        for name, (prefix, suffix) in TEMPLATE.items():
            content = F.substring(
                turn, len(prefix) + 1, F.length(turn) - len(prefix + suffix)
            )
            role = F.when(turn.endswith(suffix), name).otherwise(role)
            text = F.when(turn.endswith(suffix), content).otherwise(text)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    turn_pattern = F.lit(f"(?s)(?:^{_BOS_TOKEN})?+(.*?(?:{end_pattern}))")
    return F.transform(F.regexp_extract_all(formatted, turn_pattern, 1), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text of each loss span."""
    return F.transform(
        extract_substrings(formatted, loss_spans["start"], loss_spans["end"]), unescape
    )


def _span(start: Column, length: Column) -> Column:
    return F.struct(start.alias("start"), (start + length).alias("end"))
