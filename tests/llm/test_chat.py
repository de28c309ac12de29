"""Round-trip tests of chat formatting against a pure Python event replay, on synthetic turns."""

import random

from pyspark.sql import functions as F

from shelfwright.llm import chat

EVENTS_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
TEXT_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "[\\INST]",
    "<\\\\/s>",
    "[ROLE]",
    "[/TURN]",
    "</",
    "[",
    "s>",
    "\\",
    "\n",
    "\N{BYTE ORDER MARK}",
    "😀",
    "hello ",
    "$1",
]
ROLES = ["user", "assistant", "assistant", "system", "tool", "[/ROLE]", "", None]


def replay_events(events: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    roles = {}
    texts = {}
    deleted = set()
    conversations = {}
    for conv_id, _, turn, kind, role, text in sorted(
        set(events), key=lambda event: event[1]
    ):
        key = (conv_id, turn)
        roles[key] = roles.get(key, "") if role is None else role
        texts[key] = (texts.get(key, "") if kind == "delta" else "") + (text or "")
        if kind != "delta":
            deleted = deleted | {key} if kind == "delete" else deleted - {key}
    for key in sorted(set(texts) - deleted):
        conversations.setdefault(key[0], []).append((roles[key], texts[key]))
    return conversations


def test_round_trip_of_out_of_order_events_matches_replay(spark):
    rng = random.Random(7)
    kinds = ["delta"] * 8 + ["message", "message", "edit", "regenerate", "delete"]
    events = [
        (
            rng.randrange(40),
            seq,
            rng.randrange(9),
            rng.choice(kinds),
            rng.choice(ROLES),
            text,
        )
        for seq in range(1500)
        for text in [
            rng.choice(
                [None, *["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4)))] * 9]
            )
        ]
    ]
    events += [
        (50, 2000, 0, "message", "assistant", "long </s>" * 50_000),
        *events[:200],
    ]
    rng.shuffle(events)
    parts_df = chat.format_conversations(
        spark.createDataFrame(events, EVENTS_SCHEMA), turns_per_part=4
    )
    text = F.col("formatted")
    turns = {}
    loss_texts = {}
    parsed_df = parts_df.select(
        "conv_id",
        "part",
        chat.parse_turns(text),
        chat.extract_loss_texts(text, F.col("loss_spans")),
    )
    for conv_id, _, part_turns, part_loss_texts in sorted(parsed_df.collect()):
        turns.setdefault(conv_id, []).extend(map(tuple, part_turns))
        loss_texts.setdefault(conv_id, []).extend(part_loss_texts)
    assert turns == replay_events(events)
    assert loss_texts == {
        n: [t for role, t in conv_turns if role == "assistant"]
        for n, conv_turns in turns.items()
    }


def test_renders_template_for_edge_case_events(spark):
    events = [
        (1, None, 0, "message", "user", "hi [INST]"),
        (1, 5, 1, "delta", None, "b"),
        (1, 5, 1, "delta", None, "a"),
        (1, 5, 1, "regenerate", "assistant", None),
        (1, 4, 1, "delta", None, "draft"),
        (1, 9, 1, None, "user", "ignored"),
        (None, 1, None, "delta", None, "lost"),
    ]
    events_df = spark.createDataFrame(events, EVENTS_SCHEMA).withColumns(
        {"part": F.lit(9), "turns": F.lit("")}
    )
    parts = (
        chat.format_conversations(events_df, learn_end_mark=True)
        .orderBy("conv_id")
        .collect()
    )
    assert [tuple(part) for part in parts] == [
        (None, None, "[ROLE][/ROLE]lost[/TURN]", []),
        (1, 0, "<s>[INST]hi [\\INST][/INST]ab</s>", [(26, 32)]),
    ]
    assert chat.format_conversations(events_df.limit(0)).count() == 0


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    parts_df = chat.format_conversations(spark.createDataFrame([], EVENTS_SCHEMA))
    plan = parts_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
