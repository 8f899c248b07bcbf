"""Tests for chat layout normalization and chat templates. All conversations are synthetic."""

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from featuretable.llm.chat_layouts import (
    TurnFieldSpec,
    normalize_turns,
    field_paths,
    collect_turn_blocks,
    collect_turns,
    summarize_layouts,
)
from featuretable.llm.chat_template import ChatTemplate, format_chats, extract_loss_text
from featuretable.llm.queries import chat_round_trip
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

TURNS_SCHEMA = "turns array<struct<role string, text string>>"
SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Yo")]
USER_MESSAGE = {"role": "user", "content": "Hi"}


def make_records_df(spark, records):
    rows = [
        (json.dumps(record) if isinstance(record, dict) else record,)
        for record in records
    ]
    return with_conflicting_columns(
        make_df(spark, "record string", rows), "turns", "layout"
    )


def test_field_paths_ignore_order_values_and_list_lengths():
    record = '{"b": [{"c": 1}, {"c": null, "d": {"e": []}}], "a": 2}'
    assert field_paths(record) == ["a", "b", "b[].c", "b[].d", "b[].d.e"]
    assert field_paths("[" * 100_000) == field_paths("3") == []


def test_normalizes_layouts_to_canonical_turns(spark):
    multipart_message = {
        "role": "assistant",
        "content": [{"type": "text", "text": "Y"}, {"type": "text", "text": "o"}],
    }
    long_text = generate_text("long", 200_000)
    cases = [
        (
            {"messages": [USER_MESSAGE, multipart_message], "prompt": "Hi", "id": 1},
            "messages",
            SAMPLE_TURNS,
        ),
        ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Hi"},
                    {"from": "gpt", "value": "Yo"},
                ]
            },
            "dialogue",
            SAMPLE_TURNS,
        ),
        (
            {"request": {"messages": [USER_MESSAGE]}, "response": {"content": "Yo"}},
            "request_log",
            SAMPLE_TURNS,
        ),
        (
            {"instruction": "Hi", "input": "", "output": "Yo"},
            "instruction",
            SAMPLE_TURNS,
        ),
        (
            {"instruction": "A", "context": "B", "response": 4},
            "instruction_context",
            [("user", "A\n\nB"), ("assistant", "4")],
        ),
        (
            {"system": "Be brief", "prompt": "Hi", "completion": "Yo"},
            "completion",
            [("system", "Be brief"), *SAMPLE_TURNS],
        ),
        (
            {"question": "[1]", "answer": long_text},
            "question",
            [("user", "[1]"), ("assistant", long_text)],
        ),
        ({"ask": "Hi", "reply": {"text": "Yo"}}, None, None),
        ({"reply": {"text": "Yo"}, "ask": "Hi"}, None, None),
        ("{broken", None, None),
        ("", None, None),
        (None, None, None),
    ]
    records_df = make_records_df(spark, [case[0] for case in cases])
    normalized_df = normalize_turns(records_df)
    assert_rows_equal(
        normalized_df.select("layout", "turns", "key"),
        [(*case[1:], "extra") for case in cases],
    )
    unmatched_df = (
        summarize_layouts(normalized_df)
        .filter("unconverted > 0")
        .select("paths", "records")
    )
    assert_rows_equal(unmatched_df, [([], 3), (["ask", "reply", "reply.text"], 2)])
    custom_layout_df = normalize_turns(
        records_df,
        {
            "own": (
                TurnFieldSpec("user", "ask"),
                TurnFieldSpec("assistant", "reply.text"),
            )
        },
    )
    assert_rows_equal(
        custom_layout_df.filter("layout = 'own'").select("turns"),
        [(SAMPLE_TURNS,), (SAMPLE_TURNS,)],
    )


def test_normalizes_record_exceeding_variant_size_limit(spark):
    size = 21_000_000
    record = F.concat(
        F.lit('{"messages": [{"role": "user", "content": "'),
        F.repeat(F.lit("a"), "id"),
        F.lit('"}]}'),
    )
    records_df = spark.range(size, size + 1, 1, 1).select(record.alias("record"))
    normalized_df = normalize_turns(records_df).selectExpr(
        "try_parse_json(record) IS NULL", "turns.role", "len(turns[0].text)"
    )
    assert_rows_equal(normalized_df, [(True, ["user"], size)])


def test_json_string_fallback_matches_variant_parsing(spark):
    multipart_message = {
        "role": "assistant",
        "content": [{"text": "Y"}, {"type": "image"}, {"text": "o"}],
    }
    json_string_message = {"role": None, "content": '[{"text": "😀"}]'}
    cases = [
        (
            {"messages": [USER_MESSAGE, multipart_message, json_string_message]},
            [*SAMPLE_TURNS, ("", json_string_message["content"])],
        ),
        (
            {"messages": [{"role": "user", "content": ["H", {"text": "i"}, None]}]},
            [("user", "Hi")],
        ),
        ({"messages": [USER_MESSAGE, {"from": "gpt", "value": "Yo"}]}, None),
        ({"system": "Be brief", "messages": [USER_MESSAGE, "Yo"]}, None),
        (
            {"system": "", "conversations": [{"from": "human", "value": ""}]},
            [("system", ""), ("user", "")],
        ),
        (
            {"request": {"messages": [USER_MESSAGE]}, "response": {"content": "Yo"}},
            SAMPLE_TURNS,
        ),
        (
            {"instruction": "A", "context": "B", "response": 4},
            [("user", "A\n\nB"), ("assistant", "4")],
        ),
    ]
    # Like oversized records, records with duplicate keys cannot be parsed as VARIANT and use the fallback.
    json_records = [
        prefix + json.dumps(record)[1:]
        for prefix in ("{", '{"id": 1, "id": 2, ')
        for record, _ in cases
    ]
    assert_rows_equal(
        normalize_turns(make_records_df(spark, json_records)).select("turns"),
        [(turns,) for _, turns in cases] * 2,
    )


def test_splits_long_conversations_into_ordered_blocks(spark):
    turns = [("user", f"text {n:03}") for n in range(300)]
    rows = [
        (conv_id, n // 2 if n < 250 else None, *turn)
        for conv_id in (1, None)
        for n, turn in enumerate(turns)
    ]
    turns_df = make_df(
        spark,
        "conv_id long, turn long, role string, text string",
        [(2, 0, "user", "Hi"), *rows[::-1]],
    )
    unsplit_row, *blocks = (
        collect_turn_blocks(turns_df, block_bytes=1000).orderBy("block").collect()
    )
    assert unsplit_row == (2, None, [("user", "Hi")])
    assert max(len(row.turns) for row in blocks) < 20
    for conv_id in (1, None):
        assert [
            turn for row in blocks if row.conv_id == conv_id for turn in row.turns
        ] == turns


@pytest.mark.parametrize("block_bytes", [500, 2**20])
def test_round_trip_is_independent_of_block_size(spark, block_bytes):
    turns = [(("user", "assistant")[n % 2], f"{n} 😀 </turn>\\") for n in range(40)]
    rows = [
        (conv_id, n, *turn) for conv_id in (1, 2, None) for n, turn in enumerate(turns)
    ]
    turns_df = make_df(spark, "conv_id long, turn long, role string, text string", rows)
    messages_sql = "transform(turns, turn -> struct(turn.role, turn.text AS content))"
    is_unknown_layout = (
        "conv_id <=> 2 AND exists(turns, turn -> startswith(turn.text, '17'))"
    )
    record = F.expr(
        f"IF({is_unknown_layout}, to_json(struct(turns)), to_json(struct({messages_sql} AS messages)))"
    )

    def run_round_trip(df):
        return chat_round_trip(
            collect_turn_blocks(df, block_bytes).withColumn("record", record)
        )

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    n_chars = sum(len(f"<turn>{role}<text>{text}</turn>\n") + 2 for role, text in turns)
    expected = (
        40,
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
        n_chars,
    )
    assert_rows_equal(
        run_round_trip(turns_df), [(1, *expected), (None, *expected), (2, *[None] * 5)]
    )
    assert run_round_trip(turns_df.limit(0)).isEmpty()


def test_collects_rows_in_turn_order(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 10, None, None),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, 2, "user", "a"),
    ]
    turns_df = make_df(
        spark,
        "conv_id long, turn long, role string, text string",
        [*rows, (None, 0, "user", "e")],
    )
    expected_turns = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "d"),
    ]
    assert_rows_equal(
        collect_turns(with_conflicting_columns(turns_df, "turns")),
        [(1, expected_turns), (None, [("user", "e")])],
    )


def test_format_chats_returns_text_and_loss_spans(spark):
    chats_df = make_df(
        spark,
        TURNS_SCHEMA,
        [([("user", "😀"), ("assistant", "\\</turn>"), (None, None)],), ([],), (None,)],
    )
    expected_text = "<turn>user<text>😀</turn>\n<turn>assistant<text>\\\\<\\/turn></turn>\n<turn><text></turn>\n"
    formatted_df = format_chats(with_conflicting_columns(chats_df, "formatted")).select(
        "formatted", "loss_spans", extract_loss_text()
    )
    assert_rows_equal(
        formatted_df,
        [(expected_text, [(46, 56)], "\\</turn>"), ("", [], ""), (None, [], "")],
    )
    assert format_chats(normalize_turns(make_records_df(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "[sep]", "<|end|>")]
)
def test_adversarial_text_round_trips_without_marker_injection(spark, template):
    markers = [template.turn_start, template.text_start, template.turn_end]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        "\\",
        "<",
        "[",
        "\n",
        "\r",
        "$1",
        "😀",
        "### Assistant:",
    ]
    rng = random.Random(0)

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(n_turns)
        ]
        for n_turns in [*range(9)] * 30 + [5000]
    ]
    round_trip_df = format_chats(
        make_df(spark, TURNS_SCHEMA, [(chat,) for chat in chats]), template
    ).select(
        "turns",
        template.parse(F.col("formatted")),
        extract_loss_text(template),
        "formatted",
    )
    for turns, parsed, loss_text, formatted in round_trip_df.collect():
        assert parsed == turns
        assert loss_text == "".join(text for role, text in turns if role == "assistant")
        assert [formatted.count(marker) for marker in markers] == [len(turns)] * 3


@pytest.mark.parametrize("turn_start", ["", "#", "### ", "<text>", "<te", "<a\\>"])
def test_rejects_markers_that_cannot_be_escaped(turn_start):
    with pytest.raises(ValueError, match="Markers"):
        ChatTemplate(turn_start)
