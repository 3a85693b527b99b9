"""Tests for linking, ordering, validating and serializing tool calls. All chat turns defined here are synthetic."""

from __future__ import annotations

import json
import random
import time
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, parse_json

from flowgravity.llm.call_order import sort_by_dependencies
from flowgravity.llm.chat_formatting import format_conversations, link_tool_calls
from flowgravity.llm.json_schema import matches_schema
from flowgravity.llm.queries import formatted_conversations
from tests.llm.corpus import generate_text, table
from tests.support import rows, read_source_rows

SCHEMA = "conv_id long, turn long, role string, text string"
WEATHER_TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 0]},
        "at": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["hour"]},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_TOOL_SCHEMA, "ping": {}}


def calls(*tool_calls: dict) -> tuple[str, str]:
    return "assistant", json.dumps(
        {"tool_calls": [{"name": "ping"} | call for call in tool_calls]}
    )


def result(call_id: str, content: object = "ok") -> tuple[str, str]:
    return "tool", json.dumps({"tool_call_id": call_id, "content": content})


def to_canonical_json(messages: list[dict]) -> str:
    return json.dumps(
        {"messages": messages},
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )


def conversations(spark, *chats: list[tuple]):
    turns = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    return table(spark, turns, SCHEMA)


def test_validates_values_against_json_schema(spark):
    valid = [{}, {"days": 7.0}, {"days": None}, {"unit": 0}, {"at": [{"hour": 1}]}]
    invalid = [
        {"city": 5},
        {"city": "R"},
        {"city": "rome"},
        {"days": "3"},
        {"days": 1.5},
        {"days": 8},
        {"days": True},
    ]
    invalid += [
        {"unit": "0"},
        {"at": [{}]},
        {"at": {"hour": 1}},
        {"at": [{"hour": 1}] * 3},
        {"other": None},
    ]
    cases = [
        (json.dumps({"city": "Rome"} | value), value in valid)
        for value in valid + invalid
    ]
    cases += [("{}", False), ("[]", False), ("null", False), (None, False)]
    df = table(spark, cases, "text string, expected boolean")
    assert (
        rows(
            df.where(
                matches_schema(parse_json("text"), WEATHER_TOOL_SCHEMA)
                != col("expected")
            ).select("text")
        )
        == []
    )
    with pytest.raises(ValueError, match="oneOf"):
        matches_schema(parse_json("text"), {"oneOf": []})


def test_schema_keywords_apply_only_to_matching_types(spark):
    schema = {"minimum": 3, "maxLength": 1, "minItems": 1, "required": ["a"]}
    valid = [30, 1e300, "1", [None], {"a": None}, True, None]
    invalid = [2.5, "30", [], {}]
    df = table(
        spark,
        [(json.dumps(value), value in valid) for value in valid + invalid],
        "text string, expected boolean",
    )
    assert (
        rows(
            df.where(
                matches_schema(parse_json("text"), schema) != col("expected")
            ).select("text")
        )
        == []
    )


def test_serializes_conversation_as_canonical_json(spark):
    request = {
        "tool_calls": [
            {"name": "ping", "id": "b", "after": ["a"]},
            {
                "name": "weather",
                "id": "a",
                "arguments": '{ "days": 2.0,\n "city": "Z\\u00fcrich" }',
            },
        ],
        "content": "Let me look.",
    }
    chat = [
        ("user", 'Rain "today"?\n'),
        ("assistant", json.dumps(request)),
        result("b"),
        ("assistant", "{No."),
    ]
    chat.append(result("a", {"wind": None, "rain": [0]}))
    expected = [
        {"role": "user", "content": 'Rain "today"?\n'},
        {"role": "assistant", "content": "Let me look."},
        {
            "role": "tool_call",
            "id": "a",
            "name": "weather",
            "arguments": {"city": "Zürich", "days": 2},
        },
        {"role": "tool", "id": "a", "content": {"wind": None, "rain": [0]}},
        {
            "role": "tool_call",
            "id": "b",
            "name": "ping",
            "arguments": {},
            "after": ["a"],
        },
        {"role": "tool", "id": "b", "content": "ok"},
        {"role": "assistant", "content": "{No."},
    ]
    assert rows(format_conversations(conversations(spark, chat), TOOLS)) == [
        (0, 0, 1, 7, 2, "", to_canonical_json(expected))
    ]


def test_flags_each_problem_without_dropping_messages(spark):
    invalid_chats = {
        "unknown_tool": [calls({"id": "a", "name": None}), result("a")],
        "malformed_arguments": [calls({"id": "a", "arguments": "{cut"}), result("a")],
        "invalid_arguments": [calls({"id": "a", "name": "weather"}), result("a")],
        "missing_result": [calls({"id": "a"})],
        "orphan_result": [result("a")],
        "repeated_call_id": [calls({"id": "a"}), result("a"), calls({"id": "a"})],
        "repeated_result": [calls({"id": "a"}), result("a"), result("a")],
        "missing_id": [calls({}), ("tool", "plain")],
        "empty_message,missing_role": [(None, None)],
        "unknown_role": [("narrator", "Once.")],
        "malformed_message": [("assistant", '{"tool_calls": [{"id": "cut')],
        "unmet_dependency": [
            calls({"id": "a", "after": ["b", "c"]}),
            result("a"),
            calls({"id": "b"}),
            result("b"),
        ],
    }
    cyclic_chat = [
        calls({"id": "a", "after": ["b"]}, {"id": "b", "after": ["a"]}),
        result("a"),
        result("b"),
    ]
    actual_df = format_conversations(
        conversations(spark, *invalid_chats.values(), cyclic_chat), TOOLS
    )
    expected = [
        *((problem, len(chat)) for problem, chat in invalid_chats.items()),
        ("unmet_dependency", 4),
    ]
    assert [
        row[1:] for row in rows(actual_df.select("conv_id", "problems", "n_messages"))
    ] == expected


def test_orders_calls_after_their_dependencies(spark):
    rng = random.Random(3)
    deps = {
        str(i): [str(dep) for dep in rng.sample(range(i), min(i, 2))] for i in range(25)
    }
    tool_calls = rng.sample(
        [{"id": call_id, "after": after} for call_id, after in deps.items()], len(deps)
    )
    chat = [result("7"), calls(*tool_calls), *map(result, set(deps) - {"7"})]
    actual = (
        link_tool_calls(conversations(spark, chat), TOOLS).orderBy("position").collect()
    )
    positions = {
        (event["role"], event["id"]): i
        for i, event in enumerate(json.loads(row.json) for row in actual)
    }
    assert [(row.position, row.problems) for row in actual] == [
        (i, []) for i in range(50)
    ]
    assert all(
        positions["tool", call_id] == positions["tool_call", call_id] + 1
        for call_id in deps
    )
    assert all(
        positions["tool", dep] < positions["tool_call", call_id]
        for call_id in deps
        for dep in deps[call_id]
    )


def test_preserves_unknown_fields_and_large_numbers(spark):
    big_int = "1234567890" * 4 + "12"
    arguments = f'{{"x":1e400,"n":{big_int},"s":"1e5 \\" 2e5"}}'
    calls_json = f'{{"id":"a","name":"ping","type":"function","arguments":{arguments}}}'
    calls_json += (
        f',{{"id":"b","name":"ping","after":"a","arguments":{json.dumps(arguments)}}}'
    )
    chat = [
        ("assistant", f'{{"tool_calls":[{calls_json}],"refusal":false}}'),
        result("b"),
    ]
    chat.append(("tool", '{"tool_call_id":"a","output":-2.5E-999,"error":"late"}'))
    expected_args = f'"arguments":{{"n":{big_int},"s":"1e5 \\" 2e5","x":1e400}}'
    assert rows(
        link_tool_calls(conversations(spark, chat), TOOLS).select(
            "position", "json", "problems"
        )
    ) == [
        (0, '{"extra":{"refusal":false},"role":"assistant"}', []),
        (
            1,
            f'{{{expected_args},"extra":{{"type":"function"}},"id":"a","name":"ping","role":"tool_call"}}',
            [],
        ),
        (2, '{"extra":{"error":"late","output":-2.5E-999},"id":"a","role":"tool"}', []),
        (
            3,
            f'{{{expected_args},"extra":{{"after":"a"}},"id":"b","name":"ping","role":"tool_call"}}',
            [],
        ),
        (4, '{"content":"ok","id":"b","role":"tool"}', []),
    ]


def test_duplicate_keys_and_trailing_text_are_flagged_preserved_and_linked(spark):
    request = '{"tool_calls":[{"id":"a","name":"ping","arguments":{"k":1,"k":2}}]}'
    response = '{"tool_call_id":"a","content":"ok"} and more'
    actual_df = link_tool_calls(
        conversations(spark, [("tool", response), ("assistant", request)]), TOOLS
    ).orderBy("position")
    assert [(json.loads(row.json), row.problems) for row in actual_df.collect()] == [
        ({"role": "assistant", "extra": {"raw": request}}, ["malformed_message"]),
        (
            {
                "role": "tool_call",
                "id": "a",
                "name": "ping",
                "arguments": '{"k":1,"k":2}',
            },
            ["malformed_arguments", "malformed_message"],
        ),
        (
            {"role": "tool", "id": "a", "content": "ok", "extra": {"raw": response}},
            ["malformed_message"],
        ),
    ]


def test_sorts_long_dependency_chain_within_time_limit(spark):
    chain = [{"id": str(i), "after": [str(i - 1)] * (i > 0)} for i in range(5_000)]
    tool_calls = [{"id": "last", "after": [call["id"] for call in chain]}, *chain[::-1]]
    calls_df = table(
        spark, [(tool_calls,)], "calls array<struct<id: string, after: array<string>>>"
    )
    start = time.monotonic()
    assert calls_df.select(sort_by_dependencies(col("calls"))["id"]).first()[0] == [
        *map(str, range(5_000)),
        "last",
    ]
    assert time.monotonic() - start < 30


def reference_format_chat(chat: list[tuple[str, str]]) -> tuple[str, str]:
    """Return the expected problems and JSON document for a conversation that only calls ``ping``."""
    events, problems = [], set()
    for role, text in chat:
        if role == "tool":
            response = json.loads(text)
            events.append(
                {
                    "role": role,
                    "id": response["tool_call_id"],
                    "content": response["content"],
                }
            )
        elif role == "user":
            events.append({"role": role, "content": text})
        else:
            tool_calls = json.loads(text)["tool_calls"]
            ids = [call["id"] for call in tool_calls]
            deps = [
                {ids.index(dep_id) for dep_id in call["after"] if dep_id in ids}
                for call in tool_calls
            ]
            queue = [i for i, call_deps in enumerate(deps) if not call_deps]
            for n_sorted, _ in enumerate(queue, start=1):
                queue += [
                    i
                    for i, call_deps in enumerate(deps)
                    if i not in queue and call_deps <= set(queue[:n_sorted])
                ]
            for i in dict.fromkeys([*queue, *range(len(tool_calls))]):
                fields = {key: value for key, value in tool_calls[i].items() if value}
                events.append(fields | {"role": "tool_call", "arguments": {}})

    first_idx, sort_keys = {}, {}
    for i, event in enumerate(events):
        first_idx.setdefault((event["role"], event.get("id")), i)
    for i, event in enumerate(events):
        call_idx, result_idx = (
            first_idx.get((role, event.get("id"))) for role in ("tool_call", "tool")
        )
        if any(
            first_idx.get(("tool_call", dep_id), i) >= i
            for dep_id in event.get("after", ())
        ):
            problems.add("unmet_dependency")
        if event["role"] == "tool_call":
            problems.add(
                "repeated_call_id"
                if call_idx != i
                else "missing_result" if result_idx is None else ""
            )
        elif event["role"] == "tool":
            problems.add(
                "orphan_result"
                if call_idx is None
                else "repeated_result" if result_idx != i else ""
            )
        sort_keys[i] = call_idx + 0.5 if call_idx is not None and result_idx == i else i
    return ",".join(sorted(problems - {""})), to_canonical_json(
        [events[i] for i in sorted(sort_keys, key=sort_keys.get)]
    )


def test_random_conversations_match_reference_with_and_without_fragmentation(spark):
    rng = random.Random(6)

    def generate_message(id_pool: str) -> tuple[str, str]:
        ids = rng.choices(id_pool, k=rng.randint(1, 4))
        tool_calls = [
            {"id": call_id, "after": rng.sample(id_pool, rng.choice([0, 0, 1, 2]))}
            for call_id in ids
        ]
        return rng.choice(
            [("user", generate_text(rng, 3, "cc")), calls(*tool_calls), result(ids[0])]
        )

    chats = [
        [generate_message("abcdefg"[: 2 + i % 6]) for _ in range(rng.randint(1, 8))]
        for i in range(150)
    ]
    messages_df = conversations(spark, *chats)
    expected = [
        (conv_id, *reference_format_chat(chat)) for conv_id, chat in enumerate(chats)
    ]
    assert (
        rows(
            format_conversations(messages_df, TOOLS).select(
                "conv_id", "problems", "chat"
            )
        )
        == expected
    )

    fragments = (
        format_conversations(messages_df, TOOLS, fragment_bytes=150)
        .orderBy("conv_id", "fragment")
        .collect()
    )
    for conv_id, problems, document in expected:
        conv_fragments = [row for row in fragments if row.conv_id == conv_id]
        assert "".join(row.chat for row in conv_fragments) == document
        assert [
            (row.fragment, row.n_fragments, row.problems) for row in conv_fragments
        ] == [(i, len(conv_fragments), problems) for i in range(len(conv_fragments))]
    assert max(row.n_fragments for row in fragments) > 5


def test_long_conversation_is_one_document_and_fragments_keep_calls_with_results(spark):
    chat = [
        message
        for i in range(500)
        for message in (calls({"id": str(i), "after": []}), result(str(i), "x" * i))
    ]
    messages_df = conversations(spark, chat)
    assert rows(format_conversations(messages_df, TOOLS)) == [
        (0, 0, 1, 1_000, 500, *reference_format_chat(chat))
    ]
    fragments = format_conversations(messages_df, TOOLS, fragment_bytes=400).collect()
    assert len(fragments) > 300 and all(
        row.n_messages == 2 * row.n_calls for row in fragments
    )


def test_handles_nulls_duplicates_long_text_and_empty_input(spark):
    long_text = "word " * 300_000
    data = [(1, turn, "user", str(turn)) for turn in range(10)] * 2
    data += [
        (None, None, "user", long_text),
        (None, 5, "user", None),
        (None, 5, "system", "first"),
    ]
    actual = rows(
        format_conversations(table(spark, data, SCHEMA), {}).select(
            "conv_id", "problems", "chat"
        )
    )
    assert [
        (*row[:2], [message["content"] for message in json.loads(row[2])["messages"]])
        for row in actual
    ] == [
        (None, "empty_message,missing_turn,repeated_turn", ["first", "", long_text]),
        (1, "", list("0123456789")),
    ]
    assert rows(format_conversations(table(spark, [], SCHEMA), TOOLS)) == []


def test_formats_each_sample_conversation_as_one_document(spark, sample_dir):
    expected = defaultdict(list)
    for message in sorted(
        read_source_rows(sample_dir, "conversations"),
        key=lambda message: message["turn"],
    ):
        expected[message["conv_id"]].append(
            {"role": message["role"], "content": message["text"]}
        )
    actual_df = formatted_conversations(spark, sample_dir).select("conv_id", "chat")
    assert rows(actual_df) == [
        (conv_id, to_canonical_json(expected[conv_id])) for conv_id in sorted(expected)
    ]


def test_links_tool_calls_across_fragment_boundaries(spark):
    chat = [
        result("c"),
        calls({"id": "b", "after": ["a"]}, {"id": "a"}),
        ("user", "And?"),
        calls({"id": "c"}),
    ]
    chat += [result("b"), result("a"), result("a", "again"), result("lost")]
    messages_df = conversations(spark, chat, [("user", "Hello.")])
    fragmented_rows = rows(
        link_tool_calls(messages_df.union(messages_df), TOOLS, fragment_bytes=100)
    )
    assert fragmented_rows == rows(link_tool_calls(messages_df, TOOLS))
    assert [row[:2] for row in fragmented_rows] == [*((0, i) for i in range(9)), (1, 0)]
    with pytest.raises(ValueError):
        link_tool_calls(messages_df, TOOLS, fragment_bytes=0)


def test_grouped_conversation_is_not_reshuffled(spark, capsys):
    format_conversations(
        conversations(spark, [calls({"id": "a"}), result("a")]), TOOLS
    ).explain()
    plan_above_union = capsys.readouterr().out.partition("Union")[0]
    assert plan_above_union.count("Exchange") == 1
