"""Tests for linking tool calls to their results. All chats, tools and results are synthetic."""

import json
import random
import re
from collections import Counter, defaultdict

import pytest

from mortgage_risk.llm.json_schema import schema_violations
from mortgage_risk.llm.tool_calls import format_conversations
from tests.llm.corpus import table, add_conflicting_columns

MESSAGES_SCHEMA = """
    conv_id bigint, turn bigint, role string, text string,
    tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string
"""
TOOLS_SCHEMA = "name string, parameters string"
LONG_TEXT = "long " * 200_000


def make_text_message(turn, text, role="user"):
    return turn, role, text, None, None


def make_tool_call_message(turn, **arguments):
    return (
        turn,
        "assistant",
        None,
        [(call_id, "any", text) for call_id, text in arguments.items()],
        None,
    )


def result(turn, call_id, text="ok"):
    return turn, "tool", text, None, call_id


UNPARSED_ARGUMENTS = {
    "a": '{"n":1e400}',
    "b": "1" * 42,
    "c": '{"a":1} trailing',
    "d": "1, 2",
}
CHATS = {
    1: [
        make_text_message(0, 'Hé "you"\n'),
        make_tool_call_message(
            2, b='{"z": "${a}", "a": {"y": 1.50, "x": [true, null]}}', a="{ }"
        ),
        result(1, "b", "second"),
        result(9, "a", "first"),
        make_text_message(5, "done", "assistant"),
    ]
    * 2,
    2: [
        make_tool_call_message(
            0,
            d='["${c}", "${a}"]',
            c='"${b}"',
            x='"${y}"',
            y='"${x}"',
            b='"${a}"',
            a="0",
        ),
        *(result(1, call_id) for call_id in "abcdxy"),
    ],
    3: [
        make_tool_call_message(0, a='"${late}"', b='"${never}"', c="{oops"),
        make_tool_call_message(2, late='"${a}"', a="0"),
        *(result(3, call_id) for call_id in ("a", "b", "late", "stranger")),
        result(4, "b", "again"),
    ],
    4: [
        (
            0,
            None,
            "",
            [("a", "strict", "{}"), ("b", "lost", "1"), ("c", "bad", "1"), None],
            None,
        ),
        (1, "assistant", None, [(None, None, None)], None),
        *(result(2, call_id) for call_id in ("a", "b", "c", None)),
    ],
    5: [
        make_text_message(0, "b"),
        make_text_message(0, "a"),
        make_text_message(10, LONG_TEXT),
        make_text_message(None, "x"),
        make_text_message(None, None, None),
    ],
    6: [
        make_tool_call_message(
            0, **UNPARSED_ARGUMENTS, e='[1e3, "1e400", "echo $${HOME}"]'
        ),
        *(result(1, call_id) for call_id in "abcde"),
    ],
    7: [
        *(make_text_message(1000 * turn, "word " * 300) for turn in range(1000)),
        result(10**7, "stranger"),
    ],
    8: [
        make_tool_call_message(
            0, **{f"c{n}": f'"${{c{n + 1}}}"' for n in range(1000)}, c1000="0"
        )
    ],
    9: [
        make_text_message(0, "first"),
        *[make_text_message(1, f"{n:04}" * 300) for n in range(1000)] * 2,
        make_text_message(2, "last"),
    ],
    None: [make_text_message(0, "x"), (1, "user", "y", [], None)],
}


@pytest.fixture(scope="module")
def tools(spark):
    rows = [
        ("any", None),
        ("strict", '{"required": ["q"]}'),
        ("bad", "{"),
        (None, ""),
    ] * 2
    return add_conflicting_columns(table(spark, rows, TOOLS_SCHEMA), "call_id")


@pytest.fixture(scope="module")
def formatted(spark, tools):
    rows = [(conv_id, *message) for conv_id, chat in CHATS.items() for message in chat]
    messages_df = add_conflicting_columns(
        table(spark, rows, MESSAGES_SCHEMA), "json", "slot", "call_id", "name"
    )
    parts = format_conversations(messages_df, tools, part_bytes=500_000).collect()
    return {
        conv_id: [part for part in parts if part.conv_id == conv_id]
        for conv_id in CHATS
    }


def test_results_follow_their_calls_in_canonical_json(formatted):
    [chat] = formatted[1]
    assert (chat.valid, chat.n_messages, chat.n_calls) == (True, 5, 2)
    assert chat.json == (
        '{"messages":[{"content":"Hé \\"you\\"\\n","role":"user"},'
        '{"role":"assistant","tool_calls":[{"arguments":{},"id":"a","name":"any"},'
        '{"arguments":{"a":{"x":[true,null],"y":1.5},"z":"${a}"},"id":"b","name":"any"}]},'
        '{"content":"first","role":"tool","tool_call_id":"a"},'
        '{"content":"second","role":"tool","tool_call_id":"b"},'
        '{"content":"done","role":"assistant"}]}'
    )


def test_calls_are_topologically_sorted_with_cycles_last(formatted):
    [chat] = formatted[2]
    request, *results = json.loads(chat.json)["messages"]
    assert [call["id"] for call in request["tool_calls"]] == list("abcdxy")
    assert [message["tool_call_id"] for message in results] == list("abcdxy")
    assert chat.problems == [("x", "cyclic_reference"), ("y", "cyclic_reference")]


def test_reports_broken_links_without_dropping_messages(formatted):
    [chat] = formatted[3]
    assert (chat.valid, chat.n_messages, chat.n_calls) == (False, 7, 5)
    tool_call_ids = [
        message.get("tool_call_id") for message in json.loads(chat.json)["messages"]
    ]
    assert tool_call_ids == [None, None, "late", "stranger", "a", "b", "b"]
    assert chat.problems == [
        ("a", "repeated_call_id"),
        ("a", "unresolved_reference"),
        ("b", "repeated_result"),
        ("b", "unresolved_reference"),
        ("c", "missing_result"),
        ("c", "unreadable_arguments"),
        ("stranger", "orphan_result"),
    ]


def test_validates_calls_against_tool_schemas(formatted):
    assert formatted[4][0].problems == [
        (None, "missing_result"),
        (None, "orphan_result"),
        (None, "unknown_tool"),
        (None, "unreadable_arguments"),
        ("a", "missing:$.q"),
        ("b", "unknown_tool"),
        ("c", "unreadable_schema"),
    ]


def test_handles_tied_turns_long_messages_and_null_keys(formatted):
    def get_contents(part):
        return tuple(
            message.get("content") for message in json.loads(part.json)["messages"]
        )

    expected = {(0, ("a", "b", LONG_TEXT)), (None, ("x",)), (None, (None,))}
    assert {(part.part, get_contents(part)) for part in formatted[5]} == expected
    assert sorted(map(get_contents, formatted[None])) == [("x",), ("y",)]


def test_preserves_and_reports_inexact_or_malformed_arguments(formatted):
    [chat] = formatted[6]
    arguments_by_id = {
        c["id"]: c["arguments"]
        for c in json.loads(chat.json)["messages"][0]["tool_calls"]
    }
    assert arguments_by_id == {
        **UNPARSED_ARGUMENTS,
        "e": [1000, "1e400", "echo $${HOME}"],
    }
    assert chat.problems == list(
        zip("abcd", ["inexact_number"] * 2 + ["unreadable_arguments"] * 2)
    )


def test_long_conversation_parts_form_one_document_and_share_valid_flag(formatted):
    parts = sorted(formatted[7])
    assert [(part.part, part.valid) for part in parts] == [(n, False) for n in range(4)]
    assert max(len(part.json) for part in parts) < 500_000
    messages = json.loads("".join(part.json for part in parts))["messages"]
    assert [message["content"] for message in messages] == [row[2] for row in CHATS[7]]


def test_splits_turn_with_many_messages_across_parts(formatted):
    parts = sorted(formatted[9])
    assert len(parts) == 4 and max(len(part.json) for part in parts) < 500_000
    messages = json.loads("".join(part.json for part in parts))["messages"]
    assert [message["content"] for message in messages] == [
        row[2] for row in dict.fromkeys(CHATS[9])
    ]


def random_chat(rng):
    def make_call(call_id):
        references = [
            f"${{{ref_id}}}" for ref_id in rng.sample("abcdefg", rng.randrange(3))
        ]
        arguments = json.dumps({"z": references, rng.choice("pqq"): rng.randrange(3)})
        return call_id, rng.choice(["any", "any", "strict", "lost"]), arguments

    chat = [
        make_text_message(rng.randrange(8), f"text {n}")
        for n in range(1 + rng.randrange(3))
    ]
    for turn in rng.sample(range(8), rng.randrange(3)):
        call_ids = rng.sample("abcdef", 1 + rng.randrange(4))
        chat.append((turn, "assistant", None, tuple(map(make_call, call_ids)), None))
        result_ids = rng.sample([*call_ids, rng.choice("abcdefg")], len(call_ids))
        chat += [
            result(rng.randrange(8), call_id, rng.choice("xy"))
            for call_id in result_ids
        ]
    return chat


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"))


def format_reference_chat(chat):
    """Return the expected JSON document and validation problems for one conversation."""

    def get_dependencies(call):
        return set(re.findall(r"\$\{(\w+)\}", call[2]))

    keyed_messages = []
    problems = set()
    positions_by_id = defaultdict(list)
    all_calls = []
    for turn, role, text, tool_calls, _ in (
        row for row in set(chat) if row[1] != "tool"
    ):
        ordered, pending = [], list(tool_calls or ())
        while ready := [
            c
            for c in pending
            if not get_dependencies(c) & {call_id for call_id, *_ in pending}
        ]:
            ordered, pending = ordered + ready, [c for c in pending if c not in ready]
        problems |= {(call_id, "cyclic_reference") for call_id, *_ in pending}
        formatted_calls = []
        for slot, call in enumerate(ordered + pending, 1):
            positions_by_id[call[0]].append((turn, slot))
            all_calls.append((turn, call))
            formatted_calls.append(
                {"id": call[0], "name": call[1], "arguments": json.loads(call[2])}
            )
        body = {"tool_calls": formatted_calls} if tool_calls else {"content": text}
        keyed_messages.append((turn, 0, -1, to_canonical_json({"role": role, **body})))

    result_rows = [row for row in set(chat) if row[1] == "tool"]
    result_counts = Counter(row[4] for row in result_rows)
    for turn, role, text, _, call_id in result_rows:
        positions = positions_by_id.get(call_id, [])
        first_turn, slot = min(positions, default=(turn, 0))
        message = to_canonical_json(
            {"role": role, "content": text, "tool_call_id": call_id}
        )
        keyed_messages.append(
            (
                first_turn if len(positions) == result_counts[call_id] == 1 else turn,
                slot,
                turn,
                message,
            )
        )
        if not positions:
            problems.add((call_id, "orphan_result"))
    for turn, call in all_calls:
        call_id, name, arguments = call
        known_ids = {
            other_id
            for other_id, positions in positions_by_id.items()
            if min(positions)[0] <= turn
        }
        checks = {
            "missing_result": result_counts[call_id] == 0,
            "repeated_result": result_counts[call_id] > 1,
            "repeated_call_id": len(positions_by_id[call_id]) > 1,
            "unresolved_reference": not get_dependencies(call) <= known_ids,
            "unknown_tool": name == "lost",
            "missing:$.q": name == "strict" and "q" not in json.loads(arguments),
        }
        problems |= {
            (call_id, problem) for problem, detected in checks.items() if detected
        }
    messages = [json.loads(message) for *_, message in sorted(keyed_messages)]
    return to_canonical_json({"messages": messages}), problems


def test_random_chats_match_reference_when_split_into_parts(spark, tools):
    chats = [random_chat(random.Random(seed)) for seed in range(150)]
    rows = [
        (conv_id, *message) for conv_id, chat in enumerate(chats) for message in chat
    ]
    parts = sorted(
        format_conversations(table(spark, rows, MESSAGES_SCHEMA), tools, 150).collect()
    )
    for conv_id, chat in enumerate(chats):
        chat_parts = [part for part in parts if part.conv_id == conv_id]
        expected_json, expected_problems = format_reference_chat(chat)
        assert "".join(part.json for part in chat_parts) == expected_json
        assert {
            tuple(problem) for part in chat_parts for problem in part.problems
        } == expected_problems
        assert {part.valid for part in chat_parts} == {not expected_problems}
    assert len({problem.problem for part in parts for problem in part.problems}) == 8


def test_sorts_long_dependency_chain(formatted):
    [request] = json.loads(formatted[8][0].json)["messages"]
    assert [call["id"] for call in request["tool_calls"]] == [
        f"c{n}" for n in range(1000, -1, -1)
    ]


def test_empty_input(spark, tools):
    assert (
        format_conversations(
            table(spark, [], MESSAGES_SCHEMA), tools.limit(0)
        ).collect()
        == []
    )


def assert_violations(spark, cases):
    cases_df = table(
        spark,
        [tuple(map(json.dumps, case[:2])) for case in cases],
        "v string, s string",
    )
    actual = cases_df.selectExpr(
        schema_violations("parse_json(v)", "parse_json(s)")
    ).collect()
    assert [row[0] for row in actual] == [case[2] for case in cases]


def test_schema_keywords(spark):
    nested_schema = {
        "properties": {
            "a": {"items": {"required": ["b"], "additionalProperties": False}}
        }
    }
    cases = [
        (3.0, {"type": "integer", "minimum": 3, "maximum": 3}, []),
        (3.5, {"type": "integer", "maximum": 3}, ["wrong_type:$", "out_of_range:$"]),
        ("3", {"type": "number", "maximum": 1}, ["wrong_type:$"]),
        (None, {"type": ["string", "null"], "enum": [None]}, []),
        (True, {"type": ["string", "null"]}, ["wrong_type:$"]),
        (1, {"enum": ["1", 2]}, ["wrong_value:$"]),
        ({"b": 1, "a": 2}, {"const": {"a": 2, "b": 1}}, []),
        ("éé", {"maxLength": 2, "required": ["a"]}, []),
        ("", {"minLength": 1}, ["wrong_length:$"]),
        ([1, 2], {"maxItems": 1}, ["wrong_length:$"]),
        ([1, None], {"items": {"type": "number"}}, ["wrong_type:$[1]"]),
        ({"a": None}, {"properties": {"a": {"type": "string"}}}, ["wrong_type:$.a"]),
        (
            {"a": [{"c": 1}], "free": 1},
            nested_schema,
            ["missing:$.a[0].b", "not_allowed:$.a[0].c"],
        ),
    ]
    assert_violations(spark, cases)


def test_schema_pattern_multiple_of_and_collection_keywords(spark):
    pair_schema = {
        "prefixItems": [{"type": "string"}, {"type": "number"}],
        "items": False,
    }
    cases = [
        (
            ["NL", "nl", 1, None],
            {"items": {"pattern": "^[A-Z]{2}$"}},
            ["wrong_pattern:$[1]"],
        ),
        ("a $1 b", {"pattern": r"\$\d"}, []),
        ("", {"pattern": "^$"}, []),
        ("(", {"pattern": "("}, ["wrong_pattern:$"]),
        (LONG_TEXT, {"pattern": "^[a-z ]*$"}, []),
        (f"{LONG_TEXT}?", {"pattern": "^(long| )*$"}, ["wrong_pattern:$"]),
        (
            [0.3, -2, 0.35, "0.35", {}],
            {"items": {"multipleOf": 0.1}},
            ["not_a_multiple:$[2]"],
        ),
        (1, {"multipleOf": 0}, []),
        (
            [{"a": 1, "b": 2}, {"b": 2, "a": 1.0}],
            {"uniqueItems": True},
            ["repeated_item:$"],
        ),
        ([1, "1", None], {"uniqueItems": True}, []),
        ([1, 1], {"uniqueItems": False}, []),
        ([{}, {"a": 1}, []], {"items": {"minProperties": 1}}, ["wrong_length:$[0]"]),
        (["a", 1], pair_schema, []),
        ([1, 1, 1], pair_schema, ["wrong_type:$[0]", "not_allowed:$[2]"]),
    ]
    assert_violations(spark, cases)


def test_schema_composition(spark):
    nullable_schema = {
        "anyOf": [{"type": "integer", "exclusiveMinimum": 0}, {"type": "null"}]
    }
    one_of_schema = {"oneOf": [{"required": ["a"]}, {"required": ["b"]}]}
    nested_schema = {
        "anyOf": [{"type": "string"}, {"type": "array", "items": nullable_schema}]
    }
    reversed_schema = {"anyOf": nullable_schema["anyOf"][::-1]}
    cases = [
        (
            [1, None, 0, "1"],
            {"items": nullable_schema},
            ["wrong_choice:$[2]", "wrong_choice:$[3]"],
        ),
        ({"a": 1}, one_of_schema, []),
        ({"a": 1, "b": 2}, one_of_schema, ["wrong_choice:$"]),
        ({}, one_of_schema, ["wrong_choice:$"]),
        ([1, None], nested_schema, []),
        ([1, -1], nested_schema, ["wrong_choice:$"]),
        ([1], {"allOf": [{"items": nullable_schema}, {"items": reversed_schema}]}, []),
        (5, {"allOf": [{"minimum": 5}, {"exclusiveMaximum": 5}]}, ["out_of_range:$"]),
        (5, {"anyOf": [False, True]}, []),
        (
            [0, 1, None],
            {"items": {"not": nullable_schema}},
            ["wrong_choice:$[1]", "wrong_choice:$[2]"],
        ),
        (5, {"not": {"not": {"type": "string"}}}, ["wrong_choice:$"]),
        (5, {"not": False}, []),
    ]
    assert_violations(spark, cases)


def test_schema_references(spark):
    defs_schema = {
        "$defs": {"a/b": {"type": "string"}},
        "items": {"$ref": "#/$defs/a~1b"},
    }
    recursive_schema = {"type": "array", "items": {"$ref": "#"}}
    cyclic_schema = {"allOf": [{"$ref": "#"}, {"$ref": "#"}]}
    cases = [
        (["x", 1], defs_schema, ["wrong_type:$[1]"]),
        ([[[[[[]]]]]], recursive_schema, []),
        ([[[[[[1]]]]]], recursive_schema, ["wrong_type:$" + "[0]" * 6]),
        ([[[[1]]]], cyclic_schema, []),
        (1, {"$ref": "#/$defs/absent"}, ["unknown_schema:$"]),
        (1, {"$ref": "other.json"}, ["unknown_schema:$"]),
    ]
    assert_violations(spark, cases)


def test_reports_unsupported_schema_keywords(spark):
    pattern_properties_schema = {
        "patternProperties": {"^x": {}},
        "additionalProperties": False,
    }
    cases = [
        ({"x1": 1}, pattern_properties_schema, ["unsupported_keyword:$"]),
        (
            [1],
            {"items": {"anyOf": [{"if": True, "then": False}]}},
            ["unsupported_keyword:$[0]"],
        ),
        ({"if": "a"}, {"properties": {"if": {"format": "date", "title": "When"}}}, []),
    ]
    assert_violations(spark, cases)
