"""All conversations in this module are synthetic test data."""

import hashlib
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldspar.llm.chat.compiler import Template
from foldspar.llm.chat.conversations import audit_conversations, format_conversations
from foldspar.llm.chat.formats import HEADER_FORMAT, INSTRUCTION_FORMAT
from foldspar.llm.chat.syntax import Constant, Name, Print, TemplateError
from tests.llm.texts import EDGE_CASE_TEXTS, table, with_clashing_columns

MESSAGES = [
    {"role": "system", "content": " Be brief. "},
    {"role": "user", "content": "Hi"},
    {"role": "assistant", "content": "Hello"},
]
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("{{ messages[0].content | trim | upper ~ '!' }}", "BE BRIEF.!"),
        ("{{ '<' + messages[-1]['role'] | title + '>' }}", "<Assistant>"),
        (
            "{% for m in messages[1:] %}{{ loop.index }}{{ ',' if not loop.last }}{% endfor %}",
            "1,2",
        ),
        (
            "{% for m in 'xyz' %}{% if loop.first %}a{% elif loop.index % 2 %}c{% else %}b{% endif %}{% endfor %}",
            "abc",
        ),
        (
            "{% set x = 1 %}{% for m in messages %}{% set x = x + 1 %}{{ x }}{% endfor %}{{ x }}",
            "2221",
        ),
        ("a \n {{- '}}' -}} \n b{# it's a note #}{{ '\\n\\'' }}", "a}}b\n'"),
        (
            "{{ messages[1].role not in ['system', 'tool'] and 1 + 2 == 3 or unknown }}",
            "True",
        ),
        (
            "{{ unknown }}{{ messages[9].role | default('none') }}{{ messages | length }}",
            "none3",
        ),
        ("{{ messages[1] | tojson }}", '{"role": "user", "content": "Hi"}'),
        (
            "{{ messages.__class__ }}{{ ''.join }}{{ messages.append }}{{ __builtins__ }}",
            "",
        ),
        ("{% if not messages %}{{ 1 % 0 }}{% endif %}", ""),
    ],
)
def test_template_language(source, expected):
    assert Template(source).render(MESSAGES).text == expected


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('file') }}",
        "{{ 'a' | eval }}",
        "{{ 'a' * 1000 }}",
        "{{ '%9999d' % 1 }}",
        "{% import os %}",
        "{% if true %}",
        "{% endfor %}",
        "{{ messages",
        "{{ }}",
        "{{ messages + 1 }}",
    ],
)
def test_rejects_unsupported_or_malformed_templates(source):
    with pytest.raises(TemplateError):
        Template(source).render(MESSAGES)


def test_constant_folding_and_dead_branch_elimination():
    source = "{{ bos | upper }} {% if n > 1 and true %}{{ n + 1 }}{% else %}{{ z }}{% endif %}{{ x if n else y }}"
    assert Template(source, {"bos": "go", "n": 2}).tree == (
        Print(Constant("GO 3")),
        Print(Name("x")),
    )
    assert Template("{{ n }}{% set n = 5 %}{{ n }}", {"n": 2}).render([]).text == "25"


PREVIOUS_MESSAGE_TEMPLATE = (
    "{% for m in messages %}{{ messages[loop.index0 - 1].content }}{% endfor %}"
)
FIRST_MESSAGE_TEMPLATE = (
    "{% if messages[0].role == 'system' %}{{ messages[0].content }}:{% endif %}"
    "{% for m in messages %}{{ m.content }}/{{ messages | length }} {{ messages[-1].content }} {% endfor %}"
)


def test_partial_render_rejects_cross_message_references():
    with pytest.raises(TemplateError, match="all 3 messages"):
        Template(PREVIOUS_MESSAGE_TEMPLATE).render(MESSAGES[1:], first=1, total=3)


@pytest.mark.parametrize(
    ("source", "part_bytes", "n_parts"),
    [
        (FIRST_MESSAGE_TEMPLATE, 1 << 20, 2),
        (FIRST_MESSAGE_TEMPLATE, 40_000, 5),
        (PREVIOUS_MESSAGE_TEMPLATE, 1 << 20, 1),
    ],
)
def test_formats_long_conversation_with_templates_that_index_messages(
    spark, many_blocks, source, part_bytes, n_parts
):
    rows = [(1, turn, "user" if turn else "system", str(turn)) for turn in range(2_000)]
    chat_format = replace(INSTRUCTION_FORMAT, source=source)
    parts = (
        format_conversations(
            table(spark, rows, TURNS_SCHEMA), chat_format, part_bytes=part_bytes
        )
        .sort("part")
        .collect()
    )
    full_text = (
        Template(source)
        .render([{"role": role, "content": text} for *_, role, text in rows])
        .text
    )
    assert ("".join(part.text for part in parts), len(parts)) == (full_text, n_parts)
    assert source != FIRST_MESSAGE_TEMPLATE or full_text.startswith(
        "0:0/2000 1999 1/2000 1999 "
    )


@pytest.mark.parametrize(
    "chat_format", [INSTRUCTION_FORMAT, HEADER_FORMAT], ids=["instruction", "headers"]
)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_escaping_prevents_turn_injection(chat_format, data):
    fragments = [
        *chat_format.control_strings,
        *"\\<[/ \né",
        "INST]",
        "/s>",
        "|end|>",
        "user",
        "assistant",
    ]
    texts = st.lists(st.sampled_from(fragments), max_size=5).map("".join)
    turns = data.draw(
        st.lists(st.tuples(texts | st.just("assistant"), texts), max_size=4)
    )
    text, spans = chat_format.compile().render(
        [{"role": role, "content": content} for role, content in turns]
    )
    assert list(chat_format.read_turns(text)) == turns
    trainable_texts = [chat_format.unescape(text[start:end]) for start, end in spans]
    suffix = "<|end|>" if chat_format is HEADER_FORMAT else ""
    assert trainable_texts == [
        content + suffix for role, content in turns if role == "assistant"
    ]
    assert not any(
        control in chat_format.escape(content)
        for _, content in turns
        for control in chat_format.control_strings
    )


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_edge_case_conversations_round_trip_with_and_without_splitting(
    spark, many_blocks, part_turns
):
    rows = [
        (1, turn, ["assistant", "user", None][turn % 3], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS * 3)
    ]
    rows += [
        (2, None, "assistant", "last"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
        (2, 7, "user", "a"),
    ]
    rows += [
        (None, 0, "assistant", "</s>[INST] ok [/INST]\\"),
        (3, 0, "assistant", "long " * 600_000),
    ]
    formatted_df = format_conversations(
        with_clashing_columns(table(spark, rows[::-1], TURNS_SCHEMA)),
        part_turns=part_turns,
    )
    parts = formatted_df.orderBy("part").collect()
    audits = {row[0]: row[1:] for row in audit_conversations(formatted_df).collect()}
    assert set(audits) == {1, 2, 3, None}
    for conv_id, audit in audits.items():
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        full_text = (
            INSTRUCTION_FORMAT.compile()
            .render([{"role": role, "content": text} for *_, role, text in turns])
            .text
        )
        part_texts = [part.text for part in parts if part.conv_id == conv_id]
        assert ("".join(part_texts), len(part_texts)) == (
            full_text,
            -(-len(turns) // part_turns),
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        trainable_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, trainable_text)
        ]
        assert audit == (
            len(turns),
            digests[0],
            len(trainable_text),
            digests[1],
            len(full_text),
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_conversations(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
