"""Chat formats: a template, the control strings that delimit turns, and a pattern for parsing rendered output."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from foldspar.llm.chat.compiler import Template, as_text


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and its constants.

    The template passes text through the ``escape`` filter, which doubles backslashes and inserts one after the first
    character of every control string. Escaped text contains no control strings, and removing one backslash per
    escape restores the original. ``turn_pattern`` matches one rendered turn, with named groups ``role`` and
    ``content``; if the ``role`` group does not match, the role defaults to ``unmarked_role``.
    """

    source: str
    control_strings: tuple[str, ...]
    turn_pattern: str
    unmarked_role: str = "user"
    constants: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        prefix_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        ]
        return re.compile("|".join([r"\\", *prefix_patterns]))

    def compile(self) -> Template:
        """Compile the template with this format's constants and ``escape`` filter."""
        return Template(self.source, self.constants, {"escape": self.escape})

    def escape(self, text: Any) -> str:
        """Escape backslashes and control strings in the text."""
        return self._needs_escape.sub(r"\g<0>\\", as_text(text))

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def read_turns(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Parse rendered text, yielding the role and unescaped content of each turn."""
        for turn in re.finditer(self.turn_pattern, rendered, re.DOTALL):
            role = (
                self.unmarked_role
                if turn["role"] is None
                else self.unescape(turn["role"])
            )
            yield role, self.unescape(turn["content"])


# User turns are wrapped in [INST] tags; other turns are prefixed with a role tag. Loss covers only assistant content.
INSTRUCTION_FORMAT = ChatFormat(
    source="""
        {{- bos_token -}}
        {%- for message in messages -%}
            {%- set content = message.content | escape -%}
            {%- if message.role == 'user' -%}
                {{ '[INST] ' ~ content ~ ' [/INST]' }}
            {%- else -%}
                {{ '[ROLE]' ~ message.role | escape ~ '[/ROLE] ' }}
                {%- if message.role == 'assistant' -%}
                    {% generation %}{{ content }}{% endgeneration %}
                {%- else -%}
                    {{ content }}
                {%- endif -%}
                {{ eos_token }}
            {%- endif -%}
        {%- endfor -%}
        {%- if add_generation_prompt %}[ROLE]assistant[/ROLE] {% endif -%}
    """,
    control_strings=("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"),
    turn_pattern=r"(?:\[INST\]|\[ROLE\](?P<role>.*?)\[/ROLE\]) (?P<content>.*?)(?: \[/INST\]|</s>)",
    constants={"bos_token": "<s>", "eos_token": "</s>", "add_generation_prompt": False},
)

# Every turn has a header. Loss also covers the assistant's end-of-turn marker, so the model learns to stop.
HEADER_FORMAT = ChatFormat(
    source="""
        {%- for message in messages -%}
            {{ '<|start|>' ~ message.role | escape ~ '<|message|>' }}
            {%- if message.role in trained_roles -%}
                {% generation %}{{ message.content | escape }}<|end|>{% endgeneration %}
            {%- else -%}
                {{ message.content | escape }}<|end|>
            {%- endif -%}
        {%- endfor -%}
        {%- if add_generation_prompt %}<|start|>assistant<|message|>{% endif -%}
    """,
    control_strings=("<|start|>", "<|message|>", "<|end|>"),
    turn_pattern=r"<\|start\|>(?P<role>.*?)<\|message\|>(?P<content>.*?)<\|end\|>",
    constants={"trained_roles": ["assistant"], "add_generation_prompt": False},
)
