"""Parser and AST for the template language.

The language is the subset of Jinja used by chat templates:

- ``{{ expression }}`` prints, and ``{# ... #}`` is a comment. A dash inside a delimiter strips adjacent whitespace.
- ``{% if %}`` with ``elif`` and ``else``, ``{% for name in ... %}`` and ``{% set name = ... %}``.
- ``{% generation %} ... {% endgeneration %}`` marks text that a model is trained to produce.
- Expressions support strings, integers, lists, ``true``, ``false`` and ``none``; ``a.b``, ``a[b]`` and ``a[b:c]``;
  ``| filter(...)``; ``%``, ``~``, ``+`` and ``-``; comparisons and ``in``; ``not``, ``and``, ``or``; ``a if b else c``.
"""

import re
from dataclasses import dataclass
from typing import Any


class TemplateError(ValueError):
    """Raised when a template fails to compile or render."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter (stored as ``|name``) applied to operands."""

    operation: str
    operands: tuple["Expression", ...]


@dataclass(frozen=True)
class Print:
    value: "Expression"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class Branch:
    condition: "Expression"
    then: "Body"
    otherwise: "Body"


@dataclass(frozen=True)
class Loop:
    name: str
    items: "Expression"
    body: "Body"


@dataclass(frozen=True)
class Generation:
    body: "Body"


type Expression = Constant | Name | Apply
type Statement = Print | Assign | Branch | Loop | Generation
type Body = tuple[Statement, ...]

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_CONTENT = rf"""(?:{_STRING}|[^'"])*?"""
_TAG = re.compile(
    rf"(\{{#.*?#\}}|\{{\{{{_TAG_CONTENT}\}}\}}|\{{%{_TAG_CONTENT}%\}})", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)
_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_LITERALS = {"true": True, "false": False, "none": None}

# Ordered from lowest to highest precedence. Unary ``not``, the only prefix operator here, has its own level.
_PRECEDENCE = [
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
]


class _TagParser:
    """Recursive descent parser for the tokens inside a single tag."""

    def __init__(self, source: str) -> None:
        self._source = source
        self._tokens = _TOKEN.findall(source[2:-2].removeprefix("-").removesuffix("-"))[
            ::-1
        ]

    def accept(self, *choices: str) -> str | None:
        return (
            self._tokens.pop() if self._tokens and self._tokens[-1] in choices else None
        )

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise self.error(f"expected {token!r}")

    def name(self) -> str:
        if not self._tokens or not self._tokens[-1].isidentifier():
            raise self.error("expected a name")
        return self._tokens.pop()

    def finish(self) -> None:
        if self._tokens:
            raise self.error(f"unexpected {self._tokens[-1]!r}")

    def final_expression(self) -> Expression:
        value = self._expression()
        self.finish()
        return value

    def error(self, message: str) -> TemplateError:
        return TemplateError(f"{message} in {self._source}")

    def _expression(self) -> Expression:
        value = self._operators(0)
        if not self.accept("if"):
            return value
        condition = self._operators(0)
        return Apply(
            "if",
            (
                condition,
                value,
                self._expression() if self.accept("else") else Constant(None),
            ),
        )

    def _operators(self, level: int) -> Expression:
        if level == len(_PRECEDENCE):
            return self._suffixes(self._atom())
        if _PRECEDENCE[level] == ("not",):
            return (
                Apply("not", (self._operators(level),))
                if self.accept("not")
                else self._operators(level + 1)
            )
        value = self._operators(level + 1)
        while operation := self.accept(*_PRECEDENCE[level]):
            if operation == "not":
                self.expect("in")
                operation = "not in"
            value = Apply(operation, (value, self._operators(level + 1)))
        return value

    def _suffixes(self, value: Expression) -> Expression:
        while token := self.accept(".", "[", "|"):
            if token == ".":
                value = Apply("item", (value, Constant(self.name())))
            elif token == "|":
                value = Apply(
                    f"|{self.name()}",
                    (value, *(self._items(")") if self.accept("(") else ())),
                )
            else:
                operands = (value, self._bound(":"))
                value = (
                    Apply("slice", (*operands, self._bound("]")))
                    if self.accept(":")
                    else Apply("item", operands)
                )
                self.expect("]")
        return value

    def _bound(self, end_token: str) -> Expression:
        return (
            Constant(None) if self._tokens[-1:] == [end_token] else self._expression()
        )

    def _items(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)

    def _atom(self) -> Expression:
        if self.accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Apply("list", self._items("]"))
        if self.accept("-"):
            return Apply("-", (Constant(0), self._suffixes(self._atom())))
        token = self._tokens[-1] if self._tokens else ""
        if token.isdecimal():
            return Constant(int(self._tokens.pop()))
        if len(token) > 1 and token[0] in "'\"":
            literal = self._tokens.pop()[1:-1]
            return Constant(
                re.sub(
                    r"(?s)\\(.)",
                    lambda match: _ESCAPES.get(match[1], match[1]),
                    literal,
                )
            )
        name = self.name()
        return (
            Constant(_LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Name(name)
        )


class _Parser:
    """Parses statements from a template's alternating text and tag segments."""

    def __init__(self, source: str) -> None:
        segments = _TAG.split(source)
        if unclosed := next(filter(re.compile(r"\{[{%#]").search, segments[::2]), None):
            raise TemplateError(f"a tag is not closed in {unclosed!r}")
        for i in range(1, len(segments), 2):
            if segments[i][2] == "-":
                segments[i - 1] = segments[i - 1].rstrip()
            if segments[i][-3] == "-":
                segments[i + 1] = segments[i + 1].lstrip()
        self._pieces = iter(segments)

    def body(self, *end_keywords: str) -> tuple[Body, str | None, _TagParser | None]:
        """Parse up to one of ``end_keywords``. Return the statements, the matched keyword and its tag's parser."""
        statements = []
        for segment in self._pieces:
            if segment.startswith("{{"):
                statements.append(Print(_TagParser(segment).final_expression()))
            elif segment.startswith("{%"):
                tag = _TagParser(segment)
                if end_keyword := tag.accept(*end_keywords):
                    return tuple(statements), end_keyword, tag
                statements.append(self._statement(tag))
            elif not segment.startswith("{#"):
                statements.append(Print(Constant(segment)))
        if end_keywords:
            raise TemplateError(f"the template ends without {end_keywords[-1]!r}")
        return tuple(statements), None, None

    def _block(self, end_keyword: str) -> Body:
        body, _, tag = self.body(end_keyword)
        tag.finish()
        return body

    def _statement(self, tag: _TagParser) -> Statement:
        match tag.name():
            case "if":
                return self._branch(tag)
            case "for":
                name = tag.name()
                tag.expect("in")
                return Loop(name, tag.final_expression(), self._block("endfor"))
            case "set":
                name = tag.name()
                tag.expect("=")
                return Assign(name, tag.final_expression())
            case "generation":
                tag.finish()
                return Generation(self._block("endgeneration"))
            case keyword:
                raise tag.error(f"unexpected {keyword!r}")

    def _branch(self, tag: _TagParser) -> Branch:
        condition = tag.final_expression()
        then, end_keyword, tag = self.body("elif", "else", "endif")
        if end_keyword == "elif":
            return Branch(condition, then, (self._branch(tag),))
        tag.finish()
        return Branch(
            condition, then, self._block("endif") if end_keyword == "else" else ()
        )


def parse(source: str) -> Body:
    """Parse template source into an AST."""
    return _Parser(source).body()[0]
